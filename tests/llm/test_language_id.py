"""Test language identification on held-out data, and CRF inference against brute force."""

import itertools
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from probelake.llm.crf import Lattice
from probelake.llm.language_id import fit_identifier, filter_by_language_score
from probelake.llm.queries import predicted_languages
from tests.comparing import rows_of
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    read_document_rows,
)

LABELLED_ROWS = [
    (n, generate_text(60, n, lang), lang) for n in range(40) for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_identifier(make_documents_df(spark, LABELLED_ROWS))


def test_predicts_known_language_unless_text_has_no_letters(spark, corpus):
    rows = read_document_rows(corpus)
    predictions = predicted_languages(spark, corpus).collect()
    expected = [
        (
            doc_id,
            doc_id is None or crc32(b"%d" % doc_id) % 3 == 1,
            any(c.isalpha() for c in text or ""),
        )
        for doc_id, text, *_ in rows
    ]
    actual = [(row.doc_id, row.held_out, row.lang_pred != "und") for row in predictions]
    assert rows_of(actual) == rows_of(expected)
    assert {row.lang_pred for row in predictions} <= {
        "und",
        *(lang for _, _, lang, _ in rows),
    }
    assert all(0 <= row.score <= 1 for row in predictions)


def test_held_out_accuracy(spark, sample_tables):
    labels = {doc_id: lang for doc_id, _, lang, _ in read_document_rows(sample_tables)}
    held_out_rows = (
        predicted_languages(spark, sample_tables).filter("held_out").collect()
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) > 0.98
    )


def test_language_spans_cover_entire_multilingual_text(spark, identifier):
    text = " -- ".join(
        [
            generate_text(30_000, 100),
            generate_text(12, 101, "cc"),
            generate_text(45_000, 102, "bb").title(),
        ]
    )
    prediction = (
        make_documents_df(spark, [(1, text)])
        .select(identifier.identify(F.col("text")))
        .first()[0]
    )
    assert prediction.spans == [
        ("aa", 0, 30_000),
        ("cc", 30_000, 12),
        ("bb", 30_012, 45_000),
    ]
    assert (prediction.lang, prediction.score) == ("bb", pytest.approx(0.6, abs=0.01))
    assert (identifier.chain.transitions.argmax(axis=1) == np.arange(3)).all()


def test_filters_out_texts_without_letters_or_dominant_language(spark, identifier):
    multilingual_text = " ".join(generate_text(20, 7, lang) for lang in SYLLABLES)
    texts = [
        generate_text(9, 200),
        None,
        "",
        "1 + 1",
        multilingual_text,
        generate_text(1, 201, "cc"),
    ]
    documents_df = make_documents_df(spark, list(enumerate(texts)))
    filtered_df = filter_by_language_score(documents_df, identifier)
    assert filtered_df.columns == documents_df.columns
    assert [doc_id for doc_id, *_ in rows_of(filtered_df)] == [0, 5]


def test_small_sample_retains_rare_language_regardless_of_row_order(spark):
    rows = [(n, generate_text(30, n % 300), "aa") for n in range(900)] + [
        (0, generate_text(80, 1, "cc"), "cc")
    ]
    models = [
        fit_identifier(make_documents_df(spark, r), 20, steps=9)
        for r in (rows, rows[::-1])
    ]
    assert models[0].languages == ["aa", "cc"]
    assert (models[0].chain.weights == models[1].chain.weights).all()


def test_language_is_undetermined_without_training_labels(spark):
    documents_df = make_documents_df(spark, [(1, generate_text(9, 1))])
    prediction_col = fit_identifier(documents_df).identify(F.col("text"))
    assert documents_df.select(prediction_col).first()[0] == ("und", 0.0, [])


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 3])
    potentials = rng.random((lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), lengths.cumsum()):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))), int)
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weights = potentials[positions, paths].prod(axis=1) * np.exp(transition_scores)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    lattice = Lattice(potentials, transitions, lengths)
    assert lattice.marginals() == pytest.approx(marginals)
    assert lattice.expected_transitions() == pytest.approx(transition_counts)
