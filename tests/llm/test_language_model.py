"""Test the language model against reference counts, exact posteriors and held-out text."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from probelake.llm.language_model import PitmanYor, score_documents
from probelake.llm.queries import language_model_scores
from probelake.llm.seating import MAX_TABULATED_CUSTOMERS, sample_tables
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import make_documents_df, read_document_rows, tokenize_words

SHORT_CHAIN = PitmanYor(burn_in=0, samples=2)


def test_counts_and_base_scores_match_reference(spark, corpus):
    tokenized_docs = [
        (
            doc_id,
            doc_id is None or crc32(b"%d" % doc_id) % 10 == 0,
            [*tokenize_words(text), None],
        )
        for doc_id, text, *_ in read_document_rows(corpus)
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for t in tokens
            ),
        )
        for doc_id, held_out, tokens in tokenized_docs
    ]
    scored_rows = rows_of(language_model_scores(spark, corpus))
    assert_same_rows([row[:6] for row in scored_rows], expected)
    for *_, n_tokens, _, _, _, score, perplexity in scored_rows:
        assert score < 0 and perplexity == pytest.approx(10 ** (-score / n_tokens))


def test_learns_word_order_regardless_of_partitioning_and_routing(spark):
    rng = random.Random(3)
    random_walks = [np.cumsum(rng.choices([1, 2], k=60)) % 25 for _ in range(500)]
    rows = [
        (n, " ".join(f"w{step}" for step in walk))
        for n, walk in enumerate(random_walks)
    ]
    rows.append((-1, " ".join(reversed(rows[0][1].split()))))
    documents_df = make_documents_df(spark, rows)
    held_out = F.col("doc_id") < 20

    small_block_options = {"block_bytes": 20_000, "max_fan_out": 4}
    scores_table = score_documents(
        documents_df, held_out, SHORT_CHAIN, **small_block_options
    ).toArrow()
    reversed_row, *held_out_rows = sorted(
        scores_table.to_pylist(), key=lambda row: row["doc_id"]
    )[:21]
    assert all(
        row["perplexity"] < 2.4 and row["score"] > row["base_score"]
        for row in held_out_rows
    )
    assert reversed_row["score"] < reversed_row["base_score"]
    assert_same_rows(
        scores_table, score_documents(documents_df.coalesce(1), held_out, SHORT_CHAIN)
    )


def test_predictions_match_closed_form_when_seating_is_deterministic(spark):
    model = PitmanYor(
        0.5, 2.0, root_discount=0.25, root_strength=1.0, burn_in=0, samples=1
    )
    documents_df = make_documents_df(spark, [(1, "a b"), (2, "a new")])
    # The root restaurant has three tokens with one table each. An out-of-vocabulary token gets
    # a share of the remaining probability mass.
    p_unknown = (1 + 0.25 * 3) / 4 / (1 + 3)
    p_known = (1 - 0.25) / (1 + 3) + p_unknown
    p_seen_bigram = (1 - 0.5 + 2.5 * p_known) / 3
    p_unseen_bigram = 2.5 * p_unknown / 3
    scores_df = score_documents(documents_df, F.col("doc_id") == 2, model).select(
        "doc_id", "score"
    )
    expected = [
        (1, math.log10(p_seen_bigram**3)),
        (2, math.log10(p_seen_bigram * p_unseen_bigram * p_known)),
    ]
    assert_same_rows(scores_df, expected)

    untrained_df = score_documents(documents_df, F.lit(True), model)
    assert_same_rows(
        untrained_df.select("n_known", "base_score", "score"), [(0, 0.0, 0.0)] * 2
    )


@pytest.mark.parametrize(
    "customers", [2, 7, MAX_TABULATED_CUSTOMERS, MAX_TABULATED_CUSTOMERS + 1, 4000]
)
@pytest.mark.parametrize(
    "others, parent", [(50, 1e-4), (40, 0.05), (3000, 0.2), (10**6, 0.01)]
)
def test_sampled_table_counts_match_exact_posterior(customers, others, parent):
    discount = 0.8
    strength = 2.0
    table_counts = np.arange(1, customers + 1)
    log_new_table = np.log((strength + discount * (others + table_counts)) * parent)
    log_weights = np.array([0.0])
    for num_seated in range(1, customers):
        log_existing_table = np.append(
            log_weights + np.log(num_seated - discount * table_counts[:num_seated]),
            -np.inf,
        )
        log_weights = np.logaddexp(
            log_existing_table,
            np.append(-np.inf, log_weights + log_new_table[:num_seated]),
        )
    posterior = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = posterior @ table_counts
    std = math.sqrt(posterior @ (table_counts - mean) ** 2)

    sampler_inputs = (np.full(4000, value) for value in (customers, others, parent))
    sampled_counts = sample_tables(
        *sampler_inputs, discount, strength, np.random.default_rng(0)
    )
    assert 1 <= sampled_counts.min() and sampled_counts.max() <= customers
    assert sampled_counts.mean() == pytest.approx(mean, abs=0.01 + 0.1 * std)
    assert sampled_counts.std() == pytest.approx(std, abs=0.02, rel=0.15)


@pytest.mark.parametrize("discount", [0.05, 0.5, 0.99])
def test_table_counts_stay_in_bounds_for_extreme_inputs(discount):
    extremes = np.meshgrid([0, 1, 600, 10**12], [0, 10**12], [1e-15, 1.0])
    customers, other_tables, parent_probs = (values.ravel() for values in extremes)
    sampled_counts = sample_tables(
        customers, other_tables, parent_probs, discount, 0.1, np.random.default_rng(0)
    )
    assert (np.minimum(customers, 1) <= sampled_counts).all() and (
        sampled_counts <= customers
    ).all()
