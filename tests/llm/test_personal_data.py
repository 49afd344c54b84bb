"""Test PII detection against reference regex rules. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from probelake.llm.personal_data import find_personal_data
from probelake.llm.queries import personal_data_spans
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    read_document_rows,
    make_documents_table,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted_digits = (
        d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(w - 9 * (w > 9) for w in weighted_digits) % 10 == 0
    )


DETECTION_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def assert_matches_detection_rules(spark, data_dir):
    expected = []
    for doc_id, text, *_ in read_document_rows(data_dir):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, is_valid) in enumerate(DETECTION_RULES)
            if re.search("[0-9@]", text or "")
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        )
        counts = [
            sum(rule_index == i for _, rule_index, _ in spans)
            for i in range(len(DETECTION_RULES))
        ]
        serialized_spans = ",".join(entry for *_, entry in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(personal_data_spans(spark, data_dir).drop("spans"), expected)


def test_seed_spans_match_detection_rules(spark, corpus):
    assert_matches_detection_rules(spark, corpus)


def test_finds_only_seed_spans_when_context_is_uninformative(spark, sample_tables):
    detections_df = find_personal_data(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
    )
    assert {span.seed for row in detections_df.collect() for span in row.spans} == {
        True
    }


def test_handles_adjacent_overlapping_and_invalid_seed_matches(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "1.2",
        "0255",
        "256",
        "4111 1111",
        "-",
        " ",
        "+1",
        "(",
    ]
    fragments += ["😀", "00", "4111111111111111", "1.2.3.4", "+44 20 7946"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(2000)]
    pq.write_table(
        make_documents_table(list(enumerate(texts))), tmp_path / "documents.parquet"
    )
    assert_matches_detection_rules(spark, str(tmp_path))


def test_context_patterns_bootstrap_new_identifiers_across_generations(spark):
    non_seed_numbers = [f"(020) 7946-010{n}" for n in range(10)]
    texts = [
        f"{generate_text(4, n)} ring me on +44 20 7946 0{200 + n}." for n in range(60)
    ]
    texts += [f"ring me on {number}, or fax {number}" for number in non_seed_numbers]
    texts += [f"write to user{n}@example.org" for n in range(9)] + [
        "write to kim(at)example.org."
    ]
    texts += [f"seen from 192.0.2.{n} today" for n in range(9)] + [
        "seen from 2001:db8::7 today"
    ]
    texts += ["or fax 555-0199", "order 555-0123 of 2024", "ring me on Monday"]
    texts += ["rare +44 20 7946 0999", "rare 555-0111"] * 30
    documents_df = make_documents_df(spark, list(enumerate(texts)))

    def discover_identifiers(**options):
        detections = find_personal_data(documents_df, **options).collect()
        spans = [
            (texts[row.doc_id], span)
            for row in detections
            for span in row.spans
            if not span.seed
        ]
        return {(span.kind, text[span.start : span.end]) for text, span in spans}

    first_generation = {("email", "kim(at)example.org"), ("ip", "2001:db8::7")}
    first_generation |= {("phone", number) for number in non_seed_numbers}
    assert discover_identifiers(generations=1) == first_generation
    assert discover_identifiers() == first_generation | {("phone", "555-0199")}


def test_scans_very_long_words_and_numbers_in_linear_time(spark):
    texts = ["a" * 400_000 + " @", "1" * 400_000, "1." * 200_000, "@" * 200_000]
    texts += ["1 " * 200_000 + "1a", "0" * 5000 + "1.2.3.4"]
    detections_df = find_personal_data(
        make_documents_df(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    assert [len(row.spans) for row in detections_df.collect()] == [
        0,
        0,
        50_000,
        0,
        0,
        1,
    ]
