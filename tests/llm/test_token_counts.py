"""Test token statistics against per-document counts from a reference tokenizer."""

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from probelake.llm import token_counts as counting
from probelake.llm.queries import BYTE_RANKS, token_length_histogram
from probelake.llm.vocabularies import read_vocabulary
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import make_documents_df, read_document_rows


def reference_token_counts(texts) -> list[int]:
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(tokens) for tokens in encodings]


def test_length_histogram_and_suffix_sums_match_reference(spark, corpus):
    lengths = reference_token_counts(text for _, text, *_ in read_document_rows(corpus))
    expected = [
        (
            limit,
            lengths.count(limit),
            sum(n >= limit for n in lengths),
            sum(n for n in lengths if n >= limit),
            sum(min(n, limit) for n in lengths),
            sum(n <= limit for n in lengths) / len(lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in set(lengths)
    ]
    assert_same_rows(token_length_histogram(spark, corpus), expected)


def test_counts_tokens_with_over_a_million_consecutive_spaces(spark):
    text = "a\n\n" + " " * 1_100_000 + "b" + "\n" * 100_001 + "c" + "\n" * 100_002
    counts_df = counting.token_counts(make_documents_df(spark, [(1, text)]), BYTE_RANKS)
    assert rows_of(counts_df) == [(1, *reference_token_counts([text]))]


def test_quantiles_and_truncation_limits_between_observed_lengths(spark):
    lengths = [50 * n for n in range(100)]
    counts_df = spark.range(100).select(
        F.nullif(F.col("id") * 50, F.lit(0)).alias("n_tokens")
    )
    histogram_df = counting.length_histogram(counts_df)
    quantiles_df = counting.length_quantiles(histogram_df, [0, 0.07, 0.5, 0.505, 1])
    assert rows_of(quantiles_df) == [
        (0, 0),
        (0.07, 300),
        (0.5, 2450),
        (0.505, 2500),
        (1, 4950),
    ]

    limits = [0, 75, 2048, 4950, 10**6]
    retained_tokens = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    expected = [
        (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    ]
    assert rows_of(counting.truncated_totals(histogram_df, limits)) == expected
    assert counting.length_quantiles(histogram_df.limit(0), [0.5]).isEmpty()
