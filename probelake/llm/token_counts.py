"""Exact corpus token statistics, computed from a histogram of document token counts.

A corpus of T tokens has at most about sqrt(2 T) distinct lengths. Once their suffix sums are
stored, totals, quantiles and truncation at any context limit require no rescan of the texts.
"""

import base64
from collections.abc import Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.arrays import Batches
from probelake.llm.frames import running_sums, select_texts
from probelake.llm.vocabularies import read_vocabulary
from probelake.workspace import stage_as_table

# Pre-tokenization pattern for byte-level BPE. `\s++$` does not change any split: it only
# stops the regex engine from storing backtracking state for trailing whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
)

_LONG_WHITESPACE_CHARS = 100_000
_LONG_WHITESPACE_REGEX = regex.compile(
    rf"(?<!\p{{White_Space}})\p{{White_Space}}{{{_LONG_WHITESPACE_CHARS},}}"
)
_LENGTHS_PER_BLOCK = 256


def token_counts(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Return `(doc_id, n_tokens)` per row, using the byte-level BPE ranks in a `.tiktoken` file.

    Null and empty texts have zero tokens. Texts are encoded in full, with special tokens treated
    as ordinary text. Duplicate rows and null ids are kept, and other columns are ignored.
    """
    vocab_bytes = read_vocabulary(ranks_file)

    def count_tokens(batches: Batches) -> Batches:
        lines = map(bytes.split, vocab_bytes.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            ranks_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        for batch in batches:
            lengths = [
                sum(
                    len(encoding.encode_ordinary(chunk))
                    for chunk in _split_at_long_whitespace(text.as_py())
                )
                for text in batch["text"]
            ]
            yield batch.select(["doc_id"]).append_column(
                "n_tokens", pa.array(lengths, pa.int64())
            )

    return select_texts(documents).mapInArrow(
        count_tokens, "doc_id long, n_tokens long"
    )


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Build a histogram with one row per `n_tokens` value, including cumulative statistics.

    - `documents`: number of documents with exactly this length.
    - `documents_at_least`, `tokens_at_least`: document and token counts at this length or longer.
    - `truncated_tokens`: tokens remaining in the corpus after truncating to this length.
    - `share_at_most`: fraction of documents with at most this length.
    - `total_documents`, `total_tokens`: corpus totals, identical in every row.

    Null lengths count as zero. Empty input returns no rows, and other columns are ignored.
    """
    length = F.col("n_tokens")
    doc_count = F.col("documents")
    bins = lengths.groupBy(F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"))
    bins = stage_as_table(bins.agg(F.count("*").alias("documents")), "length-histogram")
    totals = bins.agg(F.sum(doc_count), F.sum(length * doc_count)).first()
    total_documents, total_tokens = (F.lit(total).cast("long") for total in totals)
    suffix_sums = running_sums(
        bins,
        block=-F.floor(length / _LENGTHS_PER_BLOCK),
        order=[length.desc()],
        sums={"documents_at_least": doc_count, "tokens_at_least": length * doc_count},
    )
    tokens_lost = F.col("tokens_at_least") - length * F.col("documents_at_least")
    longer_doc_count = F.col("documents_at_least") - doc_count
    return suffix_sums.select(
        "*",
        (total_tokens - tokens_lost).alias("truncated_tokens"),
        ((total_documents - longer_doc_count) / total_documents).alias("share_at_most"),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Return `(fraction, n_tokens)`: the smallest length covering each fraction of documents."""
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError("fractions must be from 0 to 1")
    total_documents = histogram.agg(F.max("total_documents")).first()[0] or 0
    # Use exact fractions, since 0.07 * 100 is slightly over 7 in floating point.
    allowed_longer = [
        int((1 - Fraction(str(fraction))) * total_documents) for fraction in fractions
    ]
    thresholds = F.arrays_zip(
        F.lit(list(fractions)).cast("array<double>").alias("fraction"),
        F.lit(allowed_longer).alias("allowed_longer"),
    )
    return (
        histogram.select(
            "n_tokens", "documents", "documents_at_least", F.inline(thresholds)
        )
        .filter(
            F.col("documents_at_least") - F.col("documents") <= F.col("allowed_longer")
        )
        .groupBy("fraction")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `(context_limit, documents_cut, tokens_kept, tokens_lost)` for each context limit."""
    limit = F.col("context_limit")
    longer_doc_count, longer_doc_tokens = (
        F.max(F.when(F.col("n_tokens") > limit, F.col(suffix_sum)).otherwise(0))
        for suffix_sum in ("documents_at_least", "tokens_at_least")
    )
    tokens_lost = longer_doc_tokens - limit * longer_doc_count
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            longer_doc_count.alias("documents_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def _split_at_long_whitespace(text: str) -> Iterator[str]:
    """Split before the last character of each very long whitespace run, which is a token boundary.

    The tokenizer's regex engine overflows its stack on such a run unless it ends the text.
    """
    start = 0
    if len(text) > _LONG_WHITESPACE_CHARS:
        for match in _LONG_WHITESPACE_REGEX.finditer(text):
            if match.end() < len(text):
                yield text[start : match.end() - 1]
                start = match.end() - 1
    yield text[start:]
