"""Corpus operators with default settings, exposed as functions of `(spark, sf_dir)`.

`sf_dir` is a directory containing the `documents` and `embeddings` tables. Long outputs are returned
as digests. Queries that can be expressed in SQL have an equivalent DuckDB statement, `NAME_SQL`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.llm.exact_dedup import exact_duplicate_groups
from probelake.llm.language_id import fit_identifier
from probelake.llm.language_model import score_documents
from probelake.llm.mixing import cyclic_weights, plan_mixture
from probelake.llm.personal_data import KINDS, find_personal_data
from probelake.llm.sentence_pieces import encode
from probelake.llm.simhash import near_duplicate_groups
from probelake.llm.token_counts import length_histogram, token_counts
from probelake.llm.vector_search import quantize, top_k
from probelake.sources.tables import read_table

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th embedding, ranked by quantized inner product."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5"""


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, sf_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each token length with its cumulative share and the token total if truncated to it."""
    return length_histogram(token_counts(_read_documents(spark, sf_dir), BYTE_RANKS))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one kept when deduplicating on whitespace-normalized text."""
    return exact_duplicate_groups(_read_documents(spark, sf_dir)).drop("text_hash")


EXACT_DUPLICATES_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id) = 1 AS kept, sha256(content) AS text_sha256
FROM normalized WINDOW same AS (PARTITION BY content)"""


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, a seed span digest, and all spans as a string."""
    detected = find_personal_data(_read_documents(spark, sf_dir))
    seeds = F.filter("spans", lambda span: span["seed"])

    def count_seeds(kind: str) -> Column:
        return F.size(F.filter(seeds, lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return detected.select(
        "doc_id",
        *(count_seeds(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a model trained on a 90% split."""
    return score_documents(
        _read_documents(spark, sf_dir), held_out=_fold_index(10) == 0
    )


def sentence_piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return encode_with_digests(_read_documents(spark, sf_dir)).drop("ids")


def encode_with_digests(documents: DataFrame) -> DataFrame:
    """Return `(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)` for storage and verification."""
    return encode(documents, PIECE_MODEL, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents = _read_documents(spark, sf_dir)
    held_out = F.coalesce(_fold_index(3) == 1, F.lit(True))
    prediction = fit_identifier(documents.filter(~held_out)).identify(F.col("text"))
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).select(
        "doc_id",
        "held_out",
        F.col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        F.size("verdict.spans").alias("n_language_runs"),
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in the default mixture and its source's target."""
    return plan_default_mixture(_read_documents(spark, sf_dir)).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def plan_default_mixture(documents: DataFrame) -> DataFrame:
    """Plan a 1.5-epoch mixture with cyclic weights 3, 1, 2 and at most two epochs per source."""
    return plan_mixture(
        documents, cyclic_weights([3, 1, 2]), total_share=1.5, max_repeats=2
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def _fold_index(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
