"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. All but the
last return rows of `docs` unchanged, including any extra columns. Empty input gives empty output.

Run it as `spark-submit corpus_pipeline.py TABLES OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from probelake.llm.exact_dedup import drop_exact_duplicates
from probelake.llm.language_id import fit_identifier, filter_by_language_score
from probelake.llm.mixing import replicate_documents
from probelake.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    encode_with_digests,
    plan_default_mixture,
)
from probelake.llm.simhash import drop_near_duplicates
from probelake.sources.tables import read_table
from probelake.workspace import stage_as_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with over half their text in one of the languages learned from `lang` labels.

    Null texts and texts without letters are dropped. Unlabeled and duplicate rows are scored like
    any other row. If no row has a label, no language is learned and the result is empty.
    """
    return filter_by_language_score(docs, fit_identifier(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id.

    Null text is treated as empty, and null ids sort last.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash and keep the row with the smallest id in each cluster.

    Null texts and texts without words form one cluster, and null ids sort last.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, toward its target, emitting each row at most twice."""
    return replicate_documents(plan_default_mixture(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text (null as empty) to SentencePiece ids, with digests of ids and decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = stage_as_table(apply_stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline with the deployment's Spark configuration and save the token ids."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    with SparkSession.builder.appName("corpus pipeline").getOrCreate() as spark:
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
