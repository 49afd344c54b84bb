"""Readers for a folder of Parquet tables, each stored as a file or folder named `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, failing on missing or corrupt files regardless of the session config."""
    reader = spark.read.options(ignoreMissingFiles=False, ignoreCorruptFiles=False)
    return reader.parquet(f"{folder}/{name}.parquet")


def read_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `measurements` table: typed records for all tests, in the nested schema."""
    return read_table(spark, folder, "measurements")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream, including files that arrive later."""
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source treats a plain path as a folder, so use a glob to also match a single file.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
