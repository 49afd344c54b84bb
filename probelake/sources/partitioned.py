"""Helpers for Hive-style partitioned datasets (`column=value` folders)."""

import re
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from probelake.schemas import quoted
from probelake.sources.folders import Folder
from probelake.workspace import (
    bind_to_session,
    empty_dataframe,
    create_isolated_session,
    with_default_settings,
)

# Spark's folder name for a partition value that is null or empty.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Characters that Spark escapes as `%XX` in partition folder names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""


def partition_folder_name(column: str, value: str | None) -> str:
    """Return the folder name that Spark uses for a partition value."""
    escaped = re.sub(
        _ESCAPED_CHARS_PATTERN,
        lambda match: f"%{ord(match[0]):02X}",
        value or _HIVE_DEFAULT_PARTITION,
    )
    return f"{column}={escaped}"


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance `df` to write few files per partition, splitting skewed partitions across tasks.

    Opening a file has a fixed cost regardless of its size, so small shuffle partitions are not
    coalesced into a single task.
    """
    if not partition_by:
        return df
    settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    return with_default_settings(df, settings).hint("rebalance", *partition_by)


def read_files(
    spark: SparkSession,
    path: str | list[str],
    file_format: str,
    schema: StructType,
    **options,
) -> DataFrame:
    """Read folders in the column order of `schema`, with one partition discovery task per core."""
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    listing_session = create_isolated_session(
        spark, {parallelism_key: spark.sparkContext.defaultParallelism}
    )
    df = listing_session.read.load(path, file_format, schema, **options)
    return bind_to_session(df, spark).select(*map(quoted, schema.names))


def read_text_partitions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read LF-delimited text. `schema` lists the partition columns, then the text column."""
    if not list_partition_folders(spark, path, schema.names[0]):
        return empty_dataframe(spark, schema)
    return read_files(spark, path, "text", schema, lineSep="\n")


def list_partition_folders(
    spark: SparkSession, path: str, column: str
) -> dict[str, str]:
    """Map each partition value of `column` to the path of its `column=value` folder."""
    partition_paths = {}
    for name in Folder(spark, path).names():
        partition_column, _, value = name.partition("=")
        if partition_column == column:
            partition_paths[
                "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
            ] = f"{path}/{name}"
    return partition_paths


def find_stale_partition_folders(
    df: DataFrame, path: str, column: str, values: Collection[str]
) -> list[str]:
    """Return the existing partition folders for those `values` that have no rows in `df`.

    Dynamic overwrite only replaces partitions that receive rows, so these would keep stale data.
    """
    partition_paths = list_partition_folders(df.sparkSession, path, column)
    stale_values = partition_paths.keys() & set(values)
    if stale_values:
        stale_values -= {str(row[0]) for row in df.select(column).distinct().collect()}
    return [partition_paths[value] for value in sorted(stale_values)]
