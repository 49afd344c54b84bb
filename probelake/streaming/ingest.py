"""Streaming jobs that append measurements to a table with exactly-once semantics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from probelake.defaults import PREFIX_ROOT, TARGET_TESTS
from probelake.functions.keys import naming, select_by_prefixes
from probelake.operators.records import parse_with_broken_lines
from probelake.schemas import BASE_RECORD_SCHEMA, nullable_struct
from probelake.sources.versions import AppendTables
from probelake.streaming.live import ROCKSDB_STATE_SETTINGS, LiveTable, start

_INGESTED_SCHEMA = StructType(
    [
        *nullable_struct(object_key=StringType()),
        *BASE_RECORD_SCHEMA,
        *nullable_struct(broken_line=StringType(), quarantined=BooleanType()),
    ]
)


def ingest_lines(
    lines: DataFrame,
    output: str,
    prefix: str = PREFIX_ROOT,
    test_names: Sequence[str] = TARGET_TESTS,
    every: str | None = None,
) -> LiveTable:
    """Parse incoming lines, append records of the target tests, and quarantine malformed lines.

    Both outputs are partitions of one file sink, so lines are parsed once and committed together.
    """
    spark = lines.sparkSession
    is_malformed = F.col("broken_line").isNotNull()
    filtered_df = lines.filter(
        select_by_prefixes(prefix, keep=naming(test_names)).matches(F.col("object_key"))
    )
    parsed_df = parse_with_broken_lines(filtered_df, BASE_RECORD_SCHEMA).withColumn(
        "quarantined", is_malformed
    )
    parsed_df = parsed_df.filter(is_malformed | F.col("test_name").isin(*test_names))
    writer = parsed_df.writeStream.format("parquet").partitionBy("quarantined")
    query = start(spark, writer.option("path", f"{output}/lines"), output, every)

    def read_valid_records() -> DataFrame:
        valid_df = _read_ingested_lines(spark, output).filter(~F.col("quarantined"))
        return valid_df.select("object_key", *BASE_RECORD_SCHEMA.names)

    return LiveTable(query, read_valid_records)


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw malformed lines quarantined by `ingest_lines`, with their `object_key`."""
    quarantined_df = _read_ingested_lines(spark, output).filter(F.col("quarantined"))
    return quarantined_df.select("object_key", F.col("broken_line").alias("line_text"))


def pass_distinct(
    measurements: DataFrame, output: str, every: str | None = None
) -> LiveTable:
    """Deduplicate base records across batches and append them. Rows with a null id are all kept.

    `dropDuplicates` would shuffle every copy of a heavily duplicated record to one task, whereas
    an aggregation combines them map-side. It tracks the earliest and latest batch timestamp for
    each record; the two are equal only in the batch where the record first appears.
    """
    spark = measurements.sparkSession
    tables = AppendTables(measurements.sparkSession, output)
    records_df = measurements.select(*BASE_RECORD_SCHEMA.names)
    has_id = F.col("id").isNotNull()
    first_seen_df = (
        records_df.filter(has_id)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*BASE_RECORD_SCHEMA.names)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < tables.steps():
            # A replayed batch is already written, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            tables.write("passed", batch_df)
            tables.commit()

    deduplicated_df = first_seen_df.union(records_df.filter(~has_id))
    writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(append_batch)
    query = start(spark, writer, output, every, ROCKSDB_STATE_SETTINGS)
    return LiveTable(
        query,
        lambda: tables.read("passed", BASE_RECORD_SCHEMA).select(
            *BASE_RECORD_SCHEMA.names
        ),
    )


def _read_ingested_lines(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(_INGESTED_SCHEMA).parquet(f"{output}/lines")
