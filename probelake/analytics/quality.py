"""Data quality checks for the measurement table: gaps, duplicates and resubmitted reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, TimestampType

from probelake.defaults import TARGET_TESTS
from probelake.functions.numbers import total
from probelake.functions.times import utc_date
from probelake.operators.attempts import all_not_null, select_runs
from probelake.operators.components import connected_components
from probelake.operators.flat import flatten
from probelake.operators.joins import (
    BROADCAST_BYTES,
    SMALL_GROUP_ROWS,
    Aggregator,
    aggregate_selected_keys,
    split_by_group_size,
    with_group_aggregates,
)
from probelake.schemas import FLAT_RECORD_SCHEMA
from probelake.workspace import checkpoint


def field_completeness(measurements: DataFrame) -> DataFrame:
    """Count null, empty and distinct values per test and flat-record field."""
    field_structs = F.array(
        *(
            _typed_value_struct(index, field)
            for index, field in enumerate(FLAT_RECORD_SCHEMA)
        )
    )
    field_values = flatten(measurements, carry=["test_name"]).select(
        "test_name", F.inline(field_structs)
    )
    has_value = all_not_null("text") | all_not_null("whole") | all_not_null("real")
    field_name = F.lit(FLAT_RECORD_SCHEMA.names)[F.col("field")].alias("field_name")
    return (
        field_values.groupBy(*field_values.columns)
        .count()
        .groupBy("test_name", field_name)
        .agg(
            F.sum("count").alias("row_count"),
            total(F.when(~has_value, F.col("count"))).alias("null_count"),
            total(F.when(F.col("text") == "", F.col("count"))).alias("empty_count"),
            F.count_if(has_value).alias("distinct_count"),
        )
    )


def audit_duplicate_ids(
    measurements: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Find duplicate ids; `variants` is 1 for exact duplicates and higher for conflicting rows.

    Rows are compared by a SHA-256 digest of all columns to avoid shuffling log text.
    """

    def fingerprint_rows(df: DataFrame) -> DataFrame:
        digest = _row_digest(df).alias("digest")
        return df.select("id_hash", "id", "report_id", "bucket_date", digest)

    candidates = _aggregate_duplicate_ids(
        measurements, fingerprint_rows, broadcast_bytes
    )
    return (
        candidates.groupBy("id", "report_id", "bucket_date", "digest")
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("variants"),
            F.count_distinct("report_id").alias("report_count"),
            F.min("bucket_date").alias("first_date"),
            F.max("bucket_date").alias("last_date"),
        )
        .filter(F.col("copies") > 1)
    )


def find_coverage_gaps(
    measurements: DataFrame, test_names: Sequence[str] = TARGET_TESTS
) -> DataFrame:
    """Find gaps between successive upload dates for each country and test."""
    group_keys = ("country", "test_name")
    upload_dates = (
        select_runs(measurements, test_names)
        .filter(all_not_null("country", "bucket_date"))
        .select(*group_keys, "bucket_date")
        .distinct()
    )
    previous_date = F.lag("bucket_date").over(
        Window.partitionBy(*group_keys).orderBy("bucket_date")
    )
    gaps = upload_dates.withColumn("previous", previous_date).select(
        *group_keys,
        F.date_add("previous", 1).alias("gap_start"),
        F.date_sub("bucket_date", 1).alias("gap_end"),
        (F.datediff("bucket_date", "previous") - 1).alias("gap_days"),
    )
    return gaps.filter(F.col("gap_days") > 0)


def summarize_reports(
    measurements: DataFrame, small_group_rows: int = SMALL_GROUP_ROWS
) -> DataFrame:
    """Return each report's size, outcomes, time range and days from last measurement to upload.

    A distinct count distributes a report across tasks by id, shuffling nearly every row twice.
    Only large reports need that; the others are shuffled once. `small_group_rows` does not affect
    the result.
    """
    runs = select_runs(measurements, tests=None).filter(all_not_null("report_id"))
    small_groups, large_groups = split_by_group_size(
        runs, "report_id", small_group_rows
    )
    aggregates = {
        "row_count": F.count("*"),
        "successes": F.count_if("success"),
        "verdicts": F.count("success"),
        "first_time": F.min("measurement_start_time"),
        "last_time": F.max("measurement_start_time"),
        "last_upload": F.max("bucket_date"),
    }
    large_reports = large_groups.groupBy("report_id").agg(
        F.count_distinct("id").alias("distinct_ids"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return large_reports.unionByName(
        _summarize_small_reports(small_groups, aggregates)
    ).select(
        "report_id",
        "row_count",
        "distinct_ids",
        "successes",
        (F.col("verdicts") - F.col("successes")).alias("failures"),
        "first_time",
        "last_time",
        F.datediff("last_upload", utc_date(F.col("last_time"))).alias(
            "upload_lag_days"
        ),
    )


def probe_clock_errors(measurements: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Count timestamps inconsistent with their upload date, per probe software and version.

    A clock is `ahead` if the measurement is dated after its upload, and `behind` if dated more than
    `max_lag_days` before it. Reports grouped by measurement time put these rows on the wrong date.
    """
    lag_days = F.datediff("bucket_date", "measured_on")
    return (
        select_runs(measurements, tests=None)
        .filter(all_not_null("bucket_date", "measurement_start_time"))
        .groupBy("software_name", "software_version")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(lag_days < 0).alias("ahead"),
            F.count_if(lag_days > max_lag_days).alias("behind"),
        )
        .withColumn(
            "wrong_share", (F.col("ahead") + F.col("behind")) / F.col("row_count")
        )
    )


def group_linked_reports(measurements: DataFrame) -> DataFrame:
    """Group reports that share measurement ids, directly or transitively.

    `group_id` is the smallest report id in the connected component. Reports sharing an id are
    linked to the smallest of them rather than pairwise, so n reports give O(n) edges, not O(n^2).
    """
    reports = measurements.filter(all_not_null("report_id"))
    candidates = _aggregate_duplicate_ids(
        reports.select("id", "report_id"), lambda df: df
    )
    shared_ids = with_group_aggregates(
        candidates.select("id", "report_id").distinct(),
        keys=["id"],
        aggregates=[F.min("report_id").alias("hub"), F.count("*").alias("reports")],
        spread_by="report_id",
        having=F.col("reports") > 1,
    )
    edges = (
        shared_ids.filter(F.col("report_id") != F.col("hub"))
        .select("report_id", "hub")
        .distinct()
    )
    groups = with_group_aggregates(
        connected_components(edges.toDF("a", "b")).toDF("report_id", "component"),
        keys=["component"],
        aggregates=[
            F.min("report_id").alias("group_id"),
            F.count("*").alias("group_size"),
        ],
        spread_by="report_id",
    )
    return (
        reports.select("report_id")
        .distinct()
        .join(groups, "report_id", "left")
        .select(
            "report_id",
            F.coalesce("group_id", "report_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _typed_value_struct(field_index: int, field: StructField) -> Column:
    """Wrap a value in a struct with three typed columns, so fields of all types share a schema."""
    value = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    target_column = {StringType: "text", DoubleType: "real"}.get(
        type(field.dataType), "whole"
    )
    if target_column == "whole":
        value = value.cast("bigint")
    typed_columns = (
        (value if c == target_column else F.lit(None)).alias(c)
        for c in ("text", "whole", "real")
    )
    return F.struct(F.lit(field_index).alias("field"), *typed_columns)


def _summarize_small_reports(
    runs: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute `distinct_ids` and `aggregates` for each report with a single sort by id.

    `aggregates` must include `row_count`. They are also computed over the window, since a groupBy
    would add hash tables on top of the sort.
    """
    id_window = Window.partitionBy("report_id").orderBy(F.asc_nulls_first("id"))
    report_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The distinct id count is the last row's dense rank, minus one if null ids occupy rank 1.
    null_offset = F.first("id").over(report_window).isNull().cast("bigint")
    ranked = runs.select(
        "report_id",
        F.row_number().over(id_window).alias("row_no"),
        (F.dense_rank().over(id_window) - null_offset).alias("distinct_ids"),
        *(
            aggregate.over(report_window).alias(name)
            for name, aggregate in aggregates.items()
        ),
    )
    return ranked.filter(F.col("row_no") == F.col("row_count")).drop("row_no")


def _aggregate_duplicate_ids(
    df: DataFrame, aggregator: Aggregator, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Apply `aggregator` to the rows whose `id_hash` occurs more than once.

    Most ids are unique and can be filtered out by shuffling only their hashes. A hash collision
    only adds a unique id as a false positive.
    """
    hashed = df.filter(all_not_null("id")).withColumn("id_hash", F.xxhash64("id"))
    hash_counts = hashed.groupBy("id_hash").count()
    duplicate_hashes = checkpoint(
        hash_counts.filter(F.col("count") > 1).select("id_hash")
    )
    return aggregate_selected_keys(
        hashed, duplicate_hashes, aggregator, broadcast_bytes
    )


def _row_digest(df: DataFrame) -> Column:
    # Add zero to normalize -0.0 to 0.0; they compare equal but serialize differently.
    columns = (
        (
            (F.col(f.name) + 0.0).alias(f.name)
            if isinstance(f.dataType, DoubleType)
            else f.name
        )
        for f in df.schema
    )
    json_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), json_options), 256))
