"""Streaming per-network state: activity sessions and relay network connectivity status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, time_slot
from probelake.operators.attempts import (
    NETWORK,
    select_attempts,
    all_not_null,
    select_runs,
)
from probelake.sources.partitioned_tables import (
    PartitionedTables,
    day_buckets,
    hash_buckets,
)
from probelake.streaming.live import RowFilter, LiveTable, merge_batches

_OPEN_FAILURES_SCHEMA = (
    "country string, probe_asn string, time timestamp, failures bigint"
)
_STATUS_SCHEMA = (
    "country string, probe_asn string, last_attempt timestamp, last_success timestamp, "
    "failures_since bigint"
)


def keep_sessions(
    measurements: DataFrame,
    output: str,
    gap_seconds: int = 30 * 60,
    every: str | None = None,
) -> LiveTable:
    """Sessionize each network's measurements, allowing gaps of at most `gap_seconds`.

    Measurements in the same `gap_seconds` time slot always share a session, so each batch is
    pre-aggregated to one span per network and slot. Only those spans are then sorted and merged
    with nearby stored sessions, which also lets a late-arriving row merge two existing sessions.
    """
    spark = measurements.sparkSession
    tables = PartitionedTables(spark, output, day_buckets("first_time"))
    event_time = F.col("measurement_start_time")
    runs_df = select_runs(measurements, tests=None).filter(
        all_not_null("probe_asn", "measurement_start_time")
    )
    events_df = runs_df.select(
        "probe_asn",
        event_time.alias("first_time"),
        event_time.alias("last_time"),
        F.lit(1).cast("bigint").alias("row_count"),
        F.col("success").eqNullSafe(False).cast("bigint").alias("failures"),
    )

    def read_sessions() -> DataFrame:
        return tables.read("sessions", or_empty=events_df.schema)

    def merge_batch(
        batch_df: DataFrame, cache: RowFilter
    ) -> tuple[dict[str, DataFrame], set[str]]:
        slot = time_slot(F.col("first_time"), gap_seconds)
        slot_spans_df = cache(_merge_spans(batch_df.withColumn("span", slot)))
        affected_df = cache(
            _find_sessions_within_gap(read_sessions(), slot_spans_df, gap_seconds)
        )
        window = Window.partitionBy("probe_asn").orderBy("first_time")
        prev_max_end = F.max("last_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = F.unix_micros("first_time") - F.unix_micros(prev_max_end)
        spans_df = slot_spans_df.unionByName(affected_df)
        merged_df = _merge_spans(
            spans_df.withColumn(
                "opens", idle_micros > gap_seconds * MICROS_PER_SECOND
            ).withColumn("span", F.count_if("opens").over(window))
        )
        affected_partitions = tables.partitions_of(spans_df)
        existing_df = tables.read("sessions", events_df.schema, affected_partitions)
        unchanged_df = existing_df.join(
            affected_df, ["probe_asn", "first_time"], "left_anti"
        )
        return {"sessions": merged_df.unionByName(unchanged_df)}, affected_partitions

    return LiveTable(
        merge_batches(events_df, tables, merge_batch, every), read_sessions
    )


def keep_status(
    measurements: DataFrame, output: str, every: str | None = None
) -> LiveTable:
    """Track each network's last attempt, last success, and failure count since that success.

    A late-arriving success can fall between failures already counted, so a running count is not
    enough. The `open_failures` table holds the timestamps of failures with no later success.
    Storing them as table rows means they do not have to fit in a single task.
    """
    spark = measurements.sparkSession
    tables = PartitionedTables(spark, output, hash_buckets(*NETWORK))
    network_keys = list(NETWORK)
    event_time = F.col("time")
    is_success = F.col("success")
    attempts_df = (
        select_attempts(measurements)
        .select(
            *network_keys, F.col("measurement_start_time").alias("time"), is_success
        )
        .filter(all_not_null(*network_keys, "time"))
    )

    def merge_batch(
        batch_df: DataFrame, cache: RowFilter
    ) -> tuple[dict[str, DataFrame], set[str]]:
        time_cols = {
            "last_attempt": event_time,
            "last_success": F.when(is_success, event_time),
        }
        batch_times_df = cache(_latest_times(batch_df.withColumns(time_cols)))
        affected_partitions = tables.partitions_of(batch_times_df)
        existing_status_df = tables.read("status", _STATUS_SCHEMA, affected_partitions)
        existing_times_df = existing_status_df.join(
            batch_times_df, network_keys, "left_semi"
        ).select(*batch_times_df.columns)
        changed_df = cache(_latest_times(batch_times_df.union(existing_times_df)))

        def filter_open_failures(failures_df: DataFrame) -> DataFrame:
            is_open = F.col("last_success").isNull() | (
                event_time > F.col("last_success")
            )
            return failures_df.join(changed_df, network_keys, "left").filter(is_open)

        existing_failures_df = tables.read(
            "open_failures", _OPEN_FAILURES_SCHEMA, affected_partitions
        )
        new_failures_df = (
            filter_open_failures(batch_df.filter(~is_success))
            .groupBy(*network_keys, event_time)
            .count()
        )
        open_failures_df = cache(
            new_failures_df.toDF(*existing_failures_df.columns).union(
                filter_open_failures(existing_failures_df)[existing_failures_df.columns]
            )
        )
        counts_df = open_failures_df.groupBy(*network_keys).agg(
            F.sum("failures").alias("failures_since")
        )
        updated_df = changed_df.join(counts_df, network_keys, "left").fillna(
            0, ["failures_since"]
        )
        unchanged_df = existing_status_df.join(changed_df, network_keys, "left_anti")
        return {
            "open_failures": open_failures_df,
            "status": updated_df.unionByName(unchanged_df),
        }, affected_partitions

    query = merge_batches(attempts_df, tables, merge_batch, every)
    return LiveTable(query, lambda: tables.read("status", or_empty=_STATUS_SCHEMA))


def _find_sessions_within_gap(
    sessions_df: DataFrame, spans_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return sessions within `gap_seconds` of any of their network's daily ranges in `spans_df`."""
    daily_spans_df = _merge_spans(
        spans_df.withColumn("span", time_slot(F.col("first_time"), SECONDS_PER_DAY))
    )
    gap_micros = gap_seconds * MICROS_PER_SECOND
    padded_ranges_df = daily_spans_df.select(
        F.col("probe_asn").alias("network"),
        (F.unix_micros("first_time") - gap_micros).alias("since"),
        (F.unix_micros("last_time") + gap_micros).alias("until"),
    )

    def overlaps(start_micros: Column, end_micros: Column) -> Column:
        ends_after_start = F.col("last_time") >= F.timestamp_micros(
            start_micros.cast("bigint")
        )
        return ends_after_start & (
            F.col("first_time") <= F.timestamp_micros(end_micros.cast("bigint"))
        )

    # Push the batch's overall time range down to the scan so that it can skip older files.
    bounds = map(F.lit, padded_ranges_df.agg(F.min("since"), F.max("until")).first())
    join_condition = (F.col("probe_asn") == F.col("network")) & overlaps(
        F.col("since"), F.col("until")
    )
    return sessions_df.filter(overlaps(*bounds)).join(
        padded_ranges_df, join_condition, "left_semi"
    )


def _latest_times(df: DataFrame) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in ("last_attempt", "last_success"))
    return df.groupBy(*NETWORK).agg(*max_exprs)


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    merged_df = spans_df.groupBy("probe_asn", "span").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("row_count").alias("row_count"),
        F.sum("failures").alias("failures"),
    )
    return merged_df.drop("span")
