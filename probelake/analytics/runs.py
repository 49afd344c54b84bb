"""Reports on direct connection attempts: outcomes, runtimes, errors and bootstrap stages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.numbers import is_finite
from probelake.functions.times import CLOCK_PATTERN, DATE_PATTERN
from probelake.operators.attempts import all_not_null, select_runs
from probelake.operators.joins import join_null_safe
from probelake.operators.outcomes import (
    OUTCOME_KEYS,
    mean_runtime,
    merged_sums,
    outcome_sums,
)
from probelake.operators.percentiles import exact_percentiles

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_SUBTOTAL_FLAGS = dict(
    zip(("all_countries", "all_platforms", "all_outcomes"), OUTCOME_KEYS)
)

_PROGRESS_LINE = (
    rf"(?dm)^{DATE_PATTERN} {CLOCK_PATTERN} \[notice\] progress \d{{1,3}}% \([a-z_]+\)$"
)
_TIME_LENGTH = len("2020-05-01 09:30:02")


def outcome_subtotals(measurements: DataFrame) -> DataFrame:
    """Build the outcome report with all subtotals; `all_` flags distinguish them from null keys.

    The cube runs on pre-aggregated sums to avoid expanding each measurement into eight rows.
    """
    base_sums = select_runs(measurements).groupBy(*OUTCOME_KEYS).agg(*outcome_sums())
    flags = (
        (F.grouping(key) == 1).alias(flag) for flag, key in _SUBTOTAL_FLAGS.items()
    )
    cube = base_sums.cube(*OUTCOME_KEYS).agg(*flags, *merged_sums())
    return cube.select(*_SUBTOTAL_FLAGS, *OUTCOME_KEYS, "count", mean_runtime())


def runtime_percentiles(measurements: DataFrame) -> DataFrame:
    """Compute exact percentiles and timeout counts over finite runtimes for each outcome group."""
    runs = select_runs(measurements).filter(is_finite(F.col("test_runtime")))
    count_conditions = {
        "runtime_count": F.lit(True),
        "timed_out": F.col("test_runtime") >= F.col("timeout"),
    }
    runtime_stats = exact_percentiles(
        runs, OUTCOME_KEYS, "test_runtime", PERCENTILES, count_conditions
    )
    return runtime_stats.select(
        *OUTCOME_KEYS, "runtime_count", *PERCENTILES, "timed_out"
    )


def top_errors_by_country(measurements: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each country's `top_n` most common errors and their share of its failures.

    Errors are high-cardinality free text, so totals are joined separately, which lets Spark apply
    the rank limit before the shuffle.
    """
    error_counts = (
        select_runs(measurements)
        .filter(~F.col("success"))
        .groupBy("country", "error")
        .agg(F.count("*").alias("failures"))
    )
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(F.desc("failures"), "error")
    )
    ranked = error_counts.select(
        "country", rank.alias("error_rank"), "error", "failures"
    )
    totals = error_counts.groupBy("country").agg(
        F.sum("failures").alias("all_failures")
    )
    top_errors = join_null_safe(
        ranked.filter(F.col("error_rank") <= top_n), totals, ["country"]
    )
    share = F.col("failures") / F.col("all_failures")
    return top_errors.select(*ranked.columns, share.alias("failure_share"))


def bootstrap_funnel(measurements: DataFrame) -> DataFrame:
    """Count the runs that `reached` and `stopped` at each bootstrap stage, per country.

    `stage_summary` is the most common description among the runs that stopped at that stage.
    """
    summary = F.col("tor_progress_summary")
    most_common = F.min(F.when(summary.isNotNull(), F.struct(-F.col("count"), summary)))
    stage_counts = (
        select_runs(measurements)
        .filter(all_not_null("tor_progress"))
        .groupBy("country", "tor_progress", summary)
        .count()
        .groupBy("country", "tor_progress")
        .agg(
            most_common["tor_progress_summary"].alias("stage_summary"),
            F.sum("count").alias("stopped"),
        )
    )
    country_window = Window.partitionBy("country")
    reached_count = F.sum("stopped").over(
        country_window.orderBy(F.desc("tor_progress"))
    )
    return stage_counts.withColumn("reached", reached_count).withColumn(
        "reached_share", F.col("reached") / F.sum("stopped").over(country_window)
    )


def bootstrap_stage_times(measurements: DataFrame) -> DataFrame:
    """Compute bootstrap stage durations per platform from the progress lines in the logs.

    A step is the interval between consecutive progress lines. Steps are computed within each log's
    row to avoid shuffling log text.
    """
    lines = F.regexp_extract_all("tor_log", F.lit(_PROGRESS_LINE), F.lit(0))

    def parse_progress_line(line: Column) -> Column:
        timestamp = F.substring(line, 1, _TIME_LENGTH).try_cast("timestamp_ntz")
        return F.struct(
            timestamp.alias("time"), F.substring_index(line, " ", -2).alias("stage")
        )

    events = F.filter(
        F.transform(lines, parse_progress_line), lambda event: event["time"].isNotNull()
    )
    # Passing through explode prevents Spark from re-parsing the log for each use of `marks`.
    logs = select_runs(measurements).select(
        "platform", F.explode(F.array(events)).alias("marks")
    )
    previous_event = F.get("marks", F.col("position") - 1)
    seconds = (F.col("mark.time") - previous_event["time"]).cast("bigint")
    stage_stats = (
        logs.select("*", F.posexplode("marks").alias("position", "mark"))
        .filter(F.col("position") > 0)
        .groupBy("platform", "mark.stage")
        .agg(
            F.count("*").alias("steps"),
            F.sum(seconds).alias("sum"),
            F.max(seconds).alias("max"),
        )
    )
    progress = F.regexp_extract("stage", r"\d+", 0).cast("int").alias("progress")
    tag = F.regexp_extract("stage", "[a-z_]+", 0).alias("tag")
    return stage_stats.groupBy("platform", progress, tag).agg(
        F.sum("steps").alias("step_count"),
        (F.sum("sum") / F.sum("steps")).alias("avg_seconds"),
        F.max("max").alias("max_seconds"),
    )
