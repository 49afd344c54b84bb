"""Approximate statistics that use bounded memory per group, regardless of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.analytics.runs import PERCENTILES
from probelake.functions.numbers import is_finite
from probelake.operators.attempts import all_not_null, select_runs
from probelake.workspace import (
    checkpoint,
    bind_to_session,
    store,
    with_default_settings,
)

# Columns to count distinct values of, keyed by sketch name.
SKETCH_COLUMNS = {"ids": "id", "reports": "report_id", "networks": "probe_asn"}

# 2**14 registers take 16 KB at most and give a standard error of 0.8%.
_SKETCH_BITS = 14

# By default, a task falls back to sort-based aggregation once it holds sketches for 128 groups.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 1024
}


def store_daily_sketches(measurements: DataFrame, output: str) -> DataFrame:
    """Overwrite the table `output/sketches` and return it.

    It holds `row_count` and a HyperLogLog sketch of each of `SKETCH_COLUMNS` per country and
    upload date.
    """
    # Hash the values first because the sketch ignores empty strings.
    sketches = (
        F.hll_sketch_agg(
            F.when(all_not_null(column), F.xxhash64(column)), _SKETCH_BITS
        ).alias(name)
        for name, column in SKETCH_COLUMNS.items()
    )
    runs = select_runs(measurements, tests=None).filter(all_not_null("bucket_date"))
    daily_sketches = runs.groupBy("country", "bucket_date").agg(
        F.count("*").alias("row_count"), *sketches
    )
    stored_sketches = store(
        with_default_settings(daily_sketches, _HASH_AGGREGATE_CONF),
        f"{output}/sketches",
    )
    return bind_to_session(stored_sketches, measurements.sparkSession)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct counts per country, by month and for `all`."""
    periods = F.array(F.date_format("bucket_date", "yyyy-MM"), F.lit("all"))
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in SKETCH_COLUMNS
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("country", "period")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def runtime_quantiles(measurements: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles of finite runtimes per test and platform.

    The relative rank error is at most 1/`accuracy`.
    """
    quantiles = F.percentile_approx(
        "test_runtime", list(PERCENTILES.values()), accuracy
    )
    runtime_stats = (
        select_runs(measurements, tests=None)
        .filter(is_finite(F.col("test_runtime")))
        .groupBy("test_name", "platform")
        .agg(
            F.count("*").alias("runtime_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
    return bind_to_session(
        checkpoint(with_default_settings(runtime_stats, _HASH_AGGREGATE_CONF)),
        measurements.sparkSession,
    )


def frequent_inputs(measurements: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find inputs in roughly `min_share` or more of a test's rows, using a frequent-items sketch.

    The count error is below 0.25 * `min_share` of the rows, so a threshold of 0.75 * `min_share`
    includes every input that reaches `min_share` and excludes all below 0.5 * `min_share`.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(30 / min_share)
    top_inputs = F.expr(f"approx_top_k(input, {top_k}, {max_items_tracked})")
    return (
        measurements.filter(all_not_null("test_name", "input"))
        .groupBy("test_name")
        .agg(top_inputs.alias("top"), F.count("*").alias("test_rows"))
        .select(
            "test_name", F.inline("top").alias("input", "approx_count"), "test_rows"
        )
        .filter(F.col("approx_count") >= 0.75 * min_share * F.col("test_rows"))
    )
