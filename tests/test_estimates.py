"""Tests comparing sketch and sampling estimates with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from probelake.analytics import sketches
from probelake.plans.estimation import estimate_target_count
from probelake.queries import counting, estimates
from probelake.queries.sql_parts import RUNS
from tests.building import (
    make_dataframe,
    key,
    make_json_line,
    make_measurement,
    make_table_archive,
)
from tests.comparing import rows_of, run_sql


def generate_measurements(spark, count, **columns):
    """Return `count` copies of a measurement in eight partitions, deriving `columns` from index `n`."""
    base_df = make_dataframe(spark, "measurements", [make_measurement()])
    indexed_df = base_df.withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    )
    return indexed_df.repartition(8).withColumns(columns)


def test_distinct_estimates_are_close_to_exact_counts(spark, tables):
    expected = run_sql(
        """
        SELECT probe_cc, period, count(*), count(DISTINCT id), count(DISTINCT report_id),
            count(DISTINCT probe_asn)
        FROM (SELECT *, unnest([strftime(bucket_date, '%Y-%m'), 'all']) AS period FROM measurements)
        WHERE bucket_date IS NOT NULL GROUP BY ALL""",
        tables,
    )
    actual = rows_of(estimates.approx_distinct_coverage(spark, tables))
    for row, expected_row in zip(actual, rows_of(expected), strict=True):
        assert row[:3] == expected_row[:3]
        for estimate, count in zip(row[3:], expected_row[3:]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_distinct_estimates_deduplicate_across_days(spark, output):
    n = F.col("n")
    day = F.date_add(F.lit(date(2020, 5, 1)), n % 7)
    measurements_df = generate_measurements(
        spark, 300_000, id=(n % 100_000).cast("string"), bucket_date=day
    )
    daily_sketches_df = sketches.store_daily_sketches(measurements_df, str(output))
    for row in sketches.estimate_distinct_counts(daily_sketches_df).collect():
        assert abs(row.approx_ids - 100_000) < 3_000
        assert (row.approx_reports, row.approx_networks) == (0, 1)


def test_quantiles_are_observed_runtimes_within_rank_tolerance(spark, tables):
    sorted_runtimes = run_sql(
        f"""
        SELECT test_name, platform, list(test_runtime ORDER BY test_runtime) FROM {RUNS}
        WHERE isfinite(test_runtime) GROUP BY ALL""",
        tables,
    )
    actual = rows_of(estimates.approx_runtime_quantiles(spark, tables))
    for row, (*group_key, values) in zip(actual, rows_of(sorted_runtimes), strict=True):
        assert row[:3] == (*group_key, len(values))
        tolerance = 0.005 * len(values) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_quantiles_are_accurate_for_group_much_larger_than_sketch(spark):
    measurements_df = generate_measurements(
        spark, 300_000, test_runtime=F.col("n") / 300_000
    )
    (row,) = sketches.runtime_quantiles(measurements_df).collect()
    assert np.allclose(
        [row.p50, row.p90, row.p99], [0.5, 0.9, 0.99], rtol=0, atol=0.001
    )


def test_frequent_inputs_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("n") % 1000
    input_col = (
        F.when(bucket < 10, "exactly one percent")
        .when(bucket < 14, "too rare")
        .when(bucket < 114, "")
        .otherwise(F.col("n").cast("string"))
    )
    measurements_df = generate_measurements(spark, 200_000, input=input_col)
    edge_cases_df = make_dataframe(
        spark,
        "measurements",
        [make_measurement(), make_measurement(test_name=None, input="x")],
    )
    actual = sketches.frequent_inputs(
        measurements_df.drop("n").unionByName(edge_cases_df)
    ).collect()
    expected = {"exactly one percent": 2_000, "": 20_000}
    assert sorted(row.input for row in actual) == sorted(expected)
    for row in actual:
        assert (
            row.test_rows == 200_000
            and abs(row.approx_count - expected[row.input]) <= 500
        )


def test_confidence_interval_contains_exact_count_on_sample_tables(
    spark, sample_tables
):
    ((exact_count,),) = rows_of(
        run_sql(counting.COUNT_TARGET_MEASUREMENTS_SQL, sample_tables)
    )
    (row,) = counting.estimate_target_count(spark, sample_tables).collect()
    assert row.lower_bound <= exact_count <= row.upper_bound
    assert row.sampled_objects < row.listed_objects / 3


def test_count_estimate_is_unbiased_with_skewed_object_sizes(spark, tmp_path):
    rng = np.random.default_rng(9)
    target_counts = [3000, *rng.integers(0, 9, 1200)]
    other_counts = rng.integers(0, 3, 1201)
    objects = {
        key(report=n): [make_json_line()] * target_count
        + [make_json_line("dns_check"), ""] * other_count
        for n, (target_count, other_count) in enumerate(
            zip(target_counts, other_counts)
        )
    }
    archive = make_table_archive(spark, tmp_path, objects)
    exact_count = sum(target_counts)
    rows = [estimate_target_count(archive, seed=seed).first() for seed in range(10)]
    assert sum(row.lower_bound <= exact_count <= row.upper_bound for row in rows) >= 8
    assert abs(np.mean([row.estimated_count for row in rows]) / exact_count - 1) < 0.05

    full_scan = estimate_target_count(archive, fraction=1).first()
    assert (
        full_scan.lower_bound
        == full_scan.estimated_count
        == full_scan.upper_bound
        == exact_count
    )
