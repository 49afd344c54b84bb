"""Verify that report summaries are the same whether aggregated in one task or across many."""

import re
from datetime import date

import pytest

from probelake.analytics.quality import summarize_reports
from probelake.operators.joins import SMALL_GROUP_ROWS, split_by_group_size
from probelake.queries.quality import REPORT_SUMMARIES_SQL
from probelake.sources.tables import read_measurements
from tests.building import parse_utc, make_dataframe, make_measurement
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of

parametrize_group_threshold = pytest.mark.parametrize(
    "small_rows", [0, 2, SMALL_GROUP_ROWS], ids=["all large", "some large", "all small"]
)


def get_shuffle_keys(df) -> list[str]:
    """Execute `df` and return the partitioning keys of each shuffle whose first key is `report_id`."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((report_id.*?), \d+\)", plan)
    return sorted(re.sub(r"#\d+", "", key) for key in keys)


def test_small_reports_are_shuffled_once(spark, sample_tables):
    assert get_shuffle_keys(
        summarize_reports(read_measurements(spark, sample_tables))
    ) == ["report_id"]


def test_large_report_is_partitioned_by_measurement_id(spark):
    row_count = SMALL_GROUP_ROWS + 1
    rows = [
        make_measurement(report_id="large", id=str(i % 4_000)) for i in range(row_count)
    ]
    summary_df = summarize_reports(
        make_dataframe(spark, "measurements", [*rows, make_measurement(report_id="r")])
    )
    assert "report_id, id" in get_shuffle_keys(summary_df)
    assert [row[:3] for row in rows_of(summary_df)] == [
        ("large", row_count, 4_000),
        ("r", 1, 0),
    ]


@parametrize_group_threshold
def test_group_size_threshold_does_not_affect_summaries(spark, tables, small_rows):
    summary_df = summarize_reports(read_measurements(spark, tables), small_rows)
    assert_matches_sql(summary_df, REPORT_SUMMARIES_SQL, tables)


@parametrize_group_threshold
def test_nulls_are_skipped_and_duplicate_ids_count_once(spark, small_rows):
    early = parse_utc("2020-04-28 23:59:59")
    late = parse_utc("2020-05-03 00:00:00")
    rows = [
        *[
            make_measurement(
                report_id="r", id="a", success=True, measurement_start_time=late
            )
        ]
        * 2,
        make_measurement(
            report_id="r", id="A", success=False, bucket_date=date(2020, 5, 2)
        ),
        make_measurement(report_id="r", id="", bucket_date=None),
        *[make_measurement(report_id="r", id=None, measurement_start_time=early)] * 2,
        make_measurement(report_id="R", id="a", measurement_start_time=early),
        *[{"report_id": ""}] * 2,
        make_measurement(report_id=None, id="a"),
    ]
    assert_same_rows(
        summarize_reports(make_dataframe(spark, "measurements", rows), small_rows),
        [
            ("r", 6, 3, 2, 1, early, late, -1),
            ("R", 1, 1, 0, 0, early, early, 3),
            ("", 2, 0, 0, 0, None, None, None),
        ],
    )
    assert summarize_reports(
        make_dataframe(spark, "measurements", []), small_rows
    ).isEmpty()


def test_split_keeps_skewed_groups_intact_when_keys_far_outnumber_slots(
    spark, monkeypatch
):
    monkeypatch.setattr("probelake.operators.joins._GROUP_SLOTS", 32)
    key_expr = "CASE id % 5 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id DIV 5 END AS key"
    df = spark.range(20_000, numPartitions=8).selectExpr(key_expr, "id")
    small_group_rows, large_group_rows = map(
        rows_of, split_by_group_size(df, "key", small_rows=10)
    )
    assert_same_rows(small_group_rows + large_group_rows, df)
    small_keys, large_keys = (
        {key for key, _ in rows} for rows in (small_group_rows, large_group_rows)
    )
    assert {-1, None} <= large_keys and not small_keys & large_keys
    assert len(small_keys) > 10 * len(large_keys)
