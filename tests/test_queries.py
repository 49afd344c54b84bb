"""Test each built-in query against its reference SQL on sample, edge-case and empty tables."""

from collections import Counter

import pytest

from probelake.queries.index import all_queries, get_reference_sql
from tests.comparing import assert_matches_sql, get_physical_plan, rows_of, run_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_without_cross_joins_or_row_udfs(spark, tables, name):
    result_df = QUERIES[name](spark, tables)
    plan = get_physical_plan(result_df)
    assert_matches_sql(result_df, get_reference_sql(QUERIES[name]), tables)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_tables, name):
    result_df = QUERIES[name](spark, empty_tables)
    reference_sql = get_reference_sql(QUERIES[name])
    if reference_sql:
        assert_matches_sql(result_df, reference_sql, empty_tables)
    else:
        assert len(result_df.collect()) == (1 if name == "estimate_target_count" else 0)


@pytest.mark.parametrize("name", ["sorted_outcome_counts", "shared_outcome_summary"])
def test_sorted_reports_match_sql_row_order(spark, awkward_tables, name):
    key_columns = ["country", "platform", "success"]
    actual = QUERIES[name](spark, awkward_tables).toArrow().select(key_columns)
    expected = run_sql(get_reference_sql(QUERIES[name]), awkward_tables).select(
        key_columns
    )
    assert actual.to_pylist() == expected.to_pylist()


def test_preview_returns_up_to_two_input_rows_per_test_without_replacement(
    spark, tables
):
    preview = QUERIES["preview_test_records"](spark, tables).toArrow()
    row_numbers_sql = "SELECT test_name, unnest([1, 2][:count(*)]), count(*) FROM measurements GROUP BY 1"
    row_numbers = preview.select(["test_name", "row_no", "row_count"])
    assert rows_of(row_numbers) == rows_of(run_sql(row_numbers_sql, tables))

    records = run_sql(
        "SELECT test_name, id, bucket_date, probe_cc FROM measurements", tables
    )
    assert Counter(rows_of(preview.select(records.column_names))) <= Counter(
        rows_of(records)
    )


def test_daily_counts_print_first_hundred_rows_in_order(spark, sample_tables, capsys):
    QUERIES["daily_target_counts"](spark, sample_tables)
    printed_rows = [
        row.split("|")
        for row in capsys.readouterr().out.splitlines()
        if row.startswith("|")
    ]
    assert [int(cells[4]) for cells in printed_rows[1:]] == list(range(1, 101))


def test_count_pushes_down_key_filter_and_avoids_python_udfs(spark, sample_tables):
    plan = get_physical_plan(QUERIES["count_target_measurements"](spark, sample_tables))
    assert plan.count("StringStartsWith(object_key,autoclaved/jsonl/2020-)") == 2
    assert "line_no" not in plan
    assert "Arrow" not in plan and "Python" not in plan


def test_analytics_push_down_filters_and_prune_nested_columns(spark, sample_tables):
    plan = get_physical_plan(QUERIES["network_outliers"](spark, sample_tables))
    assert "EqualTo(test_name,vanilla_tor)" in plan
    assert "test_keys:struct<success:boolean>" in plan
