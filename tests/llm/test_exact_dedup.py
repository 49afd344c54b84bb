"""Test exact deduplication against SQL, covering spills, salted groups and hash collisions."""

import pyarrow.parquet as pq
import pytest

from probelake.llm import exact_dedup
from probelake.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from probelake.workspace import with_default_settings
from tests.comparing import assert_matches_sql, get_physical_plan, rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    make_documents_table,
)


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(exact_duplicates(spark, corpus), EXACT_DUPLICATES_SQL, corpus)


def test_full_buckets_spill_recursively_and_salted_groups_are_merged(
    spark, tmp_path, monkeypatch
):
    rows = [
        (n, generate_text(60, 0 if n % 3 == 0 else n % 200)) for n in range(600, 0, -1)
    ]
    rows += [
        rows[-3],
        (None, rows[0][1]),
        (700, generate_text(2000, 1)),
        (701, generate_text(2000, 1)),
    ]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    first_buckets = []
    original_settle = exact_dedup._settle

    def settle_spy(records, total_bytes, memory_bytes, first_bucket=0):
        first_buckets.append(first_bucket)
        return original_settle(records, total_bytes, memory_bytes, first_bucket)

    monkeypatch.setattr(exact_dedup, "_settle", settle_spy)
    documents_df = make_documents_df(spark, rows)
    groups_df = exact_dedup.exact_duplicate_groups(
        documents_df, memory_bytes=900, crowd=9
    )
    assert_matches_sql(groups_df.drop("text_hash"), EXACT_DUPLICATES_SQL, str(tmp_path))
    assert len(set(first_buckets)) > 2


@pytest.mark.parametrize("split_groups", [0, 1])
def test_bucket_size_is_bounded_when_many_rows_share_an_id(
    spark, tmp_path, monkeypatch, split_groups
):
    rows = [(7, "the same")] * 500 + [(None, "the  same")] * 100 + [(3, "another")] * 40
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    rows_per_entry = []
    original_settle = exact_dedup._settle

    def settle_spy(*args):
        result_df = original_settle(*args)
        rows_per_entry.extend(
            count for _, count in rows_of(result_df.groupBy("entry").count())
        )
        return result_df

    monkeypatch.setattr(exact_dedup, "_settle", settle_spy)
    monkeypatch.setattr(exact_dedup, "SPLIT_GROUPS", split_groups)
    groups_df = exact_dedup.exact_duplicate_groups(
        make_documents_df(spark, rows), memory_bytes=64 * 64
    )
    assert_matches_sql(groups_df.drop("text_hash"), EXACT_DUPLICATES_SQL, str(tmp_path))
    assert max(rows_per_entry) <= 64


def test_hash_table_compares_content_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(exact_dedup, "xxh3_64_intdigest", lambda content: 63)
    hash_table = exact_dedup.ContentHashTable()
    assert [hash_table.entry_of(b"%d" % (n % 150)) for n in range(300)] == [
        *range(150)
    ] * 2


def test_deduplication_leaves_retained_rows_unchanged(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    duplicate_indices = {1, 5, 6, 9}
    expected = [
        row
        for index, row in enumerate(EDGE_CASE_ROWS)
        if index not in duplicate_indices
    ]
    assert [row[:4] for row in rows_of(deduped_df)] == rows_of(expected)


def test_row_selection_shuffles_text_once(spark, sample_tables):
    documents_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    deduped_df = exact_dedup.drop_exact_duplicates(documents_df)
    plan_nodes = get_physical_plan(
        with_default_settings(deduped_df, {"spark.sql.autoBroadcastJoinThreshold": -1})
    ).split("\n\n")[1:]
    assert sum("Exchange" in node and "row#" in node for node in plan_nodes) == 1
