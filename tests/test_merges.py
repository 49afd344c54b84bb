"""Tests for incremental merges and upserts into versioned tables."""

from datetime import date

import pytest

from probelake.plans.catalog import ObjectCatalog
from probelake.plans.merges import PRECEDENCE_COLUMNS, LatestMeasurements, OutcomeTotals
from probelake.queries.catalog import MERGE_OBJECT_EVENTS_SQL
from probelake.sources.tables import read_table
from probelake.sources.versions import CommitLog, SnapshotTables
from tests.building import make_dataframe, make_measurement
from tests.comparing import assert_matches_sql, rows_of

APRIL, MAY = date(2020, 4, 1), date(2020, 5, 1)


def test_catalog_handles_interruptions_replays_and_late_events(
    spark, awkward_tables, output, stop_at_commit
):
    listing_df = read_table(spark, awkward_tables, "archive_objects")
    events_df = read_table(spark, awkward_tables, "object_events")
    catalog = ObjectCatalog(spark, str(output))
    catalog.reset(listing_df)
    with stop_at_commit(2):
        catalog.apply(events_df)
    assert rows_of(catalog.read().drop("origin")) == rows_of(listing_df)

    for predicate in ("event_id >= 50", "event_id < 50", "event_id < 70"):
        catalog.apply(events_df.filter(predicate))
    assert_matches_sql(catalog.read(), MERGE_OBJECT_EVENTS_SQL, awkward_tables)


def test_merge_replaces_measurement_only_with_higher_precedence_row(
    spark, output, stop_at_commit
):
    def make_batch(*rows):
        measurements = [
            make_measurement(id=id_, bucket_date=day, probe_city=city)
            for id_, day, city in rows
        ]
        return make_dataframe(spark, "measurements", measurements)

    table = LatestMeasurements(spark, str(output))
    first_df = make_batch(
        ("a", MAY, "stays"), ("b", None, "loses"), (None, MAY, "aside")
    )
    assert [table.merge("first", first_df), table.merge("first", first_df)] == [
        True,
        False,
    ]
    second_df = make_batch(
        ("a", APRIL, "too old"), ("b", APRIL, "wins"), ("c", None, "new")
    )
    with stop_at_commit(2):
        table.merge("second", second_df)
    assert rows_of(table.read()["id", "probe_city"]) == [("a", "stays"), ("b", "loses")]

    table.merge("second", second_df)
    table.merge("second, sent again", second_df)
    merged_rows = rows_of(table.read()["id", "probe_city"])
    assert merged_rows == [("a", "stays"), ("b", "wins"), ("c", "new")]
    assert rows_of(table.quarantine()["probe_city", "version"]) == [("aside", 1)]


def test_single_key_batch_rewrites_one_bucket(spark, tmp_path):
    latest_table = LatestMeasurements(spark, str(tmp_path / "latest"))
    rows = [make_measurement(id=str(n)) for n in range(500)]
    latest_table.merge("many", make_dataframe(spark, "measurements", rows))
    catalog = ObjectCatalog(spark, str(tmp_path / "catalog"))
    catalog.reset(
        make_dataframe(spark, "archive_objects", [(str(n), n) for n in range(500)])
    )
    initial_file_sets = [
        set(table.read().inputFiles()) for table in (latest_table, catalog)
    ]

    latest_table.merge("one", make_dataframe(spark, "measurements", rows[:1]))
    catalog.apply(make_dataframe(spark, "object_events", [(1, "7", "put")]))
    for table, files_before in zip((latest_table, catalog), initial_file_sets):
        assert (
            len(files_before) == 32
            and len(files_before ^ set(table.read().inputFiles())) == 2
        )
        assert table.read().count() == 500
    with pytest.raises(ValueError, match="not partitioned by"):
        ObjectCatalog(spark, str(tmp_path / "catalog"), buckets=5)


def test_merge_finds_affected_buckets_without_full_scan_of_large_batch(spark, output):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    num_rows, num_partitions = 2_000, 10
    precedence_exprs = (f"id % 3 AS {name}" for name in PRECEDENCE_COLUMNS)
    source_df = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "string(nullif(id, 0)) AS id", *precedence_exprs
    )
    batch_df = source_df.mapInArrow(count_rows_read, source_df.schema)
    table = LatestMeasurements(spark, str(output), buckets=4)

    # The batch is scanned twice: once for the latest rows and once for the quarantined rows.
    table.merge("first", batch_df)
    assert rows_read.value == 2 * num_rows
    rows_read.value = 0
    table.merge("second", batch_df)
    assert 2 * num_rows <= rows_read.value <= 2 * num_rows + num_rows // num_partitions
    assert rows_of(table.read()) == rows_of(source_df.filter("id IS NOT NULL"))


@pytest.mark.parametrize(
    ("ids", "rewritten"),
    [
        ([], 0),
        ([None] * 100, 0),
        (["7"] * 100, 1),
        (["7"] * 100 + [None, None, "", *map(str, range(50))], 4),
        ([*map(str, range(100))] * 2, 4),
    ],
    ids=["empty", "no ids", "one id", "other ids come late", "all ids twice"],
)
def test_edge_case_batches_rewrite_only_affected_buckets(spark, output, ids, rewritten):
    def make_batch(ids, day):
        rows = [make_measurement(id=id_, bucket_date=day) for id_ in ids]
        return make_dataframe(spark, "measurements", rows).coalesce(1)

    table = LatestMeasurements(spark, str(output), buckets=4)
    date_by_id = dict.fromkeys(map(str, range(50)), APRIL)
    table.merge("undated", make_batch(ids, None))
    table.merge("april", make_batch(date_by_id, APRIL))
    files_before = set(table.read().inputFiles())

    table.merge("may", make_batch(ids, MAY))
    assert len(files_before - set(table.read().inputFiles())) == rewritten
    date_by_id |= {id_: MAY for id_ in ids if id_ is not None}
    assert rows_of(table.read()["id", "bucket_date"]) == sorted(date_by_id.items())
    expected_quarantine = [(None, 1), (MAY, 3)] * ids.count(None)
    assert rows_of(table.quarantine()["bucket_date", "version"]) == rows_of(
        expected_quarantine
    )


def test_totals_weight_mean_by_runtime_count_and_ignore_replays(spark, output):
    def add_batch(batch_id, *runtimes):
        batch_df = make_dataframe(
            spark, "measurements", [make_measurement(test_runtime=r) for r in runtimes]
        )
        return OutcomeTotals(spark, str(output)).add(batch_id, batch_df)

    assert [
        add_batch("a", 1.0, 2.0, None),
        add_batch("b", 6.0),
        add_batch("a", 9.0),
    ] == [True, True, False]
    assert rows_of(OutcomeTotals(spark, str(output)).read()) == [
        ("DE", "linux", None, 4, 3.0, MAY)
    ]


def test_retention_deletes_only_versions_from_same_writer(spark, output):
    SnapshotTables(spark, str(output)).replace({"rows": spark.range(1)})
    tables = SnapshotTables(spark, str(output), retain=1)
    for num_rows in (2, 3):
        tables.replace({"rows": spark.range(num_rows)})
    assert sorted(version_dir.name for version_dir in output.glob("rows/*")) == [
        "version=1",
        "version=3",
    ]
    assert tables.read("rows").count() == 3


def test_commit_log_rejects_duplicate_commit(spark, output):
    CommitLog(spark, str(output)).commit(1, by="first")
    with pytest.raises(FileExistsError):
        CommitLog(spark, str(output)).commit(1, by="second")
    assert CommitLog(spark, str(output)).last_note() == {"by": "first"}
