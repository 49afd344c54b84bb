"""Tests for building and processing manifests."""

import random
from collections import defaultdict

import pytest
from probelake.plans.manifests import (
    build_balanced_manifests,
    build_configured_manifests,
    build_manifests,
)
from probelake.sources.archive import TableArchive
from tests.awkward import CONFIGS
from tests.building import (
    add_parquet_file,
    make_dataframe,
    key,
    make_json_line,
    make_table_archive,
    read_text_lines,
)
from tests.comparing import rows_of

EARLY = key("tor", "2020-05-01")
LATE = key("psiphon", "2020-05-28")


@pytest.fixture
def archive(spark, tmp_path):
    objects = {
        EARLY: [make_json_line("tor")] * 2,
        LATE: [make_json_line("psiphon")],
        key("dns_check"): [],
    }
    return make_table_archive(spark, tmp_path / "tables", objects)


def test_build_manifests_writes_plain_text_and_is_idempotent(archive, output):
    for _ in range(2):
        build_manifests(archive, str(output))
    keys_by_partition = {
        partition.name: read_text_lines(partition)
        for partition in output.glob("postfix=*")
    }
    assert keys_by_partition == {
        "postfix=2020-05-0": [EARLY],
        "postfix=2020-05-2": [LATE],
    }


def test_rerun_removes_stale_keys_and_preserves_other_postfixes(archive, output):
    build_manifests(archive, str(output))
    rerun_df = build_manifests(
        archive, str(output), postfixes=["2020-05-0"], test_names=["psiphon"]
    )
    assert rows_of(rerun_df) == [("2020-05-2", LATE)]


def test_key_is_listed_under_each_overlapping_postfix(archive, output):
    result_df = build_manifests(
        archive, str(output), postfixes=["2020-05-2", "2020-05-28/"] * 2
    )
    assert rows_of(result_df) == [("2020-05-2", LATE), ("2020-05-28/", LATE)]


def test_rejected_configs_are_reported_and_stale_manifests_are_removed(
    spark, archive, output
):
    configs_df = make_dataframe(spark, "scan_configs", CONFIGS)
    build_configured_manifests(archive.list(), configs_df, str(output))
    assert rows_of(spark.read.parquet(str(output / "rejected"))) == [
        (-10, "target_test_names holds a null"),
        (5, "prefix_root is null"),
        (6, "prefix_postfixes is null"),
        (7, "prefix_postfixes is empty"),
        (8, "prefix_postfixes holds a null"),
        (9, "target_test_names is empty"),
    ]
    assert list(output.glob("manifests/config_id=2/*"))
    build_configured_manifests(
        make_dataframe(spark, "archive_objects", [(EARLY,)]), configs_df, str(output)
    )
    assert not list(output.glob("manifests/config_id=*"))


def test_balanced_manifests_respect_size_bound_regardless_of_row_order(
    spark, tmp_path, output
):
    rng = random.Random(5)
    sizes = [0, 0, 10**7, *(int(rng.paretovariate(0.9) * 1000) for _ in range(600))]
    objects = [(key(report=n), size) for n, size in enumerate(sizes)]
    results = []
    for order, rows in [("forwards", objects), ("backwards", objects[::-1])]:
        add_parquet_file(
            tmp_path / order, "archive_objects", [*rows, (key("dns_check"), 5)]
        )
        archive = TableArchive(spark, str(tmp_path / order))
        results.append(rows_of(build_balanced_manifests(archive, str(output))))
    assert results[0] == results[1]
    assert [row[:2] for row in results[0]] == sorted(objects)

    batches = defaultdict(dict)
    for object_key, size, batch_no in results[0]:
        batches[batch_no][object_key] = size
    assert batches.keys() <= set(range(16))
    for batch_no, size_by_key in batches.items():
        assert sum(size_by_key.values()) <= sum(sizes) / 16 + max(size_by_key.values())
        assert sorted(
            read_text_lines(output / "manifests" / f"batch_no={batch_no}")
        ) == sorted(size_by_key)
