"""Tests for object mirroring and compaction. All content, valid or corrupt, is synthetic."""

import gzip
import hashlib

import pytest

from probelake.plans import compaction, mirror
from probelake.plans.mirror import mirror_objects
from probelake.sources.file_archive import FileArchive
from probelake.sources.versions import SnapshotTables
from probelake.workspace import default_settings
from tests.building import key, make_table_archive, write_files
from tests.comparing import get_physical_plan, rows_of


def expected_checksums(contents):
    return sorted(
        (k, len(data), hashlib.md5(data).hexdigest()) for k, data in contents.items()
    )


@pytest.fixture
def many_tasks(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
        "spark.sql.execution.arrow.useLargeVarTypes": "true",
    }
    with default_settings(spark, settings):
        yield


def test_mirror_preserves_line_order_across_tasks(spark, tmp_path, output, many_tasks):
    objects = {f"tor/{n}.gz": ["é", "", "x\r"][: n % 4] for n in range(200)}
    objects["tor/50% huge"] = [str(n) for n in range(30_000)]
    contents = {
        name: "".join(f"{text}\n" for text in objects[name]).encode()
        for name in objects
    }
    result_df = mirror_objects(
        make_table_archive(spark, tmp_path, objects), str(output), "tor/"
    )
    assert rows_of(result_df) == expected_checksums(contents)
    assert {name: (output / name).read_bytes() for name in contents} == contents
    assert not list(output.glob("_mirror/drafts/*"))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1_000])
def test_mirrored_text_is_not_cached_and_is_shuffled_only_by_range(
    spark, tmp_path, output, monkeypatch, broadcast_bytes
):
    objects = {f"tor/{n}": ["line"] * n for n in range(50)}
    archive = make_table_archive(
        spark, tmp_path, objects, broadcast_bytes=broadcast_bytes
    )
    original_write = mirror._write_pieces
    plan_nodes = []

    def capture_plan_and_write(sorted_df, root):
        plan_nodes.extend(get_physical_plan(sorted_df).split("\n\n")[1:])
        return original_write(sorted_df, root)

    monkeypatch.setattr(mirror, "_write_pieces", capture_plan_and_write)
    result_df = mirror_objects(archive, str(output), "tor/")
    assert rows_of(result_df) == expected_checksums(
        {f"tor/{n}": b"line\n" * n for n in range(50)}
    )
    text_nodes = [
        node for node in plan_nodes if "line_text#" in node or "content#" in node
    ]
    assert not any("InMemoryRelation" in node for node in text_nodes)
    assert [
        "rangepartitioning" in node for node in text_nodes if "Exchange" in node
    ] == [True]


def test_mirror_restart_skips_completed_copies_and_retries_partial_copies(
    spark, tmp_path, output
):
    objects = {"tor/": [], "tor/done": ["new"], "tor/open": ["whole"]}
    archive = make_table_archive(spark, tmp_path, objects)
    write_files(output, {"tor/done": b"kept\n", "_mirror/drafts/interrupted": b"who"})
    expected = expected_checksums({"tor/done": b"kept\n", "tor/open": b"whole\n"})
    assert rows_of(mirror_objects(archive, str(output), "tor/")) == expected

    markers_df = SnapshotTables(spark, str(output / "_mirror")).read("folder_markers")
    assert rows_of(markers_df) == [("tor/",)]

    mtime_before = (output / "tor/open").stat().st_mtime_ns
    assert rows_of(mirror_objects(archive, str(output), "tor/")) == expected
    assert (output / "tor/open").stat().st_mtime_ns == mtime_before


def test_mirror_copies_file_archive_byte_for_byte(spark, tmp_path, output):
    contents = {
        "tor/odd": b"\xff\r\nno line feed",
        "tor/_empty": b"",
        "tor/a.gz": b"not gzip",
    }
    archive = FileArchive(spark, write_files(tmp_path / "archive", contents))
    assert rows_of(mirror_objects(archive, str(output), "tor/")) == expected_checksums(
        contents
    )
    assert {name: (output / name).read_bytes() for name in contents} == contents


def test_mirror_rejects_path_traversal(spark, tmp_path, output):
    archive = make_table_archive(spark, tmp_path / "tables", {"../tor": ["x"]})
    with pytest.raises(Exception, match="does not name a file under"):
        mirror_objects(archive, str(output), "")
    assert not (tmp_path / "tor").exists()


def test_compaction_writes_one_gzip_file_per_small_partition(spark, tmp_path, output):
    compaction.compact_archive(
        make_table_archive(spark, tmp_path / "a", {"old": ["x"]}), str(output)
    )
    objects = {key(report="a"): ["one", " ", "one"], key(report="b"): ["{two"]}
    compaction.compact_archive(
        make_table_archive(spark, tmp_path / "b", objects), str(output)
    )
    (part_file,) = output.glob("lines/*/*/part-*")
    assert (
        part_file.parent
        == output / "lines/folder_date=2020-05-28/test_name=vanilla_tor"
    )
    assert sorted(gzip.decompress(part_file.read_bytes()).split()) == [
        b"one",
        b"one",
        b"{two",
    ]


def test_compaction_raises_on_line_count_mismatch(spark, tmp_path, output, monkeypatch):
    original_read = compaction.read_text_partitions
    monkeypatch.setattr(
        compaction, "read_text_partitions", lambda *args: original_read(*args).limit(1)
    )
    with pytest.raises(compaction.LineCountMismatchError):
        compaction.compact_archive(
            make_table_archive(spark, tmp_path, {"k": ["a", "b"]}), str(output)
        )
