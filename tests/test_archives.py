"""Tests for listing and fetching objects from files and tables. Corrupt content is synthetic."""

import random
import tracemalloc

import pytest
from pyspark.errors import PythonException

from probelake.functions.keys import naming, select_by_prefixes
from probelake.plans.estimation import estimate_target_count
from probelake.queries.counting import DAILY_TARGET_COUNTS_SQL
from probelake.sources.file_archive import FileArchive
from probelake.sources.object_io import ObjectStore, line_batches
from probelake.sources.text_objects import read_object_lines
from tests.building import make_dataframe, key, make_json_line, write_files
from tests.comparing import rows_of

FILES = {
    "day/2020-05-30/a 50%.json": b"one\n",
    "day/2020-05-31/retry/_done_tor": b"",
    "day/2020-05-3.txt": b"xy",
    "day/2020-05-29/b.json": b"two\n",
}


def collect_split_lines(splits):
    rows = [row for batch in line_batches(splits) for row in batch.to_pylist()]
    return [(row["line_no"], row["line_text"]) for row in rows]


def test_list_matches_literal_prefix_and_includes_hidden_files(spark, tmp_path):
    archive = FileArchive(spark, "file://" + write_files(tmp_path, FILES))
    listing_df = archive.list(
        select_by_prefixes("day/2020-05-3", "day/2031", "nowhere/at/all")
    )
    assert rows_of(listing_df.select("object_key", "size_bytes")) == [
        ("day/2020-05-3.txt", 2),
        ("day/2020-05-30/a 50%.json", 4),
        ("day/2020-05-31/retry/_done_tor", 0),
    ]


def test_listing_mounted_directory_uses_bounded_memory(tmp_path):
    store = ObjectStore(
        write_files(tmp_path, {f"day/{n}.json": b"" for n in range(5000)})
    )
    (tmp_path / "day/4-dangling").symlink_to(tmp_path / "gone")
    tracemalloc.start()
    try:
        object_count = sum(1 for _ in store.starting_with("day/4"))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert object_count == 1111 and peak_bytes < 50_000


def test_name_filter_ignores_archive_root_path(spark, tmp_path):
    archive = FileArchive(spark, write_files(tmp_path / "history", FILES))
    assert archive.list(select_by_prefixes("", keep=naming(["tor"]))).count() == 1


def test_list_distinguishes_missing_archive_from_empty_archive(spark, tmp_path):
    assert FileArchive(spark, str(tmp_path)).list().isEmpty()
    with pytest.raises(Exception, match="there is no archive"):
        FileArchive(spark, str(tmp_path / "misspelt")).list()


def test_read_uses_inventory_instead_of_listing(spark, tmp_path):
    inventory_df = make_dataframe(
        spark, "archive_objects", [("day/2020-05-29/b.json", None), ("other", 1)]
    )
    archive = FileArchive(spark, write_files(tmp_path, FILES), inventory_df)
    assert rows_of(archive.read(select_by_prefixes("day/"))) == [
        ("day/2020-05-29/b.json", 0, "two")
    ]


def test_look_up_ignores_keys_that_are_not_archive_objects(spark, tmp_path):
    write_files(tmp_path, {"outside": b"x"})
    archive = FileArchive(spark, write_files(tmp_path / "archive", FILES))
    keys = ["day/2020-05-3.txt", "day/2020-05-3.txt", "day", "", "gone", "../outside"]
    matched_df = archive.look_up(
        make_dataframe(spark, "manifest_lines", [(object_key,) for object_key in keys])
    )
    assert rows_of(matched_df.select("object_key", "size_bytes")) == [
        ("day/2020-05-3.txt", 2)
    ]


def test_fetch_reads_split_objects_fully_despite_stale_sizes(spark, tmp_path):
    lines = ["", "é" * 40, "carriage\r", "", "last without line feed"]
    root = write_files(tmp_path, {"big": "\n".join(lines).encode(), "empty": b""})
    stale_listing_df = make_dataframe(
        spark, "archive_objects", [("big", 90), ("empty", 20)]
    )
    fetched_df = FileArchive(spark, root, split_bytes=7).fetch(stale_listing_df)
    assert [text for _, _, text in rows_of(fetched_df)] == lines


def test_random_splits_yield_each_line_exactly_once(tmp_path):
    rng = random.Random(3)
    store = ObjectStore(str(tmp_path))
    for _ in range(300):
        content = bytes(rng.choices(b"ab\n", k=rng.randrange(12)))
        write_files(tmp_path, {"object": content})
        starts = list(range(0, len(content) + 3, rng.randint(1, 5)))
        ranges = zip(starts, [*starts[1:], None])
        actual = collect_split_lines(
            split for r in ranges for split in store.read_range("object", *r, 3)
        )
        assert [text for _, text in actual] == content.decode().splitlines()
        assert all(
            content[offset:].startswith(text.encode()) for offset, text in actual
        )


def test_lines_longer_than_block_or_batch_are_not_split(tmp_path):
    lines = ["a" * (5 << 20), "b", "c" * (3 << 20)]
    store = ObjectStore(write_files(tmp_path, {"object": "\n".join(lines).encode()}))
    splits = [
        store.read_split("object", 0, 10),
        *store.read_range("object", 10, None, 1 << 20),
    ]
    assert [text for _, text in collect_split_lines(splits)] == lines


def test_open_ended_range_is_read_in_bounded_splits(tmp_path):
    store = ObjectStore(write_files(tmp_path, {"object": b"123456789\n" * 1000}))
    assert [len(split.data) for split in store.read_range("object", 0, None, 100)] == [
        100
    ] * 100


def test_truncated_utf8_decodes_to_replacement_character(tmp_path):
    store = ObjectStore(write_files(tmp_path, {"object": b"caf\xc3\nfine\n"}))
    assert collect_split_lines([store.read_split("object", 0, 99)]) == [
        (0, "caf\ufffd"),
        (5, "fine"),
    ]


def test_fetch_fails_when_selected_object_is_missing(spark, tmp_path):
    missing_objects_df = make_dataframe(spark, "archive_objects", [("gone.json", 5)])
    with pytest.raises(PythonException, match="gone.json"):
        FileArchive(spark, str(tmp_path)).fetch(missing_objects_df).collect()


def test_native_scan_matches_archive_scan_and_opens_only_selected_objects(
    spark, tmp_path
):
    keys = [
        "d/2020-05-30/tor 50%+[é].json",
        "d/2020-05-31/retry/tor",
        "d/2020-05-3{tor}",
    ]
    contents = dict.fromkeys(keys, b"one\r\n\nthree\n")
    corrupt_files = {"d/2020-05-30/other.gz": b"made-up bytes that are not gzip"}
    root = write_files(tmp_path / "history 100%", contents | corrupt_files)
    selection = select_by_prefixes("d/2020-05-3", keep=naming(["tor"]))
    native_rows = rows_of(read_object_lines(spark, root, selection))
    assert len(native_rows) == 9
    assert native_rows == rows_of(
        FileArchive(spark, root).scan(selection).drop("line_no")
    )
    assert read_object_lines(
        spark, root, select_by_prefixes("d/2031", "nowhere/")
    ).isEmpty()
