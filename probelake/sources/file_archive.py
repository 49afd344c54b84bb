"""An archive backed by a file system or object store, listed and read on the executors."""

import math
from collections.abc import Callable, Iterable
from functools import partial, reduce
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.functions.keys import ALL_KEYS, KeySelection, select_by_prefixes
from probelake.operators.joins import Aggregator
from probelake.sources.archive import Archive
from probelake.sources.folders import Folder
from probelake.sources.object_io import (
    Batches,
    ObjectStore,
    run_concurrent_requests,
    line_batches,
)
from probelake.sources.text_objects import is_plain_file, read_object_lines
from probelake.workspace import checkpoint

MEGABYTE = 1 << 20
TASK_BYTES = 128 * MEGABYTE
OPEN_COST_BYTES = MEGABYTE // 16
ENTRIES_PER_BATCH = 10_000

_ENTRY_SCHEMA = (
    "object_key string, size_bytes bigint, modified_micros bigint, is_file boolean"
)
_LINE_SCHEMA = "object_key string, line_no bigint, line_text string"


class FileArchive(Archive):
    """An archive of the objects under a path or a URI such as `s3a://bucket`.

    Spark's file readers keep the whole file index on the driver and skip empty and `_`-prefixed
    files. Here the listing is a DataFrame, so it can be filtered and joined at any scale, and
    objects larger than `split_bytes` are split across tasks.

    Folders are listed breadth-first, each by a single task. If one folder of a remote store
    contains many millions of objects, pass a precomputed listing such as `ObjectCatalog.read()`
    as `inventory`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inventory: DataFrame | None = None,
        split_bytes: int = 16 * MEGABYTE,
    ):
        super().__init__(spark)
        self.root = root if "://" in root else Folder(spark, root).uri()
        self.inventory = inventory
        self.split_bytes = split_bytes

    def list(self, selection: KeySelection = ALL_KEYS) -> DataFrame:
        is_selected = selection.matches(F.col("object_key"))
        if self.inventory is not None:
            return self.inventory.filter(is_selected)

        prefix = F.get(F.lit(list(selection.prefixes)), F.col("id").cast("int"))
        prefixes_df = self.spark.range(len(selection.prefixes)).select(prefix)
        level_dfs = []
        while not level_dfs or not prefixes_df.isEmpty():
            requests_df = prefixes_df.toDF("prefix").repartition(
                self._parallelism, "prefix"
            )
            entries_df = _find_entries(
                requests_df, self.root, ObjectStore.starting_with
            )
            level_dfs.append(
                checkpoint(entries_df.filter(~F.col("is_file") | is_selected))
            )
            folders_df = level_dfs[-1].filter(~F.col("is_file"))
            prefixes_df = folders_df.select(F.concat("object_key", F.lit("/")))
        return _as_listing(reduce(DataFrame.union, level_dfs))

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        requests_df = keys_df.select(F.col("object_key").alias("key")).distinct()
        return _as_listing(_find_entries(requests_df, self.root, ObjectStore.named))

    def fetch(
        self,
        listing_df: DataFrame,
        selection: KeySelection = ALL_KEYS,
        aggregator: Aggregator | None = None,
    ) -> DataFrame:
        root, split_bytes = self.root, self.split_bytes

        def read_splits(batches: Batches) -> Batches:
            read_range = partial(ObjectStore(root).read_range, split_bytes=split_bytes)
            return line_batches(
                chain.from_iterable(run_concurrent_requests(read_range, batches))
            )

        lines_df = self._splits(listing_df).mapInArrow(read_splits, _LINE_SCHEMA)
        return aggregator(lines_df) if aggregator else lines_df

    def scan_text(self, selection: KeySelection) -> DataFrame:
        """Read with Spark's text source, using `fetch` for objects it would skip or decompress."""
        if self.inventory is not None:
            return super().scan_text(selection)
        listing_df = self.list(selection)
        key = F.col("object_key")
        fallback_df = listing_df.filter(~is_plain_file(key))
        folders = (
            listing_df.select(F.regexp_extract(key, r"(?s)\A.*/", 0))
            .distinct()
            .collect()
        )
        plain_selection = select_by_prefixes(
            *(folder for (folder,) in folders),
            keep=lambda object_key: selection.matches(object_key)
            & is_plain_file(object_key),
        )
        lines_df = read_object_lines(self.spark, self.root, plain_selection)
        return (
            lines_df
            if fallback_df.isEmpty()
            else lines_df.union(self.fetch(fallback_df).select(lines_df.columns))
        )

    @property
    def _parallelism(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _splits(self, listing_df: DataFrame) -> DataFrame:
        """Split objects into byte ranges and distribute them across partitions.

        Each object's last range is open-ended, as the object may have grown since it was listed.
        """
        listing_df = checkpoint(
            listing_df.select(F.col("object_key").alias("key"), "size_bytes")
        )
        size = F.greatest("size_bytes", F.lit(1))
        total_cost_bytes = listing_df.agg(F.sum(size + OPEN_COST_BYTES)).first()[0] or 0
        start_offsets = F.explode(
            F.sequence(F.lit(0), size - 1, F.lit(self.split_bytes))
        )
        end = F.col("start") + self.split_bytes
        return (
            listing_df.withColumn("start", start_offsets)
            .select("key", "start", F.when(end < size, end).alias("end"))
            .repartition(
                max(self._parallelism, math.ceil(total_cost_bytes / TASK_BYTES)),
                "key",
                "start",
            )
        )


def _find_entries(
    requests_df: DataFrame, root: str, lookup_fn: Callable[..., Iterable[fs.FileInfo]]
) -> DataFrame:
    """List entries by calling the `ObjectStore` method `lookup_fn` with each row as kwargs."""

    def list_entries(batches: Batches) -> Batches:
        store = ObjectStore(root)
        entries = chain.from_iterable(
            run_concurrent_requests(partial(lookup_fn, store), batches)
        )
        while batch := list(islice(entries, ENTRIES_PER_BATCH)):
            columns = {
                "object_key": pa.array(map(store.key, batch), pa.string()),
                "size_bytes": pa.array((e.size for e in batch), pa.int64()),
                "modified_micros": pa.array(
                    ((e.mtime_ns or 0) // 1000 for e in batch), pa.int64()
                ),
                "is_file": pa.array((e.is_file for e in batch), pa.bool_()),
            }
            yield pa.record_batch(columns)

    return requests_df.mapInArrow(list_entries, _ENTRY_SCHEMA)


def _as_listing(entries_df: DataFrame) -> DataFrame:
    last_modified = F.timestamp_micros("modified_micros").alias("last_modified")
    return entries_df.filter("is_file").select(
        "object_key", "size_bytes", last_modified
    )
