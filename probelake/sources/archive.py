"""Interface for archives of JSON Lines objects, and a table-backed implementation."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.functions.keys import ALL_KEYS, KeySelection
from probelake.operators.joins import (
    BROADCAST_BYTES,
    Aggregator,
    aggregate_selected_keys,
)
from probelake.sources.tables import read_table


class Archive(ABC):
    """A collection of line-delimited objects addressed by key.

    A listing has the columns `object_key`, `size_bytes` and `last_modified`. Content has
    `object_key`, `line_no` and `line_text`; `line_no` orders an object's lines and may have gaps.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def list(self, selection: KeySelection = ALL_KEYS) -> DataFrame:
        """List the selected objects, including empty and `_`-prefixed ones."""

    @abstractmethod
    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return one listing row per existing object named in `keys_df.object_key`."""

    @abstractmethod
    def fetch(
        self,
        listing_df: DataFrame,
        selection: KeySelection = ALL_KEYS,
        aggregator: Aggregator | None = None,
    ) -> DataFrame:
        """Read the lines of the objects in `listing_df`, failing if any object is unreadable.

        `selection` must cover all of the objects and is used to prune the scan.
        `aggregator` aggregates each object's lines independently and must preserve `object_key`.
        It is applied as early as possible to avoid shuffling raw text.
        """

    def read(
        self, selection: KeySelection, aggregator: Aggregator | None = None
    ) -> DataFrame:
        """List the selected keys, then fetch only those objects."""
        return self.fetch(self.list(selection), selection, aggregator)

    def scan(self, selection: KeySelection = ALL_KEYS) -> DataFrame:
        """Read the lines stored under the selected keys, even if the listing is stale."""
        return self.read(selection)

    def scan_text(self, selection: KeySelection) -> DataFrame:
        """Like `scan`, but omit `line_no`, which may allow a faster reader."""
        return self.scan(selection).select("object_key", "line_text")

    def scan_keys(self, selection: KeySelection) -> DataFrame:
        """Return the keys `scan` would open, without reading content. May contain duplicates."""
        return self.list(selection).select("object_key")


class TableArchive(Archive):
    """An archive backed by the tables `archive_objects` (listing) and `archive_lines` (content).

    `fetch` is a semi join on the selected keys, which are broadcast up to `broadcast_bytes`. Above
    that threshold, a Bloom filter on the keys drops other objects' lines during the scan.
    Each table is loaded on first use, and files added after that are not visible.
    """

    def __init__(
        self, spark: SparkSession, folder: str, broadcast_bytes: int = BROADCAST_BYTES
    ):
        super().__init__(spark)
        self.folder = folder
        self.broadcast_bytes = broadcast_bytes

    @cached_property
    def _objects(self) -> DataFrame:
        return read_table(self.spark, self.folder, "archive_objects")

    @cached_property
    def _lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "archive_lines")

    def list(self, selection: KeySelection = ALL_KEYS) -> DataFrame:
        return _filter_by_selection(self._objects, selection)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        return self._objects.join(
            keys_df.select("object_key").distinct(), "object_key", "left_semi"
        )

    def fetch(
        self,
        listing_df: DataFrame,
        selection: KeySelection = ALL_KEYS,
        aggregator: Aggregator | None = None,
    ) -> DataFrame:
        keys_df = listing_df.select("object_key")
        aggregator = aggregator or (lambda df: df)
        return aggregate_selected_keys(
            self.scan(selection), keys_df, aggregator, self.broadcast_bytes
        )

    def scan(self, selection: KeySelection = ALL_KEYS) -> DataFrame:
        return _filter_by_selection(self._lines, selection)

    def scan_keys(self, selection: KeySelection) -> DataFrame:
        return self.scan(selection).select("object_key")


def _filter_by_selection(df: DataFrame, selection: KeySelection) -> DataFrame:
    return (
        df
        if selection == ALL_KEYS
        else df.filter(selection.matches(F.col("object_key")))
    )
