"""Persistent catalogs of the archive that let downstream jobs avoid a full listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.operators.key_parts import with_key_parts
from probelake.operators.notices import latest_notices
from probelake.sources.partitioned_tables import (
    BUCKETS,
    PartitionedTables,
    hash_buckets,
)
from probelake.workspace import store

_METADATA_COLUMNS = ("size_bytes", "last_modified", "etag")


def write_key_catalog(listing: DataFrame, output: str) -> DataFrame:
    """Overwrite and return the table `output/keys`, with each listed key parsed into its parts."""
    return store(
        with_key_parts(listing.select("object_key", "size_bytes")), f"{output}/keys"
    )


class ObjectCatalog:
    """A stored listing, updated incrementally from the object store's change notifications.

    Each row records the event that last changed it, and deleted keys are kept as tombstones. Events
    can therefore be duplicated, late or split across calls without changing the result.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self._tables = PartitionedTables(
            spark, path, hash_buckets("object_key", buckets=buckets)
        )

    def reset(self, listing: DataFrame) -> None:
        """Rebuild the catalog from a full listing, which is assumed to predate every event."""
        etag = (
            F.col("etag") if "etag" in listing.columns else F.lit(None).cast("string")
        )
        objects = listing.select(
            "object_key",
            F.lit(True).alias("listed"),
            F.lit(None).cast("bigint").alias("event_id"),
            F.lit(True).alias("exists"),
            "size_bytes",
            "last_modified",
            etag.alias("etag"),
        )
        self._tables.replace({"objects": objects})

    def apply(self, events: DataFrame) -> None:
        """Merge events into the affected buckets. Readers see the previous catalog until commit."""
        notices = latest_notices(
            events.withColumnRenamed("event_time", "last_modified"), *_METADATA_COLUMNS
        )
        notice = F.col("notice")
        should_update = F.coalesce(
            F.col("event_id") < notice["event_id"], notice.isNotNull()
        )
        affected_partitions = self._tables.partitions_of(events)
        stored = self._tables.read("objects", partitions=affected_partitions)
        merged = stored.join(notices, "object_key", "full").select(
            "object_key",
            F.coalesce("listed", F.lit(False)).alias("listed"),
            *(
                F.when(should_update, notice[name]).otherwise(F.col(name)).alias(name)
                for name in ("event_id", "exists", *_METADATA_COLUMNS)
            ),
        )
        self._tables.replace({"objects": merged}, affected_partitions)

    def read(self) -> DataFrame:
        """Return live objects; `origin` is kept, updated or inserted, relative to the listing."""
        origin = (
            F.when(F.col("event_id").isNull(), "kept")
            .when(F.col("listed"), "updated")
            .otherwise("inserted")
        )
        existing = self._tables.read("objects").filter(F.col("exists"))
        return existing.select("object_key", *_METADATA_COLUMNS, origin.alias("origin"))
