"""Incremental merges of measurement batches. A failed merge leaves the prior version readable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.operators.flat import flatten
from probelake.operators.outcomes import (
    OUTCOME_KEYS,
    mean_runtime,
    merged_sums,
    outcome_sums,
)
from probelake.sources.partitioned_tables import (
    BUCKETS,
    PartitionedTables,
    hash_buckets,
)
from probelake.sources.versions import SnapshotTables

# Deduplication by id keeps the row that sorts highest on these columns. Nulls sort lowest.
PRECEDENCE_COLUMNS = ("bucket_date", "report_id", "probe_cc", "test_name")


class LatestMeasurements:
    """A table deduplicated by measurement id, where resent records replace their older versions."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self._buckets = buckets
        self._tables = PartitionedTables(
            spark, path, hash_buckets("id", buckets=buckets)
        )

    def merge(self, batch_name: str, batch: DataFrame) -> bool:
        """Upsert a batch, keeping the highest-precedence row for each id.

        The batch must contain `id` and `PRECEDENCE_COLUMNS`; other columns come from the retained
        row. Only the buckets of its ids are read and rewritten, and rows with a null id are
        quarantined unchanged. Batch order does not affect the result. If `batch_name` was already
        applied, this is a no-op and returns False.
        """
        applied_batches = self._tables.progress().get("applied", [])
        if batch_name in applied_batches:
            return False
        valid_rows, null_id_rows = (
            batch.filter(F.col("id").isNull() == is_null) for is_null in (False, True)
        )
        # Before the first batch, there are no existing buckets to preserve.
        affected_partitions = (
            self._tables.partitions_of(valid_rows, out_of=self._buckets)
            if applied_batches
            else None
        )
        valid_rows = valid_rows.unionByName(
            self._tables.read("latest", batch.schema, affected_partitions)
        )
        payload_cols = [
            name for name in batch.columns if name not in ("id", *PRECEDENCE_COLUMNS)
        ]
        latest = valid_rows.groupBy("id").agg(
            F.max(F.struct(*PRECEDENCE_COLUMNS, *payload_cols)).alias("winner")
        )
        self._tables.replace(
            {"latest": latest.select("id", "winner.*").select(*batch.columns)},
            affected_partitions,
            logs={"quarantine": null_id_rows},
            applied=[*applied_batches, batch_name],
        )
        return True

    def read(self) -> DataFrame:
        """Return the latest row for each id."""
        return self._tables.read("latest")

    def quarantine(self) -> DataFrame:
        """Return the rows with a null id, along with the `version` that their merge produced."""
        return self._tables.log("quarantine")


class OutcomeTotals:
    """All-time outcome counts and mean runtimes, updated incrementally from each new batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._tables = SnapshotTables(spark, path)

    def add(self, batch_name: str, measurements: DataFrame) -> bool:
        """Merge a batch into the totals. Does nothing and returns False if already applied."""
        applied_batches = self._tables.progress().get("applied", [])
        if batch_name in applied_batches:
            return False
        last_date = F.max("bucket_date").alias("bucket_date")
        flat = flatten(measurements, carry=["bucket_date"])
        totals = flat.groupBy(*OUTCOME_KEYS).agg(*outcome_sums(), last_date)
        if applied_batches:
            combined = totals.unionByName(self._tables.read("totals"))
            totals = combined.groupBy(*OUTCOME_KEYS).agg(*merged_sums(), last_date)
        self._tables.replace({"totals": totals}, applied=[*applied_batches, batch_name])
        return True

    def read(self) -> DataFrame:
        """Return each outcome's `count`, `avg_test_runtime` and `last_bucket_date`."""
        last_date = F.col("bucket_date").alias("last_bucket_date")
        return self._tables.read("totals").select(
            *OUTCOME_KEYS, "count", mean_runtime(), last_date
        )
