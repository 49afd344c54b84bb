"""Helpers for starting streaming queries and writing their results to tables.

Every job checkpoints to `output/_progress`, so restarting it with the same `output` resumes it.
With `every=None` a query processes the available data and stops; with a trigger interval such as
`"1 minute"` it keeps running. No job uses a watermark: probe clocks can be off by years and
uploads can arrive days late, and none of those rows may be dropped.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from probelake.operators.joins import join_null_safe
from probelake.sources.partitioned_tables import Layout, PartitionedTables
from probelake.sources.versions import SnapshotTables
from probelake.workspace import default_settings, bind_to_session, is_local, persisted

# Use RocksDB so that per-measurement or per-object state is kept on disk, off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Callback that caches a DataFrame until the end of the current micro-batch.
RowFilter = Callable[[DataFrame], DataFrame]

_RESULT_TABLE = "result"


@dataclass(frozen=True)
class LiveTable:
    """A streaming query paired with a function to `read` its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    every: str | None,
    defaults: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query. `defaults` apply only to it and never override session settings."""
    defaults = dict(defaults or {})
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with default_settings(spark, defaults):
        return writer.trigger(**trigger).start(checkpointLocation=f"{output}/_progress")


def cached_batch(
    batch_df: DataFrame, spark: SparkSession
) -> AbstractContextManager[DataFrame]:
    """Cache a stateful micro-batch in the main session for a `with` block, computing it only once.

    The query's own session disables adaptive execution, which joins and writes need to handle skew.
    """
    return persisted(bind_to_session(batch_df, spark).repartition(*batch_df.columns))


def write_aggregate_snapshots(
    agg_df: DataFrame, output: str, every: str | None = None
) -> LiveTable:
    """Write a full snapshot of a streaming aggregation after each micro-batch.

    Use this for aggregations by day or country, whose size is independent of the input row count.
    Each version holds complete totals, so replaying a batch after a restart is idempotent.
    """
    tables = SnapshotTables(agg_df.sparkSession, output)

    def write_snapshot(totals_df: DataFrame, _batch_id: int) -> None:
        tables.replace({_RESULT_TABLE: totals_df})

    writer = agg_df.writeStream.outputMode("complete").foreachBatch(write_snapshot)
    query = start(agg_df.sparkSession, writer, output, every)
    return LiveTable(query, lambda: tables.read(_RESULT_TABLE, or_empty=agg_df.schema))


def upsert_changed_groups(
    agg_df: DataFrame,
    keys: Sequence[str],
    layout: Layout,
    output: str,
    every: str | None = None,
) -> LiveTable:
    """Upsert the groups of a streaming aggregation that change in each micro-batch.

    Use this for aggregations whose number of groups grows without bound.
    """
    tables = PartitionedTables(agg_df.sparkSession, output, layout)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached_batch(batch_df, agg_df.sparkSession) as changed_df:
            affected_partitions = tables.partitions_of(changed_df)
            existing_df = tables.read(_RESULT_TABLE, agg_df.schema, affected_partitions)
            unchanged_df = join_null_safe(
                existing_df, changed_df.select(*keys), keys, "left_anti"
            )
            tables.replace(
                {_RESULT_TABLE: changed_df.unionByName(unchanged_df)},
                affected_partitions,
            )

    writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    query = start(agg_df.sparkSession, writer, output, every)
    return LiveTable(query, lambda: tables.read(_RESULT_TABLE, or_empty=agg_df.schema))


def merge_batches(
    stream_df: DataFrame,
    tables: PartitionedTables,
    merge_fn: Callable[[DataFrame, RowFilter], tuple[dict[str, DataFrame], set[str]]],
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch exactly once, overwriting the partitions that `merge_fn` returns.

    Use this for state kept in its own table. A state store would send all rows for a key to one
    task, whereas `merge_fn` can pre-aggregate them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > tables.progress().get("batch_id", -1):
            with ExitStack() as stack:
                updated_tables, affected_partitions = merge_fn(
                    batch_df, lambda df: stack.enter_context(persisted(df))
                )
                tables.replace(updated_tables, affected_partitions, batch_id=batch_id)

    return start(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_batch),
        tables.path,
        every,
    )
