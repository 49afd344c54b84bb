"""Incremental manifest updates from object store change notifications, without relisting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.defaults import PREFIX_ROOT, TARGET_TESTS, YEAR_PREFIX
from probelake.functions.keys import naming, select_by_prefixes
from probelake.operators.notices import latest_notices
from probelake.sources.archive import Archive
from probelake.sources.manifests import VersionedManifests
from probelake.streaming.live import (
    ROCKSDB_STATE_SETTINGS,
    LiveTable,
    cached_batch,
    start,
)

# A postfix of this length, like `2020-05-1`, covers ten days.
POSTFIX_LENGTH = 9


def keep_manifests(
    archive: Archive,
    events: DataFrame,
    output: str,
    root: str = PREFIX_ROOT,
    prefix: str = YEAR_PREFIX,
    test_names: Sequence[str] | None = TARGET_TESTS,
    every: str | None = None,
) -> LiveTable:
    """Bootstrap manifests from the listing, then rewrite those affected by each batch of events.

    The query keeps the latest event per key in state, so an out-of-order put does not restore a
    key removed by a newer delete. Manifests that become empty are dropped. Other jobs can read the
    result with `VersionedManifests(spark, output)`.
    """
    selection = select_by_prefixes(prefix, keep=naming(test_names))
    object_key = F.col("object_key")
    postfix = F.substring(object_key, len(root) + 1, POSTFIX_LENGTH).alias("postfix")
    manifests = VersionedManifests(archive.spark, output)
    if not manifests.is_started():
        manifests.replace(archive.list(selection).select(postfix, object_key))

    def update_manifests(batch_df: DataFrame, _batch_id: int) -> None:
        with cached_batch(batch_df, archive.spark) as changes_df:
            affected_postfixes = [
                row.postfix for row in changes_df.select("postfix").distinct().collect()
            ]
            if affected_postfixes:
                existing_df = manifests.read().filter(
                    F.col("postfix").isin(affected_postfixes)
                )
                unchanged_df = existing_df.join(changes_df, "object_key", "left_anti")
                upserts_df = changes_df.filter(F.col("exists")).drop("exists")
                manifests.replace(
                    upserts_df.unionByName(unchanged_df), affected_postfixes
                )

    latest_events_df = latest_notices(events.filter(selection.matches(object_key)))
    writer = latest_events_df.select(
        postfix, object_key, "notice.exists"
    ).writeStream.outputMode("update")
    query = start(
        archive.spark,
        writer.foreachBatch(update_manifests),
        output,
        every,
        ROCKSDB_STATE_SETTINGS,
    )
    return LiveTable(query, manifests.read)
