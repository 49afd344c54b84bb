"""Mirror selected archive objects to an output directory, one file per object."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.defaults import TARGET_TESTS
from probelake.functions.keys import naming, select_by_prefixes
from probelake.sources.archive import Archive
from probelake.sources.file_archive import FileArchive
from probelake.sources.folders import Folder
from probelake.sources.object_io import (
    Batches,
    ObjectStore,
    run_concurrent_requests,
    compute_size_and_md5,
)
from probelake.sources.versions import SnapshotTables
from probelake.workspace import checkpoint

BOOKKEEPING = "_mirror"

_TASKS_PER_CORE = 4
_DRAFTS = f"{BOOKKEEPING}/drafts"
_RECEIPT = "object_key string, copied_bytes bigint, content_md5 string"
_PIECE = f"{_RECEIPT}, position bigint, draft string, published boolean"


def mirror_objects(
    archive: Archive,
    output: str,
    prefix: str,
    test_names: Sequence[str] | None = TARGET_TESTS,
) -> DataFrame:
    """Copy objects under `prefix` whose keys contain a test name to the same keys under `output`.

    Returns a manifest with the size and MD5 of each copy. Files are committed to their final path
    only when complete, so a restarted job skips existing files. The manifest is stored under
    `output/_mirror`; an existing copy without an entry is checksummed but not fetched again. Keys
    ending in `/` are directory markers and are recorded there in `folder_markers`, not copied.
    """
    spark = archive.spark
    output_dir = Folder(archive.spark, output)
    selection = select_by_prefixes(prefix, keep=naming(test_names))
    metadata_tables = SnapshotTables(spark, f"{output}/{BOOKKEEPING}")
    listing = archive.list(selection)
    is_marker = F.col("object_key").endswith("/")
    pending = listing.filter(~is_marker)
    markers = listing.filter(is_marker).select("object_key")
    manifests = []
    if output_dir.exists():
        existing_keys = (
            FileArchive(spark, output_dir.uri()).list(selection).select("object_key")
        )
        copied_keys = checkpoint(existing_keys.join(pending, "object_key", "left_semi"))
        previous_manifest = metadata_tables.read("receipts", or_empty=_RECEIPT)
        manifests.append(previous_manifest.join(copied_keys, "object_key", "left_semi"))
        manifests.append(
            _compute_file_checksums(
                copied_keys.join(previous_manifest, "object_key", "left_anti"),
                output_dir.uri(),
            )
        )
        pending = pending.join(copied_keys, "object_key", "left_anti")
    if isinstance(archive, FileArchive):
        manifests.append(
            _compute_file_checksums(pending, archive.root, copy_to=output_dir.uri())
        )
    else:
        manifests.append(
            write_objects(archive.fetch(pending, selection), pending, output_dir.uri())
        )
    metadata_tables.replace(
        {
            "receipts": reduce(DataFrame.unionByName, manifests),
            "folder_markers": markers,
        }
    )
    return metadata_tables.read("receipts")


def write_objects(lines: DataFrame, objects: DataFrame, root: str) -> DataFrame:
    """Write the `lines` of each of `objects` to a file under `root` and return the copy manifest.

    Lines are range-partitioned so that no single task has to sort a very large object. Sampling
    the range boundaries costs an extra scan. Caching would avoid it, but would hold each task's
    entire input as one block of raw text, many times its stored size.
    """
    content = F.concat("line_text", F.lit("\n")).cast("binary").alias("content")
    placeholder_rows = objects.select("object_key", F.lit(None), F.lit(b""))
    rows = lines.select("object_key", "line_no", content).union(placeholder_rows)
    partition_id = F.spark_partition_id().alias("position")
    ordered = rows.orderBy("object_key", "line_no").select(
        "object_key", "content", partition_id
    )
    parts = checkpoint(_write_pieces(ordered, root))

    uncommitted_parts = parts.filter(~F.col("published"))
    merged_files = checkpoint(_concatenate_parts(uncommitted_parts, root))
    _delete_temp_files(uncommitted_parts.select("draft"), root)
    return parts.filter("published").select(*merged_files.columns).union(merged_files)


def _write_pieces(ordered: DataFrame, root: str) -> DataFrame:
    """Write one part file per object in each partition.

    A partition's first and last objects may span other partitions, so they are left uncommitted.
    """

    def write_partition(batches: Batches) -> Batches:
        def iter_chunks() -> Iterator[tuple[tuple[str, int], pa.Buffer]]:
            for batch in batches:
                keys = pc.run_end_encode(batch["object_key"])
                offsets = [0, *keys.run_ends.to_pylist()]
                grouped = pa.ListArray.from_arrays(
                    offsets, batch["content"].cast(pa.binary())
                )
                for key, block in zip(
                    keys.values.to_pylist(), pc.binary_join(grouped, b"")
                ):
                    yield (key, batch["position"][0].as_py()), block.as_buffer()

        store, parts = ObjectStore(root), []
        for (key, partition_id), chunks in groupby(
            iter_chunks(), key=lambda chunk: chunk[0]
        ):
            if len(parts) > 1:
                store.publish(parts[-1]["draft"], parts[-1]["object_key"])
                parts[-1]["published"] = True
            temp_file, size, md5 = store.write_draft(
                _DRAFTS, (block for _, block in chunks)
            )
            entry = {"object_key": key, "copied_bytes": size, "content_md5": md5}
            parts.append(
                {
                    **entry,
                    "position": partition_id,
                    "draft": temp_file,
                    "published": False,
                }
            )
        if parts:
            yield pa.RecordBatch.from_pylist(parts)

    return ordered.mapInArrow(write_partition, _PIECE)


def _concatenate_parts(parts: DataFrame, root: str) -> DataFrame:
    """Stream each object's part files (at most one per write task) into its final file."""

    def merge_parts(batches: Batches) -> Batches:
        store = ObjectStore(root)
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            blocks = chain.from_iterable(map(store.read_blocks, row["drafts"]))
            temp_file, size, md5 = store.write_draft(_DRAFTS, blocks)
            store.publish(temp_file, row["object_key"])
            entry = {
                "object_key": row["object_key"],
                "copied_bytes": size,
                "content_md5": md5,
            }
            yield pa.RecordBatch.from_pylist([entry])

    part_files = F.sort_array(F.collect_list(F.struct("position", "draft")))[
        "draft"
    ].alias("drafts")
    num_partitions = parts.sparkSession.sparkContext.defaultParallelism
    parts_by_object = (
        parts.repartition(num_partitions, "object_key")
        .groupBy("object_key")
        .agg(part_files)
    )
    return parts_by_object.mapInArrow(merge_parts, _RECEIPT)


def _delete_temp_files(temp_files: DataFrame, root: str) -> None:
    """Delete this run's temporary files. Call only once no task retry can need them."""

    def delete_files(batches: Batches) -> Batches:
        store = ObjectStore(root)
        for batch in batches:
            for file_info in chain.from_iterable(
                map(store.named, batch["draft"].to_pylist())
            ):
                if file_info.is_file:
                    store.files.delete_file(file_info.path)
            yield batch

    temp_files.mapInArrow(delete_files, temp_files.schema).write.format("noop").mode(
        "append"
    ).save()


def _compute_file_checksums(
    keys: DataFrame, root: str, copy_to: str | None = None
) -> DataFrame:
    """Compute the size and MD5 of files under `root`, copying them verbatim to `copy_to` if set."""

    def checksum_partition(batches: Batches) -> Batches:
        source = ObjectStore(root)
        target = ObjectStore(copy_to or root)

        def checksum_file(object_key: str) -> dict:
            if copy_to:
                temp_file, size, md5 = target.write_draft(
                    _DRAFTS, source.read_blocks(object_key)
                )
                target.publish(temp_file, object_key)
            else:
                size, md5 = compute_size_and_md5(source.read_blocks(object_key))
            return {"object_key": object_key, "copied_bytes": size, "content_md5": md5}

        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(run_concurrent_requests(checksum_file, [batch]))
            )

    num_partitions = _TASKS_PER_CORE * keys.sparkSession.sparkContext.defaultParallelism
    return (
        keys.select("object_key")
        .repartition(num_partitions, "object_key")
        .mapInArrow(checksum_partition, _RECEIPT)
    )
