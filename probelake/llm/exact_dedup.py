"""Exact deduplication by Grace hashing.

Records are hash-partitioned into buckets by content. A bucket that fits in memory is deduplicated
with an open-addressing table that compares full content, so hash collisions cannot cause false
matches. Larger buckets spill to the shared directory and are repartitioned with a new hash seed.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from probelake.llm.arrays import Batches, sum_by
from probelake.llm.frames import (
    filter_documents,
    shuffle_partitions,
    text_hash,
    sanitized_text,
)
from probelake.workspace import stage_as_table

# Maximum number of skewed groups to salt up front, largest first. A group beyond this limit has at
# most 1 / SPLIT_GROUPS of the rows, and is salted if it overflows its bucket.
SPLIT_GROUPS = 4096

# Matches any whitespace run except a single space, which is already normalized.
_LOOSE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# Metadata columns carried with each record's content, and their approximate size per row.
_LABELS = ["doc_id", "text_hash", "weight", "salt", "origin"]
_LABEL_BYTES = 64

# Duplicates that overflow a bucket are split into subgroups, sized so this many fit in one bucket.
_PARTS_PER_BUCKET = 8

_VERDICTS = (
    "doc_id long, text_hash long, weight long, salt long, origin long, content binary, "
    "entry long, keep_id long, group_size long, kept boolean, text_sha256 string"
)


class ContentHashTable:
    """Assigns sequential ids to distinct contents, using open addressing with linear probing."""

    def __init__(self) -> None:
        self.contents: list[bytes] = []
        self.size_bytes = 0
        self._slots: list[int | None] = [None] * 64

    def entry_of(self, content: bytes) -> int:
        """Return the entry id of `content`, inserting it if it is new."""
        slot = self._probe(content)
        if (entry_id := self._slots[slot]) is None:
            entry_id = self._slots[slot] = len(self.contents)
            self.contents.append(content)
            self.size_bytes += len(content)
            if 2 * len(self.contents) > len(self._slots):
                self._grow()
        return entry_id

    def _probe(self, content: bytes) -> int:
        slot = xxh3_64_intdigest(content) % len(self._slots)
        while (entry_id := self._slots[slot]) is not None and self.contents[
            entry_id
        ] != content:
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [None] * (4 * len(self._slots))
        for entry_id, content in enumerate(self.contents):
            self._slots[self._probe(content)] = entry_id


def exact_duplicate_groups(
    documents_df: DataFrame, memory_bytes: int = 32 << 20, crowd: int = 256
) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, text_sha256, text_hash)` for every input row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space; null is treated as empty. Exactly one row per group is `kept`, even among identical rows:
    the one with the smallest `doc_id`, nulls last. `text_sha256` is the digest of the normalized
    text. Empty input returns no rows, and other columns are ignored.

    Each bucket's hash table is limited to `memory_bytes`, or one text if that is larger. `crowd` is
    the skew threshold: a group with more rows is salted across buckets, even if its rows share an
    id, and the subgroups' representative rows are then deduplicated again.
    """
    records = documents_df.select(
        F.col("doc_id").cast("long"),
        text_hash(),
        F.lit(1).cast("long").alias("weight"),
        F.lit(None).cast("long").alias("origin"),
        F.regexp_replace(sanitized_text(), _LOOSE_SPACE, " ")
        .cast("binary")
        .alias("content"),
    )
    group_stats = records.groupBy(F.xxhash64("content").alias("hash"))
    group_stats = stage_as_table(
        group_stats.agg(F.count("*").alias("rows"), _size_bytes().alias("bytes")),
        "census",
    )
    total_bytes, max_group_size = group_stats.agg(F.sum("bytes"), F.max("rows")).first()
    skewed_groups = (
        group_stats.filter(F.col("rows") > crowd)
        .orderBy(F.desc("rows"))
        .take(SPLIT_GROUPS)
    )
    salt = F.when(
        F.xxhash64("content").isin([group.hash for group in skewed_groups]),
        1
        + F.pmod(
            F.xxhash64("doc_id", F.spark_partition_id()),
            math.isqrt(max_group_size or 1),
        ),
    )
    salted_df = records.withColumn("salt", salt.otherwise(0))
    groups_df = _resolve_duplicate_groups(salted_df, total_bytes or 0, memory_bytes)
    return groups_df.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_hash"
    )


def drop_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Return the rows that `exact_duplicate_groups` keeps, with all columns unchanged."""
    return filter_documents(
        documents_df, exact_duplicate_groups(documents_df).filter("kept")
    )


def _size_bytes() -> Column:
    return F.coalesce(F.sum(F.length("content") + _LABEL_BYTES), F.lit(0))


def _resolve_duplicate_groups(
    records: DataFrame, total_bytes: int, memory_bytes: int
) -> DataFrame:
    """Resolve duplicates within each bucket, then merge the subgroups of each salted group."""
    resolved_df = _settle(records, total_bytes, memory_bytes)
    salted_df = resolved_df.filter(F.col("salt") > 0)
    representatives_df = salted_df.filter("kept").withColumns(
        {
            "weight": F.col("group_size"),
            "salt": F.lit(0).cast("long"),
            "origin": F.col("entry"),
        }
    )
    if not (representative_bytes := representatives_df.agg(_size_bytes()).first()[0]):
        return resolved_df
    merged_df = _resolve_duplicate_groups(
        representatives_df, representative_bytes, memory_bytes
    ).select(
        F.col("origin").alias("entry"),
        "keep_id",
        "group_size",
        F.col("kept").alias("part_kept"),
    )
    joined_df = salted_df.drop("keep_id", "group_size").join(merged_df, "entry")
    joined_df = joined_df.withColumn("kept", F.col("kept") & F.col("part_kept")).drop(
        "part_kept"
    )
    return resolved_df.filter(F.col("salt") == 0).unionByName(joined_df)


def _settle(
    records: DataFrame, total_bytes: int, memory_bytes: int, first_bucket: int = 0
) -> DataFrame:
    """Resolve duplicates within each bucket. `entry` identifies a bucket's distinct contents."""
    rows_per_salt = max(2, memory_bytes // _LABEL_BYTES // _PARTS_PER_BUCKET)

    def resolve_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        hash_table = ContentHashTable()
        metadata = []
        entry_ids = []
        buffered_rows = 0
        for batch in batches:
            # Copy the metadata so the batch can be freed and duplicate content is stored only once.
            metadata.append(batch.select(_LABELS).take(np.arange(len(batch))))
            entry_ids.append(
                [hash_table.entry_of(content.as_py()) for content in batch["content"]]
            )
            buffered_rows += len(batch)
            if len(hash_table.contents) == 1:
                if buffered_rows > rows_per_salt * _PARTS_PER_BUCKET:
                    spilled_batches = _spill(metadata, entry_ids, hash_table, batches)
                    yield from _salt_by_position(
                        spilled_batches, key[0].as_py(), rows_per_salt
                    )
                    return
            elif hash_table.size_bytes + buffered_rows * _LABEL_BYTES > memory_bytes:
                yield from _spill(metadata, entry_ids, hash_table, batches)
                return
        yield _build_resolved_batch(
            key[0].as_py(),
            pa.concat_batches(metadata),
            np.concatenate(entry_ids),
            hash_table,
        )

    num_buckets = max(
        4 * shuffle_partitions(records), math.ceil(2 * total_bytes / memory_bytes)
    )
    bucket = first_bucket + F.pmod(
        F.xxhash64(F.lit(first_bucket), "salt", "content"), num_buckets
    )
    grouped = records.select(*_LABELS, "content", bucket.alias("bucket")).groupBy(
        "bucket"
    )
    staged_df = stage_as_table(
        grouped.applyInArrow(resolve_bucket, _VERDICTS), "dedup-buckets"
    )

    resolved_df, spilled_df = (
        staged_df.filter(F.col("entry").isNull() == is_spilled)
        for is_spilled in (False, True)
    )
    if spilled_bytes := spilled_df.agg(_size_bytes()).first()[0]:
        return resolved_df.union(
            _settle(spilled_df, spilled_bytes, memory_bytes, first_bucket + num_buckets)
        )
    return resolved_df


def _build_resolved_batch(
    bucket: int,
    metadata: pa.RecordBatch,
    entry_ids: np.ndarray,
    hash_table: ContentHashTable,
) -> pa.RecordBatch:
    sort_keys = [(name, "ascending") for name in ("doc_id", "text_hash", "origin")]
    order = pc.sort_indices(metadata, sort_keys).to_numpy()
    keep_indices = order[np.unique(entry_ids[order], return_index=True)[1]][entry_ids]
    is_kept = keep_indices == np.arange(len(metadata))
    # A salted subgroup's representative keeps its content for comparison with the other subgroups.
    is_representative = is_kept & (metadata["salt"].to_numpy() > 0)
    contents = [
        hash_table.contents[i] if keep else None
        for i, keep in zip(entry_ids, is_representative)
    ]
    digests = pa.array(
        [hashlib.sha256(content).hexdigest() for content in hash_table.contents]
    )
    return _with_labels(
        metadata,
        content=pa.array(contents, pa.binary()),
        entry=bucket << 32 | entry_ids,
        keep_id=metadata["doc_id"].take(keep_indices),
        group_size=sum_by(entry_ids, metadata["weight"].to_numpy())[entry_ids],
        kept=is_kept,
        text_sha256=digests.take(entry_ids),
    )


def _spill(
    metadata: list[pa.RecordBatch],
    entry_ids: list[list[int]],
    hash_table: ContentHashTable,
    unread_batches: Batches,
) -> Batches:
    for batch_metadata, batch_entry_ids in zip(metadata, entry_ids):
        yield _build_spill_batch(
            batch_metadata,
            pa.array([hash_table.contents[i] for i in batch_entry_ids], pa.binary()),
        )
    yield from (_build_spill_batch(batch, batch["content"]) for batch in unread_batches)


def _salt_by_position(
    spilled_batches: Batches, bucket: int, rows_per_salt: int
) -> Batches:
    """Salt rows by position, since hashing cannot separate identical records.

    The salts are stable once materialized.
    """
    row_offset = 0
    for batch in spilled_batches:
        salts = (bucket + 1) << 32 | np.arange(
            row_offset, row_offset + len(batch)
        ) // rows_per_salt
        yield batch.set_column(_LABELS.index("salt"), "salt", pa.array(salts))
        row_offset += len(batch)


def _build_spill_batch(metadata: pa.RecordBatch, contents: pa.Array) -> pa.RecordBatch:
    null_longs = pa.nulls(len(metadata), pa.int64())
    return _with_labels(
        metadata,
        content=contents,
        entry=null_longs,
        keep_id=null_longs,
        group_size=null_longs,
        kept=pa.nulls(len(metadata), pa.bool_()),
        text_sha256=pa.nulls(len(metadata), pa.string()),
    )


def _with_labels(
    metadata: pa.RecordBatch, **verdicts: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({name: metadata[name] for name in _LABELS} | verdicts)
