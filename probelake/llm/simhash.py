"""Near-duplicate detection using SimHash and an inverted index over fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index keeps a
posting list per byte position and value. These lists give each pair's count of matching bytes, and
the Hamming distance is computed only for pairs with at least 8 - d matches.

A full posting list holds 1/256 of the corpus, so the index is sharded. A shard holds fingerprints
that match at a few positions, and indexes the later positions. The first matching positions of any
pair identify a shard in which all of its matches are counted, so there are no false negatives.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from probelake.llm.arrays import (
    Batches,
    chunk_by_size,
    byte_lengths,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    iter_text_slices,
)
from probelake.llm.frames import (
    filter_documents,
    shuffle_partitions,
    text_hash,
    select_texts,
)
from probelake.operators.components import connected_components
from probelake.operators.joins import SALTS, join_null_safe, with_group_aggregates
from probelake.workspace import stage_as_table

HASH_SEED = 42
POSITIONS = 8

# Per-task batch sizes: text bytes, index entries, and byte matches between candidate pairs.
_TEXT_BYTES = 1 << 20
_MAX_BUCKET_ENTRIES = 1 << 16
_TALLIES = 1 << 21

# Shard key: a mask selecting some byte positions, and the fingerprint bytes at those positions.
_SHARD = ["mask", "shard"]

_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `(doc_id, text_hash, fingerprint)` per row, with the 64-bit SimHash as a signed long.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half of the shingles, including duplicates. A text with fewer than `shingle_words`
    words is a single shingle; a null text or one without words has a fingerprint of zero.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _TEXT_BYTES):
                bits = _majority_bits(
                    *_shingle_hashes(batch["text"][row_slice], shingle_words)
                )
                yield batch[row_slice].drop_columns("text").append_column(
                    "fingerprint", pa.array(bits)
                )

    texts = select_texts(documents, text_hash())
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `(doc_id, text_hash, fingerprint, component, component_id)` per row of `documents`.

    Rows are linked if their fingerprints are within Hamming distance `max_distance`. `component_id`
    is the smallest `doc_id` in the connected component, and `component` is one of its fingerprints.
    Null and empty texts are linked like any other. Duplicate rows are preserved. Rows with null ids
    are linked too, but `component_id` is null only if every id in the component is null. Empty
    input returns no rows, and other columns are ignored.
    """
    # Label duplicates once per salt so that no single task processes all rows of a hot fingerprint.
    salt = F.pmod(F.hash("doc_id", F.spark_partition_id()), SALTS)
    fingerprints = stage_as_table(
        compute_fingerprints(documents, shingle_words).withColumn("salt", salt),
        "fingerprints",
    )
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    min_ids = fingerprints.groupBy("fingerprint", "salt").agg(
        F.min("doc_id").alias("first_id")
    )
    labelled = min_ids.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    component_ids = with_group_aggregates(
        stage_as_table(
            labelled.withColumn("component", F.coalesce("component", "fingerprint")),
            "labels",
        ),
        keys=["component"],
        aggregates=[F.min("first_id").alias("component_id")],
        spread_by="salt",
    )
    return fingerprints.join(component_ids, ["fingerprint", "salt"]).select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, with all columns."""
    canonical = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias(
        "first"
    )
    groups = near_duplicate_groups(documents, shingle_words, max_distance).groupBy(
        "component"
    )
    return filter_documents(documents, groups.agg(canonical).select("first.*"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = 1024
) -> DataFrame:
    """Return edges `(a, b)` whose connected components are the near-duplicate fingerprint groups.

    Each task returns a spanning forest instead of every matching pair. Large near-duplicate groups
    cause skewed shards. These are first searched in blocks of `block_size` at linear cost, which
    connects most of each group. A second pass compares only block pairs that could add an edge.
    """
    if not 0 <= max_distance < POSITIONS:
        raise ValueError(f"max_distance must be from 0 to {POSITIONS - 1}")
    min_matches = POSITIONS - max_distance
    row_count = fingerprints.count()
    # Add one byte to the shard key per 256x growth in corpus size to keep posting lists short.
    n_key_bytes = min(
        min_matches - 1, max(2, math.ceil(math.log(row_count + 1, 256)) - 1)
    )
    key_positions = combinations(range(max_distance + n_key_bytes), n_key_bytes)
    masks = np.array(
        [sum(0xFF << 8 * p for p in positions) for positions in key_positions], np.int64
    )
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("mask", F.explode(F.lit(masks)))
        .withColumn("shard", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )

    def link_bucket(bucket: pa.Table) -> pa.Table:
        nodes, node_indices = np.unique(
            bucket["fingerprint"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for a, b in _find_close_pairs(bucket, min_matches - n_key_bytes, max_distance):
            _union_components(roots, node_indices[a], node_indices[b])
        is_child = nodes[roots] != nodes
        return pa.table({"a": nodes[is_child], "b": nodes[roots[is_child]]})

    def find_edges(cells: DataFrame) -> DataFrame:
        bucket = F.pmod("cell", n_buckets).alias("bucket")
        by_bucket = cells.select("cell", "mask", "fingerprint", bucket).groupBy(
            "bucket"
        )
        return by_bucket.applyInArrow(link_bucket, "a long, b long")

    n_buckets = max(
        4 * shuffle_partitions(fingerprints),
        row_count * len(masks) // _MAX_BUCKET_ENTRIES,
    )
    shard_sizes = entries.groupBy(*_SHARD).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    skewed_shards = stage_as_table(
        shard_sizes.filter(F.col("blocks") > 1), "crowded-shards"
    )
    block_key = F.xxhash64(*_SHARD, _assign_block(F.col("blocks")))
    edges = find_edges(
        entries.join(skewed_shards, _SHARD, "left").withColumn("cell", block_key)
    )
    if skewed_shards.isEmpty():
        return edges
    components = stage_as_table(
        connected_components(edges).toDF("fingerprint", "component"), "components"
    )
    members = entries.join(skewed_shards, _SHARD, "left_semi").join(
        components, "fingerprint", "left"
    )
    return find_edges(_pair_blocks(members, max_distance, block_size)).union(components)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, word_counts = split_words(pc.ascii_lower(texts))
    joined_text = pc.binary_join(
        to_list_array(words, [len(words)]), pa.scalar(" ", words.type)
    )
    joined_text = joined_text[0].as_buffer().to_pybytes()
    word_offsets = sizes_to_offsets(byte_lengths(words) + 1)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    spans = zip(word_offsets[starts].data, (word_offsets[ends] - 1).data)
    hashes = (
        xxh64_intdigest(joined_text[start:stop], HASH_SEED) for start, stop in spans
    )
    return np.fromiter(hashes, "<u8", len(starts)), shingle_counts


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    row_offsets = np.repeat(np.arange(len(shingle_counts)) * 256, shingle_counts)
    votes = [
        np.bincount(
            row_offsets + byte_values, minlength=256 * len(shingle_counts)
        ).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, POSITIONS).T
    ]
    bits = 2 * np.hstack(votes) > shingle_counts[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("mask", "fingerprint"), n_blocks)


def _pair_blocks(members: DataFrame, max_distance: int, block_size: int) -> DataFrame:
    """Assign a common `cell` (block pair) to any two members of a shard that could add an edge.

    Pairs within the same large component are pruned, as are pairs from two groups whose constant
    bits alone differ in more than `max_distance` positions.
    """
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    groups = stage_as_table(_shard_groups(members, block_size), "shard-groups")
    others = groups.select(
        *_SHARD, F.struct("group", "blocks", "ones", "zeros").alias("other")
    )
    ones = F.col("ones")
    zeros = F.col("zeros")
    other = F.col("other")
    differing_bits = ones.bitwiseAND(other["zeros"]).bitwiseOR(
        zeros.bitwiseAND(other["ones"])
    )
    unconnected = F.coalesce(F.col("group") != other["group"], F.lit(True))
    within_distance = F.bit_count(differing_bits) <= max_distance
    group_pairs = stage_as_table(
        groups.join(others, _SHARD).filter(unconnected & within_distance), "meetings"
    )

    large_components = groups.select(
        *_SHARD, F.col("group").alias("component"), "group"
    )
    grouped = members.join(large_components, [*_SHARD, "component"], "left")
    block_a = F.xxhash64("group", _assign_block(F.col("blocks")))
    block_b = F.xxhash64(other["group"], "partner")
    return (
        join_null_safe(grouped, group_pairs, [*_SHARD, "group"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), other["blocks"] - 1)))
        .withColumn(
            "cell",
            F.xxhash64(
                *_SHARD, F.least(block_a, block_b), F.greatest(block_a, block_b)
            ),
        )
    )


def _shard_groups(members: DataFrame, block_size: int) -> DataFrame:
    """Return the block count and constant-bit masks (`ones`, `zeros`) per shard and `group`.

    A component larger than half a block forms its own group; smaller ones share the null group.
    """
    components = members.groupBy(*_SHARD, "component").agg(
        F.count("*").alias("size"),
        F.bit_and("fingerprint").alias("ones"),
        F.bit_and(F.bitwise_not("fingerprint")).alias("zeros"),
    )
    group = F.when(F.col("size") > block_size // 2, F.col("component")).alias("group")
    return components.groupBy(*_SHARD, group).agg(
        F.ceil(F.sum("size") / block_size).alias("blocks"),
        F.bit_and("ones").alias("ones"),
        F.bit_and("zeros").alias("zeros"),
    )


def _find_close_pairs(
    bucket: pa.Table, min_matches: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    fingerprints = bucket["fingerprint"].to_numpy()
    masks = bucket["mask"].to_numpy()
    cells = np.unique(bucket["cell"].to_numpy(), return_inverse=True)[1]
    n_entries = len(fingerprints)

    # For each byte position, concatenate the posting lists of all cells and record the range of
    # candidates that follow each entry in its list.
    postings = []
    starts, n_candidates = np.zeros((2, POSITIONS, n_entries), np.int64)
    for position in range(POSITIONS):
        entries = np.flatnonzero(masks >> 8 * position == 0)
        keys = cells[entries] << 8 | fingerprints[entries] >> 8 * position & 0xFF
        order = np.argsort(keys, kind="stable")
        entries, keys, next_indices = (
            entries[order],
            keys[order],
            np.arange(1, len(keys) + 1),
        )
        starts[position, entries] = next_indices
        n_candidates[position, entries] = (
            np.searchsorted(keys, keys, "right") - next_indices
        )
        postings.append(entries)

    for bounds in chunk_by_size(n_candidates.sum(axis=0), _TALLIES):
        probes = np.arange(*bounds)
        pair_keys = [
            np.repeat(probes * n_entries, counts)
            + entries[concat_ranges(offsets, counts)]
            for entries, offsets, counts in zip(
                postings, starts[:, probes], n_candidates[:, probes]
            )
        ]
        pairs, match_counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        a, b = np.divmod(pairs[match_counts >= min_matches], n_entries)
        is_close = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        yield a[is_close], b[is_close]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each `(a, b)` pair in place, compressing paths to each component's smallest node."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
