"""Test SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from probelake.llm.queries import simhash_groups
from probelake.llm.simhash import _pair_blocks, drop_near_duplicates, link_fingerprints
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_document_rows,
    tokenize_words,
)


def reference_simhash(text) -> int:
    words = tokenize_words(text)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    distinct = sorted(set(fingerprints))
    return [
        (a, b)
        for a in distinct
        for b in distinct
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def reference_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def test_fingerprints_and_groups_match_reference(spark, corpus):
    doc_fingerprints = [
        (doc_id, reference_simhash(text))
        for doc_id, text, *_ in read_document_rows(corpus)
    ]
    fingerprints = [fp for _, fp in doc_fingerprints]
    components = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )

    def get_min_doc_id(fingerprint):
        return min(
            (
                i
                for i, fp in doc_fingerprints
                if fp in components[fingerprint] and i is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints
    ]
    assert_same_rows(simhash_groups(spark, corpus), expected)


@pytest.mark.parametrize("distance", [0, 4, 7])
def test_preserves_connectivity_in_skewed_shards_and_at_max_distance(spark, distance):
    rng = np.random.default_rng(distance)

    def flip_bits(fingerprint: int, num_bits: int) -> int:
        """Flip `num_bits` bits, each in a different byte to minimize the number of matching bytes."""
        return fingerprint ^ sum(
            1 << int(8 * p + rng.integers(8)) for p in rng.permutation(8)[:num_bits]
        )

    centres = rng.integers(2**64, size=300, dtype=np.uint64).tolist()
    fingerprints = [
        *centres,
        *(flip_bits(c, distance + index % 2) for index, c in enumerate(centres)),
    ]
    fingerprints += [flip_bits(centres[0], rng.integers(2, 6)) for _ in range(600)]
    table = pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    edges_df = link_fingerprints(spark.createDataFrame(table), distance, block_size=32)
    components = reference_connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in rows_of(edges_df)]
    )
    assert components == reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def make_near_duplicate_clusters(bits_apart: int) -> list[list[int]]:
    """Build two clusters with equal low bytes whose closest pair differs in `bits_apart` bits."""
    high_bits = ((1 << bits_apart) - 1) << 56
    return [[n << 16 for n in range(256)], [high_bits | n << 32 for n in range(256)]]


@pytest.mark.parametrize("bits_apart, groups", [(4, 1), (5, 2)])
def test_single_edge_merges_two_clusters(spark, bits_apart, groups):
    fingerprints = [
        fp for cluster in make_near_duplicate_clusters(bits_apart) for fp in cluster
    ]
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    components = reference_connected_components(
        fingerprints, rows_of(link_fingerprints(fingerprints_df, 4, block_size=32))
    )
    assert components == reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    assert len(set(components.values())) == groups


@pytest.mark.parametrize("bits_apart, cells", [(4, 8 * 8), (5, 0)])
def test_prunes_block_pairs_within_a_cluster_and_between_distant_clusters(
    spark, bits_apart, cells
):
    rows = [
        (0xFFFF, 0, fp, cluster[0])
        for cluster in make_near_duplicate_clusters(bits_apart)
        for fp in cluster
    ]
    members_df = spark.createDataFrame(
        rows, "mask long, shard long, fingerprint long, component long"
    )
    assert (
        _pair_blocks(members_df, 4, block_size=32).select("cell").distinct().count()
        == cells
    )


def test_deduplication_retains_one_full_row_per_group(spark):
    text = generate_text(3000, 9)
    near_duplicates = [(21, text + " more"), (20, text), (22, text.upper())]
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS + near_duplicates)
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    expected = [None, -7, 1, 4, 5, 6, 8, 9, 10, 20, 2**62]
    assert [doc_id for doc_id, *_ in rows_of(deduped_df)] == expected
