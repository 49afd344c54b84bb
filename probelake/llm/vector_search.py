"""Exact top-k inner product search, using one ball tree per candidate shard."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.llm.ball_tree import MIN_SCORE, TopKSearch
from probelake.workspace import empty_dataframe, stage_as_table

# Number of shards each wave searches, as a multiple of the number already searched.
WAVE_GROWTH = 15

_MATCHES_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to `floor(scale * x)`; null, infinite and NaN become null."""

    def quantize_component(component: Column) -> Column:
        x = component.cast("double")
        return F.when(F.abs(x) < math.inf, F.floor(scale * x))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, shard_values: int = 1 << 21
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `(query_id, rank, vec_id, score)`.

    Both inputs have `vec_id` and an integer `vector`. Candidates are hash-partitioned into shards
    and queries into blocks, each of about `shard_values` components. A task builds one shard's ball
    tree and searches it for one block. Shards are searched in waves of increasing size. Each wave
    uses the kth scores so far as lower bounds, so it prunes from the root and returns few rows.

    Ranks start at 1, and ties go to the smaller `vec_id`. A query never matches its own id, and
    gets fewer rows if there are fewer candidates. Rows with a null id, vector or component are
    dropped. Shorter vectors are zero-padded. Duplicate candidates count separately; queries are
    deduplicated by id, keeping the smallest vector. Scores saturate at the 64-bit limit. Empty
    input returns no rows, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    candidates = stage_as_table(
        _limit_duplicates(_filter_valid_vectors(candidates), k), "candidates"
    )
    queries = _filter_valid_vectors(queries).groupBy(F.col("vec_id").alias("query_id"))
    queries = stage_as_table(queries.agg(F.min("vector").alias("query")), "queries")
    num_blocks = _num_partitions(queries, "query", shard_values)
    num_shards = max(
        _num_partitions(candidates, "vector", shard_values),
        spark.sparkContext.defaultParallelism,
    )

    sharded_candidates = candidates.withColumn(
        "shard", _hash_partition_id(["vec_id", "vector"], num_shards)
    )
    top_matches = _rank_top_k(empty_dataframe(spark, _MATCHES_SCHEMA), k)
    first_shard = 0
    while first_shard < num_shards:
        last_shard = (
            min(first_shard + max(1, WAVE_GROWTH * first_shard), num_shards) - 1
        )
        lower_bounds = top_matches.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        wave_queries = queries.join(lower_bounds, "query_id", "left").select(
            "*",
            _explode_range(first_shard, last_shard).alias("shard"),
            _hash_partition_id(["query_id"], num_blocks).alias("block"),
        )
        wave_candidates = sharded_candidates.filter(
            F.col("shard").between(first_shard, last_shard)
        )
        wave_matches = _search(
            wave_queries,
            wave_candidates.withColumn("block", _explode_range(0, num_blocks - 1)),
            k,
        )
        top_matches = stage_as_table(
            _rank_top_k(top_matches.drop("rank").union(wave_matches), k), "matches"
        )
        first_shard = last_shard + 1
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _limit_duplicates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep at most `k` copies of each row; extra copies skew a shard and cannot reach the top k."""
    counts = candidates.groupBy("vec_id", "vector").count()
    copy_index = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    return counts.select("vec_id", "vector", copy_index.alias("repeat")).drop("repeat")


def _num_partitions(df: DataFrame, vector_col: str, values_per_partition: int) -> int:
    row_count, max_dim = df.agg(F.count("*"), F.max(F.size(vector_col))).first()
    return max(1, math.ceil(row_count * (max_dim or 1) / values_per_partition))


def _hash_partition_id(columns: list[str], num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(*columns), num_partitions).cast("int")


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_matrix, candidate_matrix = _to_matrices(block["query"], shard["vector"])
        query_ids = block["query_id"].to_numpy()
        search = TopKSearch(
            query_ids, query_matrix, block["floor"].fill_null(MIN_SCORE).to_numpy(), k
        )
        if len(block) and len(shard):
            search.run(shard["vec_id"].to_numpy(), candidate_matrix)
        match_mask = search.scores > MIN_SCORE
        return pa.table(
            {
                "query_id": np.repeat(query_ids, match_mask.sum(axis=1)),
                "vec_id": search.ids[match_mask],
                "score": search.scores[match_mask],
            }
        )

    cogrouped = queries.groupBy("shard", "block").cogroup(
        candidates.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_shard, _MATCHES_SCHEMA)


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    lengths_by_column = [
        pc.list_value_length(vectors).to_numpy() for vectors in columns
    ]
    max_dim = max(lengths.max(initial=0) for lengths in lengths_by_column)
    matrices = [np.zeros((len(vectors), max_dim), np.int64) for vectors in columns]
    for matrix, vectors, lengths in zip(matrices, columns, lengths_by_column):
        matrix[np.arange(max_dim) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
    return matrices
