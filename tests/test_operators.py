"""Test distributed operators against brute-force results, using low thresholds to force large-data paths."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from probelake.analytics.quality import audit_duplicate_ids
from probelake.operators.components import connected_components
from probelake.operators.joins import aggregate_selected_keys, with_group_aggregates
from probelake.operators.percentiles import exact_percentiles
from probelake.queries.quality import REPEATED_ID_AUDIT_SQL
from probelake.sources.tables import read_measurements
from probelake.workspace import default_settings
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of


def test_connected_components_finds_long_chains_stars_and_pairs(spark):
    nodes = random.Random(4).sample(range(1000), 1000)
    chain = nodes[:600]
    star = nodes[600:900]
    pairs = list(zip(nodes[900::2], nodes[901::2]))
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), *pairs]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    nodes_by_component = defaultdict(set)
    for node, component in rows_of(connected_components(edges_df)):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_duplicate_id_audit_matches_sql_above_broadcast_threshold(
    spark, awkward_tables
):
    audit_df = audit_duplicate_ids(
        read_measurements(spark, awkward_tables), broadcast_bytes=0
    )
    assert_matches_sql(audit_df, REPEATED_ID_AUDIT_SQL, awkward_tables)


def test_exact_percentiles_handles_clustered_duplicate_and_extreme_values(spark):
    rng = np.random.default_rng(6)
    groups = {
        "crowded": 300 + rng.random(3000) ** 4 * 1e-3,
        "repeated": rng.choice([-1.0, 0.0, -0.0, 2.5], 500),
        "wide": rng.standard_cauchy(1001) * 1e100,
        None: np.array([7.0]),
    }
    rows = [{"name": name, "x": x} for name, values in groups.items() for x in values]
    quantiles = {"lowest": 0, "median": 0.5, "tail": 0.99, "highest": 1}
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    assert_same_rows(
        exact_percentiles(
            df, ["name"], "x", quantiles, {"size": F.lit(True)}, sortable_rows=10
        ),
        [
            (n, len(v), *np.quantile(v, list(quantiles.values())))
            for n, v in groups.items()
        ],
        tolerance=1e-13,
    )


def test_skewed_group_is_distributed_across_partitions(spark):
    df = spark.range(30_000).withColumn("group", F.greatest(F.col("id"), F.lit(20_000)))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with default_settings(spark, settings):
        with_size_df = with_group_aggregates(
            df, ["group"], [F.count("*").alias("size")], spread_by="id"
        )
        partition_counts = rows_of(
            with_size_df.groupBy("size", F.spark_partition_id()).count()
        )
    hot_key_counts = [count for size, _, count in partition_counts if size == 20_001]
    assert sum(hot_key_counts) == 20_001 and max(hot_key_counts) < 4_000
    assert sum(count for size, _, count in partition_counts if size == 1) == 9_999


@pytest.mark.parametrize(
    ("filter_words", "broadcast_bytes"),
    [(300, 100_000), (1, 0)],
    ids=["few strays", "many strays"],
)
def test_filtering_by_many_keys_is_exact_and_keeps_hot_keys_distributed(
    spark, monkeypatch, filter_words, broadcast_bytes
):
    monkeypatch.setattr("probelake.operators.joins.FILTER_WORDS", filter_words)
    key_expr = "CASE id % 4 WHEN 0 THEN 30 WHEN 1 THEN 31 WHEN 2 THEN id END AS key"
    df = spark.range(16_000, numPartitions=8).selectExpr(key_expr, "id")
    keys_df = spark.range(0, 16_000, 3).selectExpr("nullif(id, 0) AS key")
    selected_df = aggregate_selected_keys(
        df, keys_df.union(keys_df), lambda x: x, broadcast_bytes
    )
    actual = rows_of(selected_df.withColumn("task", F.spark_partition_id()))
    expected = [(30, n) for n in range(0, 16_000, 4)] + [
        (n, n) for n in range(6, 16_000, 12)
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert (
        max(
            Counter(
                partition_id for key, _, partition_id in actual if key == 30
            ).values()
        )
        < 1_000
    )
