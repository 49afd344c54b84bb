"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.workspace import stage_as_table

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for each node in `edges(a, b)`; `component` is one member's id.

    Each iteration merges every node into its lowest-priority neighbour, until no edges remain.
    Random priorities shrink any graph by a constant factor, so a chain of n nodes takes about
    log n iterations. The first iteration orders by node id instead, which immediately collapses
    any star centred on its smallest node.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    mappings = []
    edges = stage_as_table(edges.select("a", "b"), "edges")
    while edge_count := edges.count():
        # Reduce the number of tasks and files as the graph shrinks.
        num_partitions = max(parallelism, edge_count // EDGES_PER_TASK)
        mapping = stage_as_table(
            _min_priority_neighbours(edges, seed=len(mappings)).coalesce(
                num_partitions
            ),
            "merges",
        )
        edges = stage_as_table(
            _contract(edges, mapping).coalesce(num_partitions), "edges"
        )
        mappings.append(mapping)

    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(labels.toDF("into", "component"), "into", "left").select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return labels


def _min_priority_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def with_priority(endpoint: str) -> Column:
        priority = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(priority.alias("priority"), F.col(endpoint).alias("node"))

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(with_priority("a"), with_priority("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("into"))


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
    return (
        edges.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
