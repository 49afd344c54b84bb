"""Cluster networks that fail at the same bootstrap stages, a sign of a shared blocking method."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.operators.attempts import all_not_null, select_runs
from probelake.schemas import nullable_struct
from probelake.workspace import stage_as_table


def cluster_network_failures(
    measurements: DataFrame, num_clusters: int = 4, num_starts: int = 5
) -> DataFrame:
    """Cluster networks by failure profile and return each one's `failures` and `cluster_no`.

    A profile is the fraction of a network's failures at each stage, so large and small networks
    have equal weight. K-means runs to convergence on all profiles with `num_starts` seeds, since a
    single run often ends in a poor local optimum. The model with the lowest training cost is used.
    """
    failed_runs = select_runs(measurements).filter(
        ~F.col("success") & all_not_null("probe_asn", "tor_progress")
    )
    failure_counts = stage_as_table(
        failed_runs.groupBy("probe_asn", "tor_progress").count(), "stops"
    )
    # This unpartitioned window processes only one row per feature dimension.
    feature_index = F.row_number().over(Window.orderBy("tor_progress")) - 1
    stage_indices = stage_as_table(
        failure_counts.select("tor_progress")
        .distinct()
        .withColumn("axis", feature_index),
        "stages",
    )
    num_features = stage_indices.count()
    entries = F.sort_array(F.collect_list(F.struct("axis", "count"))).alias("entries")
    networks = (
        failure_counts.join(stage_indices, "tor_progress")
        .groupBy("probe_asn")
        .agg(F.sum("count").alias("failures"), entries)
    )
    if not num_features:
        return networks.select("probe_asn", "failures", F.lit(0).alias("cluster_no"))

    shares = F.transform("entries.count", lambda count: count / F.col("failures"))
    features = _sparse_vector(num_features, F.col("entries.axis"), shares).alias(
        "features"
    )
    profiles = stage_as_table(
        networks.select("probe_asn", "failures", features), "profiles"
    )
    kmeans = KMeans(
        k=num_clusters, predictionCol="cluster_no", initSteps=4, tol=0.0, maxIter=1000
    )
    models = (kmeans.setSeed(seed).fit(profiles) for seed in range(num_starts))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(profiles)
        .drop("features")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector, parsing its serialized form from JSON to stay in the JVM."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(
        *(value.alias(name) for name, value in fields.items())
    ).alias("vector")
    return F.from_json(
        F.to_json(F.struct(vector_struct)), nullable_struct(vector=VectorUDT())
    )["vector"]
