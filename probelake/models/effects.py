"""Estimate network and platform effects on runtime by least squares.

Log runtime is modelled as a network effect plus a platform effect. Given the platform effects,
each network's optimal effect is a weighted mean, so the network effects can be eliminated.
That leaves one linear equation per platform, regardless of the number of networks. Spark
aggregates the coefficients, and only that small system is solved on the driver.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.operators.attempts import all_not_null, successful_bootstraps
from probelake.workspace import stage_as_table


def runtime_effects(measurements: DataFrame) -> DataFrame:
    """Return the observed and fitted geometric mean runtime per network and platform.

    A platform that occurs in only one network, as most misspelt ones do, is fitted exactly and does
    not affect other estimates, so it is excluded from the linear system.
    """
    group_stats = stage_as_table(
        successful_bootstraps(measurements)
        .filter(all_not_null("probe_asn", "platform"))
        .groupBy("probe_asn", "platform")
        .agg(
            F.count("*").alias("attempts"),
            F.avg(F.log("test_runtime")).alias("mean_log"),
        ),
        "cells",
    )
    shared_platforms = (
        group_stats.groupBy("platform").count().filter(F.col("count") > 1)
    )
    effects = _platform_effects(
        group_stats.join(shared_platforms, "platform", "left_semi")
    )
    residual = F.coalesce(
        _demean_by_network(F.col("mean_log") - F.col("effect")), F.lit(0.0)
    )
    return group_stats.join(effects, "platform", "left").select(
        "probe_asn",
        "platform",
        "attempts",
        F.exp("mean_log").alias("observed_runtime"),
        F.exp(F.col("mean_log") - residual).alias("fitted_runtime"),
    )


def _network_sum(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("probe_asn"))


def _demean_by_network(value: Column) -> Column:
    """Subtract the network's attempt-weighted mean from `value`, ignoring nulls in the mean."""
    weight = F.when(value.isNotNull(), F.col("attempts"))
    return value - _network_sum(weight * value) / _network_sum(weight)


def _platform_effects(group_stats: DataFrame) -> DataFrame:
    attempts = F.col("attempts")
    terms = group_stats.select(
        "*",
        (attempts / _network_sum(attempts)).alias("share"),
        (attempts * _demean_by_network(F.col("mean_log"))).alias("target"),
    )
    aggregates = F.sum(attempts).alias("weight"), F.sum("target").alias("target")
    equations = terms.groupBy("platform").agg(*aggregates).toArrow()
    shares = terms.select("probe_asn", F.col("platform").alias("other"), "share")
    couplings = (
        group_stats.join(shares, "probe_asn")
        .groupBy("platform", "other")
        .agg(F.sum(attempts * F.col("share")).alias("coupling"))
        .toArrow()
    )

    platforms = equations["platform"]
    scale = equations["weight"].to_numpy() ** -0.5
    row_idx, col_idx = (
        pc.index_in(couplings[name], platforms).to_numpy()
        for name in ("platform", "other")
    )
    matrix = np.eye(len(platforms))
    matrix[row_idx, col_idx] -= (
        couplings["coupling"].to_numpy() * scale[row_idx] * scale[col_idx]
    )
    # After scaling, the eigenvalues lie in [0, 1]. Zero eigenvalues correspond to constant
    # shifts that the network effects absorb.
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    nonzero = eigenvalues > 1e-13
    coefficients = (
        eigenvectors[:, nonzero].T
        @ (equations["target"].to_numpy() * scale)
        / eigenvalues[nonzero]
    )
    effects = eigenvectors[:, nonzero] @ coefficients * scale
    return group_stats.sparkSession.createDataFrame(
        pa.table({"platform": platforms, "effect": effects})
    )
