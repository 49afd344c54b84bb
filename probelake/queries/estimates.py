"""Queries based on sketches and fitted models, which have no reference SQL equivalent."""

from pyspark.sql import DataFrame, SparkSession

from probelake.analytics import sketches
from probelake.models import (
    change_points,
    effects,
    failure_clusters,
    forecasts,
    log_templates,
)
from probelake.sources.tables import read_measurements, read_table
from probelake.workspace import new_folder


def approx_distinct_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct measurements, reports and networks per country and period.

    Estimates are computed from persisted daily sketches.
    """
    measurements = read_measurements(spark, sf_dir)
    output = new_folder(spark, "coverage")
    return sketches.estimate_distinct_counts(
        sketches.store_daily_sketches(measurements, output)
    )


def approx_runtime_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate runtime quantiles per test and platform."""
    return sketches.runtime_quantiles(read_measurements(spark, sf_dir))


def approx_frequent_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find inputs that account for at least 1% of a test's measurements."""
    return sketches.frequent_inputs(read_measurements(spark, sf_dir))


def runtime_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return observed and fitted bootstrap times per network and platform."""
    return effects.runtime_effects(read_measurements(spark, sf_dir))


def success_change_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment each country's success rate into stable periods using change point detection."""
    return change_points.success_change_points(read_measurements(spark, sf_dir))


def predict_tor_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare May's failures with probabilities from a model trained on earlier months."""
    return forecasts.predict_failure(read_measurements(spark, sf_dir))


def predict_bootstrap_runtime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare May's bootstrap times with predictions from a model trained on earlier months."""
    return forecasts.predict_runtime(read_measurements(spark, sf_dir))


def cluster_network_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group networks into four clusters by the stages at which they fail."""
    return failure_clusters.cluster_network_failures(read_measurements(spark, sf_dir))


def mine_log_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract log templates from failed attempts and count them per country."""
    return log_templates.mine_log_templates(read_measurements(spark, sf_dir))


def mine_client_log_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract templates from verbose logs of failed client starts and count them per country."""
    return log_templates.mine_client_log_templates(
        read_table(spark, sf_dir, "client_logs")
    )
