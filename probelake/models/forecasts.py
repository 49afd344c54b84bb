"""Forecast failure rates and runtimes, training on earlier uploads and scoring later ones.

Both models are additive, with one effect per factor. Effects are fitted sequentially, from coarse
to fine, and shrunk towards zero, so a rare network falls back to its country's estimate and an
unseen value contributes nothing. Measurements are scanned once and aggregated per feature
combination; effects stay in DataFrames regardless of cardinality. Factors and shrinkage were tuned
by training on March and validating on April, so the months from May onwards are held out.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.functions.numbers import total
from probelake.operators.attempts import (
    select_attempts,
    all_not_null,
    successful_bootstraps,
)
from probelake.operators.joins import join_null_safe
from probelake.workspace import checkpoint

SCORING_START_DATE = date(2020, 5, 1)

# Number of pseudo-observations that shrink each effect towards the coarser level.
_PRIOR = 5.0

# Keeps probabilities distinguishable from 0 and 1 in double precision.
_MAX_LOG_ODDS = 30.0


def predict_failure(
    measurements: DataFrame, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Return observed failures and predicted failure probabilities from `scored_from` onwards.

    Trains on earlier attempts. Returns a row per scored country, network, platform and Tor version.
    """
    features = ("country", "probe_asn", "platform", "tor_version")
    is_failure = (~F.col("success")).cast("int")
    group_stats = _aggregate_by_features(
        select_attempts(measurements), features, is_failure, scored_from
    )
    train_count = F.col("train_count")
    train_failures = F.col("train_sum")
    total_count, total_failures = group_stats.agg(
        total(train_count), total(train_failures)
    ).first()
    intercept = math.log((total_failures + 1) / (total_count - total_failures + 1))

    log_odds = F.greatest(F.least("score", F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS))
    probability = 1 / (1 + F.exp(-log_odds))

    def smoothed_log_ratio(observed: Column, expected: Column) -> Column:
        return F.log((F.sum(observed) + _PRIOR) / (F.sum(expected) + _PRIOR))

    # Use an iterative scaling step, which unlike a Newton step cannot overshoot at extreme rates.
    success_log_ratio = smoothed_log_ratio(
        train_count - train_failures, train_count * (1 - probability)
    )
    effect = (
        smoothed_log_ratio(train_failures, train_count * probability)
        - success_log_ratio
    )
    factors = [["country"], ["tor_version"], ["country", "probe_asn"]]
    return _fit(group_stats, intercept, factors, effect).select(
        *features,
        "attempts",
        F.col("scored_sum").alias("failures"),
        probability.alias("failure_probability"),
    )


def predict_runtime(
    measurements: DataFrame, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Return observed and predicted bootstrap times from `scored_from` onwards.

    Trains on earlier runs. Returns a row of geometric means per country, network and platform.
    """
    features = ("country", "probe_asn", "platform")
    runs = successful_bootstraps(measurements)
    group_stats = _aggregate_by_features(
        runs, features, F.log("test_runtime"), scored_from
    )
    train_count = F.col("train_count")
    log_sum = F.col("train_sum")
    intercept = (
        group_stats.agg(F.try_divide(F.sum(log_sum), F.sum(train_count))).first()[0]
        or 0.0
    )

    effect = F.sum(log_sum - train_count * F.col("score")) / (
        F.sum(train_count) + _PRIOR
    )
    return _fit(
        group_stats, intercept, [["country"], ["platform"], ["probe_asn"]], effect
    ).select(
        *features,
        "attempts",
        F.exp(F.col("scored_sum") / F.col("attempts")).alias("observed_runtime"),
        F.exp("score").alias("predicted_runtime"),
    )


def _aggregate_by_features(
    runs: DataFrame, features: Sequence[str], target: Column, cutoff: date
) -> DataFrame:
    """Count rows and sum `target` per feature combination, before and from `cutoff` onwards."""
    is_scored = F.col("bucket_date") >= cutoff
    dated_runs = runs.filter(all_not_null("bucket_date"))
    group_stats = dated_runs.groupBy(*features).agg(
        F.count_if(~is_scored).alias("train_count"),
        total(F.when(~is_scored, target)).alias("train_sum"),
        F.count_if(is_scored).alias("attempts"),
        total(F.when(is_scored, target)).alias("scored_sum"),
    )
    return checkpoint(group_stats)


def _fit(
    group_stats: DataFrame, intercept: float, factors: list[list[str]], effect: Column
) -> DataFrame:
    """Fit each factor's `effect` on the residuals and return the groups in the scoring period.

    The `score` column is `intercept` plus the fitted effects.
    """
    group_stats = group_stats.withColumn("score", F.lit(intercept))
    for factor in factors:
        effects = group_stats.groupBy(*factor).agg(effect.alias("effect"))
        joined = join_null_safe(group_stats, effects, factor)
        adjusted = joined.withColumn("score", F.col("score") + F.col("effect"))
        group_stats = checkpoint(adjusted.drop("effect"))
    return group_stats.filter(F.col("attempts") > 0)
