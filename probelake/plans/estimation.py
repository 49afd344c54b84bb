"""Estimate record counts from a sample of objects when a full scan is too expensive."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.defaults import TARGET_TESTS, YEAR_PREFIX
from probelake.functions.keys import naming, select_by_prefixes
from probelake.functions.numbers import stable_uniform, total
from probelake.plans.counting import count_per_object
from probelake.sources.archive import Archive

# This fraction of the sampling weight ignores size, so an object whose listed size is stale can
# still be sampled.
_UNIFORM_WEIGHT_FRACTION = 0.1


def estimate_target_count(
    archive: Archive,
    prefix: str = YEAR_PREFIX,
    test_names: Sequence[str] | None = TARGET_TESTS,
    fraction: float = 0.1,
    min_objects: int = 100,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Estimate the given tests' record count under `prefix` by sampling a `fraction` of objects.

    A few huge objects hold much of the archive, so a uniform sample would have high variance.
    Instead, each object's inclusion probability grows with its listed size, capped at 1. The
    confidence interval uses the normal approximation, and its lower bound is never below the
    sampled record count.
    """
    if not 0 < fraction <= 1 or not 0 < confidence < 1:
        raise ValueError("fraction must lie in (0, 1] and confidence in (0, 1)")
    selection = select_by_prefixes(prefix, keep=naming(test_names))
    listing = archive.list(selection)
    size = F.greatest("size_bytes", F.lit(0))
    listed_objects, listed_bytes = listing.agg(F.count("*"), total(size)).first()

    relative_size = (
        size / (listed_bytes / listed_objects) if listed_bytes else F.lit(1.0)
    )
    weight = _UNIFORM_WEIGHT_FRACTION + (1 - _UNIFORM_WEIGHT_FRACTION) * relative_size
    sample_rate = max(fraction, min_objects / max(listed_objects, 1))
    inclusion_prob = (
        F.least(sample_rate * weight, F.lit(1.0)) if sample_rate < 1 else F.lit(1.0)
    )
    sampled_objects = listing.filter(
        stable_uniform(F.col("object_key"), seed) < inclusion_prob
    )
    sample = sampled_objects.withColumns({"weight": weight, "chance": inclusion_prob})
    counts = archive.fetch(sample, selection, count_per_object(test_names))

    estimate, standard_error = _ratio_estimate(total_weight=listed_objects)
    margin = standard_error * NormalDist().inv_cdf((1 + confidence) / 2)
    return (
        sample.join(counts, "object_key", "left")
        .fillna(0, ["count"])
        .agg(
            estimate.alias("estimated_count"),
            F.greatest(estimate - margin, total("count")).alias("lower_bound"),
            (estimate + margin).alias("upper_bound"),
            F.lit(confidence).alias("confidence"),
            standard_error.alias("standard_error"),
            total("count").alias("sampled_records"),
            F.count("*").alias("sampled_objects"),
            total(size).alias("sampled_bytes"),
            F.lit(listed_objects).cast("bigint").alias("listed_objects"),
            F.lit(listed_bytes).cast("bigint").alias("listed_bytes"),
        )
    )


def _ratio_estimate(total_weight: float) -> tuple[Column, Column]:
    """Return aggregate expressions for the estimated total `count` and its standard error.

    The weight of the unsampled objects is known exactly, so only their records per unit of weight
    are estimated. This removes the variance caused by the random sample size.
    """
    count = F.col("count")
    weight = F.col("weight")
    inclusion_prob = F.col("chance")
    expansion_factor = (1 - inclusion_prob) / inclusion_prob
    ratio = F.try_divide(
        F.sum(expansion_factor * count), F.sum(expansion_factor * weight)
    )
    unsampled_weight = total_weight - F.sum(weight)

    def moment(a: Column, b: Column) -> Column:
        return F.sum(expansion_factor / inclusion_prob * a * b)

    explained_variance = ratio * (
        2 * moment(count, weight) - ratio * moment(weight, weight)
    )
    calibration = F.try_divide(unsampled_weight, F.sum(expansion_factor * weight))
    standard_error = calibration * F.sqrt(
        F.greatest(moment(count, count) - explained_variance, F.lit(0.0))
    )
    return total(count) + F.zeroifnull(ratio * unsampled_weight), F.zeroifnull(
        standard_error
    )
