"""Reachability of the relay network by location and time.

Every report pre-aggregates attempts into counts, so window functions run over days, networks or
versions rather than individual measurements, regardless of country or network skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.times import week_start
from probelake.operators.attempts import (
    NETWORK,
    select_attempts,
    all_not_null,
    success_rate,
    count_outcomes,
)


def rolling_success_rates(measurements: DataFrame, days: int = 7) -> DataFrame:
    """Compute daily and `days`-day rolling success rates per country, platform and upload date."""
    group_keys = ("country", "platform")
    daily_counts = count_outcomes(
        select_attempts(measurements).filter(all_not_null("bucket_date")),
        *group_keys,
        "bucket_date",
    )
    rolling_window = (
        Window.partitionBy(*group_keys)
        .orderBy(F.unix_date("bucket_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_rate = F.sum("successes").over(rolling_window) / F.sum("attempts").over(
        rolling_window
    )
    return daily_counts.select(
        "*", success_rate(), rolling_rate.alias(f"success_rate_{days}d")
    )


def blocking_alerts(
    measurements: DataFrame, baseline_days: int = 14, min_attempts: int = 5
) -> DataFrame:
    """Compare each country's daily success rate with its rate over the preceding `baseline_days`.

    `alert` is true when both periods have at least `min_attempts` attempts and the daily rate is
    below half the baseline.
    """
    attempts = select_attempts(measurements).filter(
        all_not_null("country", "measurement_start_time")
    )
    baseline_window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("measured_on"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_counts = count_outcomes(attempts, "country", "measured_on").withColumns(
        {
            f"baseline_{name}": F.sum(name).over(baseline_window)
            for name in ("attempts", "successes")
        }
    )
    # Compare rates by cross-multiplying, using decimals because the products can overflow 64 bits.
    current_scaled = F.col("successes").cast("decimal(18)") * F.col("baseline_attempts")
    baseline_scaled = F.col("baseline_successes").cast("decimal(18)") * F.col(
        "attempts"
    )
    has_min_attempts = F.least("attempts", "baseline_attempts") >= min_attempts
    return daily_counts.filter(all_not_null("baseline_attempts")).select(
        "country",
        "measured_on",
        "attempts",
        success_rate(),
        "baseline_attempts",
        (F.col("baseline_successes") / F.col("baseline_attempts")).alias(
            "baseline_rate"
        ),
        (has_min_attempts & (2 * current_scaled < baseline_scaled)).alias("alert"),
    )


def network_failure_streaks(measurements: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of days on which every attempt from a network failed, with recovery dates.

    Days without attempts neither extend nor break a streak.
    """
    attempts = select_attempts(measurements).filter(
        all_not_null(*NETWORK, "measurement_start_time")
    )
    network_window = Window.partitionBy(*NETWORK).orderBy("measured_on")
    has_success = F.col("successes") > 0
    daily_counts = count_outcomes(attempts, *NETWORK, "measured_on").withColumns(
        {
            "spell": F.count_if(has_success).over(network_window),
            "next_day": F.lead("measured_on").over(network_window),
        }
    )
    return (
        daily_counts.filter(~has_success)
        .groupBy(*NETWORK, "spell")
        .agg(
            F.min("measured_on").alias("first_day"),
            F.max("measured_on").alias("last_day"),
            F.count("*").alias("down_days"),
            F.sum("attempts").alias("failures"),
            F.max_by("next_day", "measured_on").alias("recovered_on"),
        )
        .filter(F.col("down_days") >= min_days)
        .drop("spell")
    )


def network_outliers(measurements: DataFrame) -> DataFrame:
    """Compare each network's success rate with the rest of its country by two-proportion z-score.

    A strongly negative score suggests operator-level rather than country-wide blocking.
    """
    country_window = Window.partitionBy("country")
    network_counts = count_outcomes(
        select_attempts(measurements).filter(all_not_null(*NETWORK)), *NETWORK
    ).withColumns(
        {
            f"all_{name}": F.sum(name).over(country_window)
            for name in ("attempts", "successes")
        }
    )
    rest_attempts = F.col("all_attempts") - F.col("attempts")
    rest_rate = F.try_divide(F.col("all_successes") - F.col("successes"), rest_attempts)
    pooled_rate = F.col("all_successes") / F.col("all_attempts")
    sample_size_factor = 1 / F.col("attempts") + F.try_divide(F.lit(1), rest_attempts)
    z_score = F.try_divide(
        success_rate() - rest_rate,
        F.sqrt(pooled_rate * (1 - pooled_rate) * sample_size_factor),
    )
    return network_counts.select(
        *NETWORK,
        "attempts",
        success_rate(),
        rest_attempts.alias("rest_attempts"),
        rest_rate.alias("rest_rate"),
        z_score.alias("z_score"),
    )


def version_outcomes(measurements: DataFrame) -> DataFrame:
    """Compute each client version's weekly share of attempts and success rate.

    This helps distinguish a faulty release from blocking.
    """
    attempts = select_attempts(measurements).filter(all_not_null("bucket_date"))
    weekly_counts = count_outcomes(
        attempts, week_start(F.col("bucket_date")).alias("week_start"), "tor_version"
    )
    week_attempts = F.sum("attempts").over(Window.partitionBy("week_start"))
    previous_week_window = (
        Window.partitionBy("tor_version")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_counts.select(
        "week_start", "tor_version", "attempts", success_rate()
    ).withColumns(
        {
            "week_share": F.col("attempts") / week_attempts,
            "previous_rate": F.max("success_rate").over(previous_week_window),
        }
    )
