"""Effectiveness of censorship circumvention tools by country and network."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.numbers import total
from probelake.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, time_slot
from probelake.operators.attempts import (
    BRIDGE_TEST,
    DIRECT_TEST,
    NETWORK,
    select_attempts,
    all_not_null,
    count_outcomes,
)

# Circumvention tests that report a boolean outcome, keyed by their success rate column.
TOOLS = {
    "vanilla_rate": DIRECT_TEST,
    "bridge_rate": BRIDGE_TEST,
    "meek_rate": "meek_fronted_requests_test",
    "psiphon_rate": "psiphon",
}


def tool_success_by_country(measurements: DataFrame) -> DataFrame:
    """Return each country's success rates for `TOOLS` and its best tool, breaking ties by name."""
    tool_counts = count_outcomes(
        select_attempts(measurements, list(TOOLS.values())), "country", "test_name"
    )
    rate = F.col("successes") / F.col("attempts")
    test_name = F.col("test_name")
    return tool_counts.groupBy("country").agg(
        F.sum("attempts").alias("attempts"),
        *(
            F.max(F.when(test_name == name, rate)).alias(column)
            for column, name in TOOLS.items()
        ),
        F.min_by(test_name, F.struct(-rate, test_name)).alias("best_test"),
    )


def bridge_outcomes_by_transport(measurements: DataFrame) -> DataFrame:
    """Return success rates and tested and unreachable bridge counts per country and transport."""
    bridge_counts = count_outcomes(
        select_attempts(measurements, [BRIDGE_TEST]),
        "country",
        "transport_name",
        "input",
    )
    return bridge_counts.groupBy("country", "transport_name").agg(
        F.sum("attempts").alias("attempts"),
        (F.sum("successes") / F.sum("attempts")).alias("success_rate"),
        F.count("input").alias("bridges"),
        F.count_if(all_not_null("input") & (F.col("successes") == 0)).alias(
            "dead_bridges"
        ),
    )


def find_locally_blocked_bridges(
    measurements: DataFrame, min_failures: int = 3
) -> DataFrame:
    """Find bridges that were never reachable from one country but were reachable from others.

    An offline bridge fails everywhere, so country-specific failures indicate censorship. The last
    success elsewhere must not predate the country's first failure.
    """
    success_date = F.when(F.col("success"), F.col("bucket_date"))
    country_stats = (
        select_attempts(measurements, [BRIDGE_TEST])
        .filter(all_not_null("country", "input", "bucket_date"))
        .groupBy("country", F.col("input").alias("bridge"))
        .agg(
            F.count_if(~F.col("success")).alias("failures"),
            F.min("bucket_date").alias("first_failure"),
            F.max(success_date).alias("last_success"),
        )
    )
    bridge_window = Window.partitionBy("bridge")
    cross_country_stats = country_stats.withColumns(
        {
            "working_countries": F.count("last_success").over(bridge_window),
            "last_success_elsewhere": F.max("last_success").over(bridge_window),
        }
    )
    return cross_country_stats.filter(
        F.col("last_success").isNull()
        & (F.col("failures") >= min_failures)
        & (F.col("last_success_elsewhere") >= F.col("first_failure"))
    ).drop("last_success")


def bridge_fallback_after_failure(
    measurements: DataFrame, within_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Count direct failures per network, those `followed` by a bridge attempt, and those `rescued`.

    Each failure is matched to the network's next bridge attempt at most `within_seconds` later,
    and is `rescued` if that attempt succeeded. This as-of join avoids materializing row pairs:
    attempts are aggregated by timestamp and bucketed into slots of `within_seconds`. Bridge
    attempts are also replicated to the previous slot, so each slot can be processed by a separate
    task, even for a skewed network with a third of all rows.
    """
    start_time = F.col("measurement_start_time")
    is_bridge = F.col("test_name") == BRIDGE_TEST
    slot = time_slot(start_time, within_seconds)
    slots = F.when(is_bridge, F.array(slot, slot - 1)).otherwise(F.array(slot))
    timestamp_stats = (
        select_attempts(measurements, [DIRECT_TEST, BRIDGE_TEST])
        .filter(
            all_not_null(*NETWORK, "measurement_start_time")
            & (is_bridge | ~F.col("success"))
        )
        .withColumn("slot", F.explode(slots))
        .groupBy(*NETWORK, "slot", F.unix_micros(start_time).alias("micros"))
        .agg(
            F.count_if(~is_bridge).alias("failures"),
            F.max(F.when(is_bridge, F.col("success"))).alias("bridge_worked"),
        )
    )
    reverse_time_window = Window.partitionBy(*NETWORK, "slot").orderBy(F.desc("micros"))
    bridge_attempt = F.when(
        all_not_null("bridge_worked"), F.struct("micros", "bridge_worked")
    )
    wait_seconds = (F.col("next.micros") - F.col("micros")) / MICROS_PER_SECOND
    matched_failures = F.when(wait_seconds <= within_seconds, F.col("failures"))
    return (
        timestamp_stats.withColumn(
            "next", F.last(bridge_attempt, ignorenulls=True).over(reverse_time_window)
        )
        .filter(F.col("failures") > 0)
        .groupBy(*NETWORK)
        .agg(
            F.sum("failures").alias("failures"),
            total(matched_failures).alias("followed"),
            total(F.when(F.col("next.bridge_worked"), matched_failures)).alias(
                "rescued"
            ),
            (F.sum(matched_failures * wait_seconds) / F.sum(matched_failures)).alias(
                "avg_wait_seconds"
            ),
        )
    )
