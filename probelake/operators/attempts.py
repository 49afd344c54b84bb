"""Common inputs for the analyses: test runs, and attempts (runs with a known outcome)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.functions.numbers import is_finite
from probelake.functions.times import utc_date
from probelake.operators.flat import rename_country_column
from probelake.operators.records import filter_tests

DIRECT_TEST = "vanilla_tor"
BRIDGE_TEST = "bridge_reachability"

# A network operator may serve several countries and behave differently in each.
NETWORK = ("country", "probe_asn")


def select_runs(
    measurements: DataFrame, tests: Sequence[str] | None = (DIRECT_TEST,)
) -> DataFrame:
    """Select the measurements of `tests`, flatten their structs and rename `probe_cc` to `country`.

    `measured_on` is the UTC date of the measurement according to the probe's clock.
    """
    passthrough_columns = [
        name
        for name in measurements.columns
        if name not in ("annotations", "test_keys")
    ]
    measured_on = utc_date(F.col("measurement_start_time")).alias("measured_on")
    runs = filter_tests(measurements, tests)
    return rename_country_column(
        runs.select(*passthrough_columns, "annotations.*", "test_keys.*", measured_on)
    )


def select_attempts(
    measurements: DataFrame, tests: Sequence[str] = (DIRECT_TEST,)
) -> DataFrame:
    """Return the rows of `select_runs` with a known outcome (non-null `success`)."""
    return select_runs(measurements, tests).filter(F.col("success").isNotNull())


def successful_bootstraps(measurements: DataFrame) -> DataFrame:
    """Return successful direct runs with a finite, positive runtime that can be log-transformed."""
    runtime = F.col("test_runtime")
    return select_runs(measurements).filter(
        F.col("success") & is_finite(runtime) & (runtime > 0)
    )


def all_not_null(*columns: str) -> Column:
    """Check that all `columns` are non-null. Unlike `dropna`, this is pushed down to the scan."""
    condition = F.lit(True)
    for column in columns:
        condition &= F.col(column).isNotNull()
    return condition


def count_outcomes(attempts: DataFrame, *keys: str | Column) -> DataFrame:
    """Count `attempts` and `successes` per group."""
    return attempts.groupBy(*keys).agg(
        F.count("*").alias("attempts"), F.count_if("success").alias("successes")
    )


def success_rate() -> Column:
    """Compute the success rate from the output columns of `count_outcomes`."""
    return (F.col("successes") / F.col("attempts")).alias("success_rate")
