"""Queries for flattened records and the outcome reports derived from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.defaults import COUNTRIES
from probelake.operators.attempts import DIRECT_TEST
from probelake.operators.flat import (
    flatten,
    filter_countries,
    flatten_records,
    rename_country_column,
)
from probelake.operators.outcomes import OUTCOME_KEYS, summarize_outcomes
from probelake.operators.previews import numbered_head
from probelake.operators.records import filter_tests
from probelake.plans import flat_exports, outcome_reports
from probelake.plans.merges import OutcomeTotals
from probelake.queries import sql_parts as sql
from probelake.sources.archive import TableArchive
from probelake.sources.tables import read_measurements
from probelake.workspace import new_folder

_OUTCOME_ORDER = "country NULLS FIRST, platform NULLS FIRST, success NULLS FIRST"


def outcome_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one day's count and runtime CSV reports from the raw archive and return them joined."""
    return outcome_reports.report_day(
        TableArchive(spark, sf_dir), new_folder(spark, "outcomes")
    )


OUTCOME_REPORT_SQL = f"""
SELECT country, platform, success, {sql.OUTCOME_AGGREGATES}
FROM (SELECT {sql.OUTCOME_FIELDS} FROM {sql.RECORDS_AND_BROKEN} WHERE {sql.glob("'vanilla_tor'")})
GROUP BY ALL"""


def backfill_outcome_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill both CSV reports for every upload date and return them joined."""
    output = new_folder(spark, "daily-outcomes")
    return outcome_reports.backfill_outcome_reports(TableArchive(spark, sf_dir), output)


BACKFILL_OUTCOME_REPORTS_SQL = f"""
SELECT folder_date, country, platform, success, {sql.OUTCOME_AGGREGATES}
FROM (
    SELECT {sql.day("split_part(object_key, '/', 3)")} AS folder_date, {sql.OUTCOME_FIELDS}
    FROM {sql.RECORDS_AND_BROKEN} WHERE {sql.glob("'vanilla_tor'", "''", "[^/]*")})
WHERE folder_date IS NOT NULL GROUP BY ALL"""


def all_time_outcome_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write both CSV reports across all dates and countries and return them joined."""
    flat_df = flat_measurements(spark, sf_dir)
    return outcome_reports.write_outcome_reports(flat_df, new_folder(spark, "outcomes"))


ALL_TIME_OUTCOME_REPORT_SQL = f"""
SELECT country, platform, success, {sql.OUTCOME_AGGREGATES} FROM {sql.DIRECT_RUNS} GROUP BY ALL"""


def country_outcome_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write both CSV reports for the target countries and return them joined."""
    flat_df = flat_measurements(spark, sf_dir)
    return outcome_reports.write_outcome_reports(
        flat_df, new_folder(spark, "outcomes"), COUNTRIES
    )


COUNTRY_OUTCOME_REPORT_SQL = f"""
FROM ({ALL_TIME_OUTCOME_REPORT_SQL}) WHERE country IN ('DE', 'RU', 'US')"""


def shared_outcome_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sorted summary both reports share, materialized once for reuse across actions."""
    return outcome_reports.sorted_summary(flat_measurements(spark, sf_dir))


SHARED_OUTCOME_SUMMARY_SQL = f"{ALL_TIME_OUTCOME_REPORT_SQL} ORDER BY {_OUTCOME_ORDER}"


def outcome_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count direct runs per country, platform and outcome."""
    return summarize_outcomes(flat_measurements(spark, sf_dir)).drop("avg_test_runtime")


OUTCOME_COUNTS_SQL = (
    f"SELECT * EXCLUDE (avg_test_runtime) FROM ({ALL_TIME_OUTCOME_REPORT_SQL})"
)


def outcome_runtimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean runtime of direct runs per country, platform and outcome."""
    return summarize_outcomes(flat_measurements(spark, sf_dir)).drop("count")


OUTCOME_RUNTIMES_SQL = f"SELECT * EXCLUDE (count) FROM ({ALL_TIME_OUTCOME_REPORT_SQL})"


def sorted_outcome_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return outcome counts in report order: nulls first, false before true."""
    return outcome_counts(spark, sf_dir).orderBy(*OUTCOME_KEYS)


SORTED_OUTCOME_COUNTS_SQL = f"{OUTCOME_COUNTS_SQL} ORDER BY {_OUTCOME_ORDER}"


def outcome_report_head(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 20 outcome counts in report order."""
    return numbered_head(outcome_counts(spark, sf_dir), OUTCOME_KEYS, 20)


OUTCOME_REPORT_HEAD_SQL = f"""
SELECT row_number() OVER (ORDER BY {_OUTCOME_ORDER}) AS row_no, * FROM ({OUTCOME_COUNTS_SQL})
QUALIFY row_no <= 20"""


def incremental_outcome_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge monthly batches into all-time totals. Replaying the last batch is a no-op."""
    runs = _read_direct_runs(spark, sf_dir)
    bucket_date = F.col("bucket_date")
    april_start = date(2020, 4, 1)
    may_start = date(2020, 5, 1)
    batch_filters = {
        "until-march": bucket_date < april_start,
        "april": (bucket_date >= april_start) & (bucket_date < may_start),
        "from-may": (bucket_date >= may_start) | bucket_date.isNull(),
    }
    totals = OutcomeTotals(spark, new_folder(spark, "outcome-totals"))
    for batch_name in [*batch_filters, "from-may"]:
        totals.add(batch_name, runs.filter(batch_filters[batch_name]))
    return totals.read()


INCREMENTAL_OUTCOME_TOTALS_SQL = f"""
SELECT country, platform, success, {sql.OUTCOME_AGGREGATES}, max(bucket_date) AS last_bucket_date
FROM {sql.DIRECT_RUNS} GROUP BY ALL"""


def flattened_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each direct run into ten top-level columns."""
    return flatten_records(_read_direct_runs(spark, sf_dir))


LIFTED_LEAVES_SQL = f"""
SELECT platform, measurement_start_time AT TIME ZONE 'UTC' AS measurement_start_time, probe_cc,
    probe_city, error, success, timeout, tor_progress_summary, test_runtime,
    test_start_time AT TIME ZONE 'UTC' AS test_start_time
FROM {sql.DIRECT_RUNS}"""


def flattened_fields_with_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the flattened fields with `probe_cc` renamed to `country`."""
    return rename_country_column(flattened_fields(spark, sf_dir))


LEAVES_WITH_COUNTRY_SQL = (
    f"SELECT * RENAME (probe_cc AS country) FROM ({LIFTED_LEAVES_SQL})"
)


def flat_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return direct runs conformed to the flat record schema."""
    return flatten(_read_direct_runs(spark, sf_dir))


FLAT_MEASUREMENTS_SQL = LEAVES_WITH_COUNTRY_SQL


def country_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return flat records for the target countries."""
    return filter_countries(flat_measurements(spark, sf_dir), COUNTRIES)


COUNTRY_MEASUREMENTS_SQL = (
    f"FROM ({FLAT_MEASUREMENTS_SQL}) WHERE country IN ('DE', 'RU', 'US')"
)


def export_flat_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export flat records to CSV and read them back."""
    runs = _read_direct_runs(spark, sf_dir)
    return flat_exports.export_flat_measurements(runs, new_folder(spark, "flat-export"))


EXPORT_FLAT_MEASUREMENTS_SQL = FLAT_MEASUREMENTS_SQL


def validate_flat_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count accepted and rejected flat records per probe software name and version."""
    runs = _read_direct_runs(spark, sf_dir)
    return flat_exports.validate_flat_records(
        runs, new_folder(spark, "flat-validation")
    )


VALIDATE_FLAT_RECORDS_SQL = f"""
SELECT software_name, software_version,
    count(*) FILTER (NOT faulty) AS accepted, count(*) FILTER (faulty) AS rejected,
    count(*) - count(success) AS null_success, count(*) - count(timeout) AS null_timeout,
    count(*) - count(test_runtime) AS null_runtime
FROM (
    SELECT *, success IS NULL OR timeout IS NULL OR test_runtime IS NULL AS faulty
    FROM {sql.DIRECT_RUNS})
GROUP BY ALL"""


def _read_direct_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_tests(read_measurements(spark, sf_dir), [DIRECT_TEST])
