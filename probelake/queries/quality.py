"""Data profiling and data quality queries for the measurements table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.analytics import quality
from probelake.defaults import TARGET_TESTS
from probelake.operators.previews import numbered_head, preview_groups
from probelake.operators.records import filter_tests
from probelake.queries import sql_parts as sql
from probelake.schemas import BASE_RECORD_SCHEMA, FLAT_RECORD_SCHEMA, conform_to_schema
from probelake.sources.tables import read_measurements


def target_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return measurements of the target tests, conformed to the base record schema."""
    return filter_tests(
        conform_to_schema(read_measurements(spark, sf_dir), BASE_RECORD_SCHEMA),
        TARGET_TESTS,
    )


TARGET_MEASUREMENTS_SQL = f"""
SELECT id, bucket_date, probe_cc, test_name FROM measurements WHERE test_name IN {sql.TARGETS}"""


def target_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count target measurements, including duplicates."""
    return target_measurements(spark, sf_dir).agg(F.count("*").alias("row_count"))


TARGET_ROW_COUNT_SQL = f"SELECT count(*) AS row_count FROM ({TARGET_MEASUREMENTS_SQL})"


def daily_test_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count target measurements per upload date and test."""
    return (
        target_measurements(spark, sf_dir).groupBy("bucket_date", "test_name").count()
    )


DAILY_TEST_COUNTS_SQL = f"""
SELECT bucket_date, test_name, count(*) AS count FROM ({TARGET_MEASUREMENTS_SQL}) GROUP BY ALL"""


def first_daily_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 100 daily counts, ordered by date and test."""
    return numbered_head(
        daily_test_counts(spark, sf_dir), ["bucket_date", "test_name"], 100
    )


FIRST_DAILY_COUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY bucket_date NULLS FIRST, test_name) AS row_no, *
FROM ({DAILY_TEST_COUNTS_SQL}) QUALIFY row_no <= 100"""


def preview_test_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return two sample records and the row count for each test."""
    measurements = read_measurements(spark, sf_dir)
    return preview_groups(
        measurements, "test_name", ["id", "bucket_date", "probe_cc"], 2
    )


def field_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null, empty and distinct values of each flat record field per test."""
    return quality.field_completeness(read_measurements(spark, sf_dir))


FIELD_COMPLETENESS_SQL = " UNION ALL ".join(f"""
    SELECT test_name, '{name}' AS field_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count,
        count(*) FILTER ({name}::VARCHAR = '') AS empty_count,
        count(DISTINCT {name}) AS distinct_count
    FROM {sql.RUNS} GROUP BY test_name""" for name in FLAT_RECORD_SCHEMA.names)


def repeated_id_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate IDs and count the distinct row versions of each."""
    return quality.audit_duplicate_ids(read_measurements(spark, sf_dir))


REPEATED_ID_AUDIT_SQL = """
SELECT id, sum(repeats)::BIGINT AS copies, count(*) AS variants,
    count(DISTINCT report_id) AS report_count,
    min(bucket_date) AS first_date, max(bucket_date) AS last_date
FROM (SELECT *, count(*) AS repeats FROM measurements GROUP BY ALL)
WHERE id IS NOT NULL GROUP BY id HAVING copies > 1"""


def coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find date ranges with no uploads for each country and target test."""
    return quality.find_coverage_gaps(read_measurements(spark, sf_dir))


COVERAGE_GAPS_SQL = f"""
SELECT country, test_name, previous + 1 AS gap_start, bucket_date - 1 AS gap_end,
    (bucket_date - previous - 1)::INT AS gap_days
FROM (
    SELECT *, lag(bucket_date) OVER (PARTITION BY country, test_name ORDER BY bucket_date) previous
    FROM {sql.RUNS}
    WHERE test_name IN {sql.TARGETS} AND country IS NOT NULL AND bucket_date IS NOT NULL)
WHERE gap_days > 0"""


def report_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each report's row count, outcomes, time range and upload lag."""
    return quality.summarize_reports(read_measurements(spark, sf_dir))


REPORT_SUMMARIES_SQL = f"""
SELECT report_id, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    count(*) FILTER (success) AS successes, count(*) FILTER (NOT success) AS failures,
    min(measurement_start_time) AT TIME ZONE 'UTC' AS first_time,
    max(measurement_start_time) AT TIME ZONE 'UTC' AS last_time,
    (max(bucket_date) - max(measured_on))::INT AS upload_lag_days
FROM {sql.RUNS} WHERE report_id IS NOT NULL GROUP BY ALL"""


def probe_clock_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rate of clock errors, relative to the upload date, per probe software version."""
    return quality.probe_clock_errors(read_measurements(spark, sf_dir))


PROBE_CLOCK_ERRORS_SQL = f"""
SELECT software_name, software_version, count(*) AS row_count,
    count(*) FILTER (measured_on > bucket_date) AS ahead,
    count(*) FILTER (measured_on < bucket_date - 30) AS behind,
    (ahead + behind) / row_count AS wrong_share
FROM {sql.RUNS} WHERE bucket_date IS NOT NULL AND measured_on IS NOT NULL
GROUP BY software_name, software_version"""


def linked_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group reports into connected components linked by shared measurement IDs."""
    return quality.group_linked_reports(read_measurements(spark, sf_dir))


LINKED_REPORTS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.report_id AS source, b.report_id AS target
    FROM measurements a JOIN measurements b ON a.id = b.id AND a.report_id <> b.report_id),
reach AS (
    SELECT DISTINCT report_id, report_id AS other FROM measurements WHERE report_id IS NOT NULL
    UNION
    SELECT report_id, target FROM reach JOIN links ON other = source)
SELECT report_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""
