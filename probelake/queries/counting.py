"""Queries that count measurements in the raw archive."""

from pyspark.sql import DataFrame, SparkSession

from probelake.plans import counting, estimation
from probelake.queries import sql_parts as sql
from probelake.sources.archive import TableArchive
from probelake.workspace import checkpoint

_YEAR_TARGET_RECORDS = f"""
FROM {sql.TARGET_RECORDS} SEMI JOIN archive_objects USING (object_key)
WHERE starts_with(object_key, 'autoclaved/jsonl/2020-') AND {sql.TARGET_KEY_PREDICATE}"""


def count_target_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the year's target measurements."""
    return counting.count_target_measurements(TableArchive(spark, sf_dir))


COUNT_TARGET_MEASUREMENTS_SQL = f"SELECT count(*) AS row_count {_YEAR_TARGET_RECORDS}"


def daily_target_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the year's target measurements by day and test, sort, and show the first 100 rows."""
    daily_counts = checkpoint(counting.daily_target_counts(TableArchive(spark, sf_dir)))
    daily_counts.show(100, truncate=False)
    return daily_counts


DAILY_TARGET_COUNTS_SQL = f"""
SELECT bucket_date, test_name, count(*) AS count,
    row_number() OVER (ORDER BY bucket_date NULLS FIRST, test_name) AS row_no
{_YEAR_TARGET_RECORDS} GROUP BY bucket_date, test_name"""


def overcounted_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the extra measurements that duplicate objects contribute to the daily counts."""
    return counting.overcounted_measurements(TableArchive(spark, sf_dir))


OVERCOUNTED_MEASUREMENTS_SQL = f"""
WITH copies AS (
    FROM archive_objects
    WHERE starts_with(object_key, 'autoclaved/jsonl/2020-') AND {sql.TARGET_KEY_PREDICATE}
        AND size_bytes > 0
    QUALIFY rank() OVER (PARTITION BY etag, size_bytes ORDER BY last_modified, object_key) > 1)
SELECT bucket_date, test_name, count(*) AS surplus_records,
    count(DISTINCT object_key) AS copied_objects
FROM {sql.TARGET_RECORDS} SEMI JOIN copies USING (object_key) GROUP BY ALL"""


def glob_scan_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count one day's objects and records per keyword glob, with and without a timestamp prefix."""
    return counting.glob_scan_counts(TableArchive(spark, sf_dir))


GLOB_SCAN_COUNTS_SQL = f"""
WITH scans AS (
    SELECT keyword, unnest([true, false]) AS stamped, unnest(['20200528T[^/]{{4}}', '']) AS stamp
    FROM unnest(['meek_fronted_requests', 'tor', 'bridge_reachability', 'vanilla_tor']) t(keyword))
SELECT keyword, stamped, count(DISTINCT object_key) AS object_count,
    sum(if(object_key IS NULL, 0, coalesce(len(items), 1)))::BIGINT AS row_count
FROM scans LEFT JOIN (FROM {sql.LINES} WHERE contains(object_key, '/2020-05-28/'))
    ON {sql.glob("keyword", "stamp")}
GROUP BY ALL"""


def estimate_target_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample objects to estimate the year's target measurement count with a confidence interval."""
    return estimation.estimate_target_count(TableArchive(spark, sf_dir))
