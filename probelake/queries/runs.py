"""Queries on the outcomes, runtimes, errors and bootstrap stages of direct (vanilla_tor) runs."""

from pyspark.sql import DataFrame, SparkSession

from probelake.analytics import runs
from probelake.queries import sql_parts as sql
from probelake.sources.tables import read_measurements


def outcome_subtotals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the outcome report as a cube over country, platform and success."""
    return runs.outcome_subtotals(read_measurements(spark, sf_dir))


OUTCOME_SUBTOTALS_SQL = f"""
SELECT grouping(country) = 1 AS all_countries, grouping(platform) = 1 AS all_platforms,
    grouping(success) = 1 AS all_outcomes, country, platform, success, {sql.OUTCOME_AGGREGATES}
FROM {sql.DIRECT_RUNS} GROUP BY CUBE (country, platform, success) HAVING count(*) > 0"""


def runtime_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact runtime percentiles and timeout counts per country, platform and outcome."""
    return runs.runtime_percentiles(read_measurements(spark, sf_dir))


RUNTIME_PERCENTILES_SQL = f"""
SELECT country, platform, success, count(*) AS runtime_count,
    quantile_cont(test_runtime, 0.5) AS p50, quantile_cont(test_runtime, 0.9) AS p90,
    quantile_cont(test_runtime, 0.99) AS p99, count(*) FILTER (test_runtime >= timeout) AS timed_out
FROM {sql.DIRECT_RUNS} WHERE isfinite(test_runtime) GROUP BY ALL"""


def top_errors_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three most common errors in each country."""
    return runs.top_errors_by_country(read_measurements(spark, sf_dir))


TOP_ERRORS_BY_COUNTRY_SQL = f"""
SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, error NULLS FIRST)::INT
        AS error_rank,
    error, count(*) AS failures, count(*) / sum(count(*)) OVER (PARTITION BY country) failure_share
FROM {sql.DIRECT_RUNS} WHERE NOT success GROUP BY country, error QUALIFY error_rank <= 3"""


def bootstrap_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the runs that reach and stop at each bootstrap stage, per country."""
    return runs.bootstrap_funnel(read_measurements(spark, sf_dir))


BOOTSTRAP_FUNNEL_SQL = f"""
WITH summaries AS (
    SELECT country, tor_progress, tor_progress_summary AS summary, count(*) AS runs
    FROM {sql.DIRECT_RUNS} WHERE tor_progress IS NOT NULL GROUP BY ALL),
stages AS (
    SELECT country, tor_progress,
        first(summary ORDER BY runs DESC, summary) FILTER (summary IS NOT NULL) AS stage_summary,
        sum(runs)::BIGINT AS stopped
    FROM summaries GROUP BY ALL)
SELECT *, sum(stopped) OVER (PARTITION BY country ORDER BY tor_progress DESC)::BIGINT AS reached,
    reached / sum(stopped) OVER (PARTITION BY country) AS reached_share
FROM stages"""


def bootstrap_stage_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the average and maximum duration of each bootstrap stage, per platform."""
    return runs.bootstrap_stage_times(read_measurements(spark, sf_dir))


BOOTSTRAP_STAGE_TIMES_SQL = rf"""
WITH logs AS (
    SELECT row_number() OVER () AS log_no, platform, string_split(tor_log, chr(10)) AS lines
    FROM {sql.DIRECT_RUNS}),
marks AS (
    SELECT log_no, platform, generate_subscripts(lines, 1) AS line_no, regexp_extract(
        unnest(lines),
        '^(\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d) \[notice\] progress (\d{{1,3}})% \(([a-z_]+)\)$',
        ['time', 'progress', 'tag']) AS mark
    FROM logs),
steps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY log_no ORDER BY line_no) AS duration
    FROM (SELECT *, epoch(try_strptime(mark.time, '%Y-%m-%d %H:%M:%S')) AS moment FROM marks)
    WHERE moment IS NOT NULL)
SELECT platform, mark.progress::INT AS progress, mark.tag, count(*) AS step_count,
    avg(duration) AS avg_seconds, max(duration)::BIGINT AS max_seconds
FROM steps WHERE duration IS NOT NULL GROUP BY ALL"""
