"""Queries for reachability over time, by network and by circumvention tool."""

from pyspark.sql import DataFrame, SparkSession

from probelake.analytics import circumvention, reachability
from probelake.queries import sql_parts as sql
from probelake.sources.tables import read_measurements

_TALLY = "count(*) AS attempts, count(*) FILTER (success) AS successes"


def rolling_success_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day success rates per country and platform."""
    return reachability.rolling_success_rates(read_measurements(spark, sf_dir))


ROLLING_SUCCESS_RATES_SQL = f"""
SELECT *, successes / attempts AS success_rate,
    sum(successes) OVER week / sum(attempts) OVER week AS success_rate_7d
FROM (
    SELECT country, platform, bucket_date, {_TALLY} FROM {sql.ATTEMPTS}
    WHERE bucket_date IS NOT NULL GROUP BY ALL)
WINDOW week AS (
    PARTITION BY country, platform ORDER BY bucket_date RANGE INTERVAL 6 DAYS PRECEDING)"""


def blocking_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each country's daily success rate with the prior 14 days and flag sharp drops."""
    return reachability.blocking_alerts(read_measurements(spark, sf_dir))


BLOCKING_ALERTS_SQL = f"""
WITH days AS (SELECT country, measured_on, {_TALLY} FROM {sql.ATTEMPTS} GROUP BY ALL)
SELECT d.country, d.measured_on, d.attempts, d.successes / d.attempts AS success_rate,
    sum(b.attempts)::BIGINT AS baseline_attempts,
    sum(b.successes) / sum(b.attempts) AS baseline_rate,
    d.attempts >= 5 AND sum(b.attempts) >= 5
        AND 2 * d.successes * sum(b.attempts) < sum(b.successes) * d.attempts AS alert
FROM days d JOIN days b ON b.country = d.country AND d.measured_on - b.measured_on BETWEEN 1 AND 14
GROUP BY d.country, d.measured_on, d.attempts, d.successes"""


def network_failure_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find streaks of days on which every attempt from a network failed."""
    return reachability.network_failure_streaks(read_measurements(spark, sf_dir))


NETWORK_FAILURE_SPELLS_SQL = f"""
WITH days AS (
    SELECT country, probe_asn, measured_on, {_TALLY} FROM {sql.ATTEMPTS}
    WHERE country IS NOT NULL AND probe_asn IS NOT NULL AND measured_on IS NOT NULL GROUP BY ALL)
SELECT country, probe_asn, min(measured_on) AS first_day, max(measured_on) AS last_day,
    count(*) AS down_days, sum(attempts)::BIGINT AS failures, recovered_on
FROM (
    SELECT *, (
        SELECT min(up.measured_on) FROM days up
        WHERE up.country = d.country AND up.probe_asn = d.probe_asn
            AND up.successes > 0 AND up.measured_on > d.measured_on) AS recovered_on
    FROM days d WHERE successes = 0)
GROUP BY ALL HAVING down_days >= 2"""


def network_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each network's success rate with the rest of its country using a z-score."""
    return reachability.network_outliers(read_measurements(spark, sf_dir))


NETWORK_OUTLIERS_SQL = f"""
SELECT country, probe_asn, attempts, successes / attempts AS success_rate,
    (all_attempts - attempts)::BIGINT AS rest_attempts,
    (all_successes - successes) / nullif(rest_attempts, 0) AS rest_rate,
    (success_rate - rest_rate) / nullif(sqrt(
        all_successes / all_attempts * (1 - all_successes / all_attempts)
        * (1 / attempts + 1 / nullif(rest_attempts, 0))), 0) AS z_score
FROM (
    SELECT country, probe_asn, {_TALLY}, sum(attempts) OVER (PARTITION BY country) all_attempts,
        sum(successes) OVER (PARTITION BY country) AS all_successes
    FROM {sql.ATTEMPTS} WHERE country IS NOT NULL AND probe_asn IS NOT NULL
    GROUP BY country, probe_asn)"""


def version_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly adoption and success rates per client version."""
    return reachability.version_outcomes(read_measurements(spark, sf_dir))


VERSION_OUTCOMES_SQL = f"""
WITH weeks AS (
    SELECT date_trunc('week', bucket_date)::DATE AS week_start, tor_version, {_TALLY}
    FROM {sql.ATTEMPTS} WHERE bucket_date IS NOT NULL GROUP BY ALL)
SELECT w.week_start, w.tor_version, w.attempts, w.successes / w.attempts AS success_rate,
    w.attempts / sum(w.attempts) OVER (PARTITION BY w.week_start) AS week_share,
    p.successes / p.attempts AS previous_rate
FROM weeks w LEFT JOIN weeks p
    ON p.week_start = w.week_start - 7 AND p.tor_version IS NOT DISTINCT FROM w.tor_version"""


def tool_success_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-country success rates for four circumvention tests and identify the best test."""
    return circumvention.tool_success_by_country(read_measurements(spark, sf_dir))


TOOL_SUCCESS_BY_COUNTRY_SQL = f"""
SELECT country, sum(attempts)::BIGINT AS attempts,
    max(rate) FILTER (test_name = 'vanilla_tor') AS vanilla_rate,
    max(rate) FILTER (test_name = 'bridge_reachability') AS bridge_rate,
    max(rate) FILTER (test_name = 'meek_fronted_requests_test') AS meek_rate,
    max(rate) FILTER (test_name = 'psiphon') AS psiphon_rate,
    first(test_name ORDER BY rate DESC, test_name) AS best_test
FROM (
    SELECT country, test_name, {_TALLY}, successes / attempts AS rate FROM {sql.RUNS}
    WHERE success IS NOT NULL AND test_name IN
        ('vanilla_tor', 'bridge_reachability', 'meek_fronted_requests_test', 'psiphon')
    GROUP BY country, test_name)
GROUP BY country"""


def bridge_transport_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the success rate and unreachable bridge count per country and transport."""
    return circumvention.bridge_outcomes_by_transport(read_measurements(spark, sf_dir))


BRIDGE_TRANSPORT_OUTCOMES_SQL = f"""
SELECT country, transport_name, count(*) AS attempts, avg(success::INT) AS success_rate,
    count(DISTINCT input) AS bridges,
    bridges - count(DISTINCT input) FILTER (success) AS dead_bridges
FROM {sql.RUNS} WHERE test_name = 'bridge_reachability' AND success IS NOT NULL
GROUP BY country, transport_name"""


def locally_blocked_bridges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find bridges that consistently fail from one country but are reachable from others."""
    return circumvention.find_locally_blocked_bridges(read_measurements(spark, sf_dir))


LOCALLY_BLOCKED_BRIDGES_SQL = f"""
WITH tries AS (
    SELECT country, input AS bridge, bucket_date, success FROM {sql.RUNS}
    WHERE test_name = 'bridge_reachability'
        AND country IS NOT NULL AND bucket_date IS NOT NULL AND success IS NOT NULL),
failing AS (
    SELECT country, bridge, count(*) AS failures, min(bucket_date) AS first_failure
    FROM tries GROUP BY ALL HAVING NOT bool_or(success) AND failures >= 3),
working AS (
    SELECT bridge, count(DISTINCT country) AS working_countries,
        max(bucket_date) AS last_success_elsewhere
    FROM tries WHERE success GROUP BY ALL)
FROM failing JOIN working USING (bridge) WHERE last_success_elsewhere >= first_failure"""


def bridge_fallback_after_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per network, direct failures whose next bridge attempt succeeded within 24 hours."""
    return circumvention.bridge_fallback_after_failure(read_measurements(spark, sf_dir))


BRIDGE_FALLBACK_AFTER_FAILURE_SQL = f"""
WITH timed AS (
    SELECT country, probe_asn, test_name, success, epoch_us(measurement_start_time) AS micros
    FROM {sql.RUNS} WHERE country IS NOT NULL AND probe_asn IS NOT NULL
        AND measurement_start_time IS NOT NULL AND success IS NOT NULL),
bridges AS (
    SELECT country, probe_asn, micros, bool_or(success) AS worked FROM timed
    WHERE test_name = 'bridge_reachability' GROUP BY ALL),
pairs AS (
    SELECT f.country, f.probe_asn, worked, (b.micros - f.micros) / 1e6 AS wait
    FROM (FROM timed WHERE test_name = 'vanilla_tor' AND NOT success) f ASOF LEFT JOIN bridges b
        ON b.country = f.country AND b.probe_asn = f.probe_asn AND f.micros <= b.micros)
SELECT country, probe_asn, count(*) AS failures, count(*) FILTER (wait <= 86400) AS followed,
    count(*) FILTER (wait <= 86400 AND worked) AS rescued,
    avg(wait) FILTER (wait <= 86400) AS avg_wait_seconds
FROM pairs GROUP BY ALL"""
