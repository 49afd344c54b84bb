"""Queries that list and catalog archive objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.analytics import listing
from probelake.defaults import (
    COUNTRIES,
    POSTFIXES,
    PREFIX_ROOT,
    TARGET_TESTS,
    YEAR_PREFIX,
)
from probelake.functions.keys import country_filter, naming, select_by_prefixes
from probelake.plans.catalog import ObjectCatalog, write_key_catalog
from probelake.plans.manifests import list_by_postfix
from probelake.queries import sql_parts as sql
from probelake.sources.archive import TableArchive
from probelake.sources.tables import read_table
from probelake.workspace import new_folder


def list_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List object keys and sizes for the last two days of May."""
    objects = TableArchive(spark, sf_dir).list(select_by_prefixes(YEAR_PREFIX + "05-3"))
    return objects.select("object_key", "size_bytes")


LIST_OBJECTS_SQL = """
SELECT object_key, size_bytes FROM archive_objects
WHERE starts_with(object_key, 'autoclaved/jsonl/2020-05-3')"""


def list_objects_by_postfix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List object keys and sizes for each May date postfix."""
    return list_by_postfix(TableArchive(spark, sf_dir), PREFIX_ROOT, POSTFIXES)


LIST_OBJECTS_BY_POSTFIX_SQL = """
SELECT object_key[18:26] AS postfix, object_key, size_bytes FROM archive_objects
WHERE regexp_matches(object_key, '^autoclaved/jsonl/2020-05-[0-3]')"""


def list_objects_by_predicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the year's object keys with and without the country filter, labeled by filter name."""
    archive = TableArchive(spark, sf_dir)
    all_keys, filtered_keys = (
        archive.list(select_by_prefixes(YEAR_PREFIX, keep=predicate)).select(
            F.lit(name).alias("filter_name"), "object_key"
        )
        for name, predicate in [
            ("default", None),
            ("countries", country_filter(COUNTRIES)),
        ]
    )
    return all_keys.union(filtered_keys)


LIST_OBJECTS_BY_PREDICATE_SQL = """
WITH keys AS (FROM archive_objects WHERE starts_with(object_key, 'autoclaved/jsonl/2020-'))
SELECT 'default' AS filter_name, object_key FROM keys
UNION ALL
SELECT 'countries', object_key FROM keys
WHERE split_part(split_part(object_key, '/', -1), '-', 2) IN ('DE', 'RU', 'US')"""


def target_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List object keys under any root that contain a target test name."""
    objects = TableArchive(spark, sf_dir).list(
        select_by_prefixes("", keep=naming(TARGET_TESTS))
    )
    return objects.select("object_key")


TARGET_KEYS_SQL = (
    f"SELECT object_key FROM archive_objects WHERE {sql.TARGET_KEY_PREDICATE}"
)


def catalog_object_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the object listing to a catalog table, parsing each key into its components."""
    return write_key_catalog(
        TableArchive(spark, sf_dir).list(), new_folder(spark, "key-catalog")
    )


CATALOG_OBJECT_KEYS_SQL = f"""
SELECT object_key, size_bytes, part IS NOT NULL AS is_regular, part.folder_date, part.stamp_time,
    part.cc AS probe_cc, part.asn AS probe_asn, part.test AS test_name, part.report AS report_id,
    part.version AS format_version
FROM {sql.with_key_parts("archive_objects")}"""


def archive_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate object counts and sizes by upload date and test."""
    return listing.archive_volume(TableArchive(spark, sf_dir).list())


ARCHIVE_VOLUME_SQL = f"""
SELECT part.folder_date, part.test AS test_name, count(*) AS object_count,
    count(*) FILTER (size_bytes = 0) AS empty_objects,
    sum(size_bytes)::BIGINT AS total_bytes, max(size_bytes) AS max_bytes
FROM {sql.with_key_parts("archive_objects")} GROUP BY ALL"""


def late_upload_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distribution of days between report start and upload for each test."""
    return listing.upload_lag_distribution(TableArchive(spark, sf_dir).list())


LATE_UPLOAD_LAG_SQL = f"""
SELECT *, sum(object_count) OVER (PARTITION BY test_name ORDER BY lag_days)
    / sum(object_count) OVER (PARTITION BY test_name) AS cumulative_share
FROM (
    SELECT part.test AS test_name, (part.folder_date - part.stamp_time::DATE)::INT AS lag_days,
        count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes
    FROM {sql.with_key_parts("archive_objects")} WHERE part IS NOT NULL GROUP BY ALL)"""


def duplicate_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find non-empty objects with the same ETag and size as an earlier object."""
    return listing.find_duplicate_objects(TableArchive(spark, sf_dir).list())


DUPLICATE_OBJECTS_SQL = """
SELECT object_key,
    first_value(object_key) OVER (same ORDER BY last_modified, object_key) AS original_key,
    size_bytes, count(*) OVER same AS copies
FROM archive_objects WHERE size_bytes > 0
WINDOW same AS (PARTITION BY etag, size_bytes)
QUALIFY object_key <> original_key"""


def merge_object_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all put and delete events into the object catalog and return the result."""
    catalog = ObjectCatalog(spark, new_folder(spark, "object-catalog"))
    catalog.reset(TableArchive(spark, sf_dir).list())
    catalog.apply(read_table(spark, sf_dir, "object_events"))
    return catalog.read()


MERGE_OBJECT_EVENTS_SQL = """
WITH latest AS (
    FROM object_events WHERE event_type IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY event_id DESC) = 1)
SELECT object_key, size_bytes, last_modified AT TIME ZONE 'UTC' AS last_modified, etag,
    'kept' AS origin
FROM archive_objects ANTI JOIN latest USING (object_key)
UNION ALL
SELECT object_key, size_bytes, event_time AT TIME ZONE 'UTC', etag,
    if(object_key IN (SELECT object_key FROM archive_objects), 'updated', 'inserted')
FROM latest WHERE event_type = 'put'"""


def list_all_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List object keys and sizes under all roots without reading object contents."""
    return TableArchive(spark, sf_dir).list().select("object_key", "size_bytes")


LIST_ALL_OBJECTS_SQL = "SELECT object_key, size_bytes FROM archive_objects"
