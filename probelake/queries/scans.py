"""Queries that parse raw archive objects into typed records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.defaults import KEYWORDS
from probelake.functions.keys import day_glob, select_by_globs
from probelake.operators.flat import leaf_columns
from probelake.operators.records import parse_records
from probelake.plans import inferred, loads
from probelake.queries import sql_parts as sql
from probelake.schemas import BASE_RECORD_SCHEMA
from probelake.sources.archive import TableArchive


def parse_base_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the base fields of every archived record. Malformed lines yield all-null records."""
    return parse_records(
        TableArchive(spark, sf_dir).scan(), BASE_RECORD_SCHEMA, keep_broken=True
    )


PARSE_BASE_RECORDS_SQL = (
    f"SELECT object_key, {sql.BASE_FIELDS} FROM {sql.RECORDS_AND_BROKEN}"
)


def globbed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse base records from objects matching the keyword globs, across all upload dates."""
    selection = select_by_globs(*(day_glob("*", keyword) for keyword in KEYWORDS))
    return parse_records(
        TableArchive(spark, sf_dir).scan(selection),
        BASE_RECORD_SCHEMA,
        keep_broken=True,
    )


GLOBBED_RECORDS_SQL = f"""
{PARSE_BASE_RECORDS_SQL}
WHERE {sql.glob("'(meek_fronted_requests|tor|bridge_reachability|vanilla_tor)'", "''", "[^/]*")}"""


def nested_tor_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all direct runs with the nested schema and flatten them to one column per leaf field."""
    return leaf_columns(loads.scan_nested_records(TableArchive(spark, sf_dir)))


def _text_fields_sql(*paths: str) -> str:
    return ", ".join(f"{sql.text(path)} AS {path.rpartition('.')[2]}" for path in paths)


def _joined_array_sql(path: str) -> str:
    return (
        f"CASE WHEN json_type(record, '$.{path}') = 'ARRAY' THEN coalesce(array_to_string("
        f"[coalesce(item, 'null') FOR item IN {sql.text(path + '[*]')}], ','), '') END AS {path}"
    )


def _timestamp_field_sql(path: str) -> str:
    return f"try_strptime({sql.text(path)}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%SZ']) AS {path}"


NESTED_TOR_RECORDS_SQL = f"""
SELECT {_text_fields_sql("id", "annotations.platform", "backend_version")},
    {sql.day(sql.text("bucket_date"))} AS bucket_date, {_text_fields_sql("data_format_version", "input")},
    {_joined_array_sql("input_hashes")}, {_timestamp_field_sql("measurement_start_time")}, {_joined_array_sql("options")},
    {_text_fields_sql("probe_asn", "probe_cc", "probe_city", "probe_ip", "report_filename", "report_id")},
    {_text_fields_sql("software_name", "software_version", "test_keys.error")},
    {sql.typed_field("test_keys.success", "BOOLEAN")} AS success,
    {sql.typed_field("test_keys.timeout", "BIGINT")} AS timeout, {_text_fields_sql("test_keys.tor_log")},
    {sql.typed_field("test_keys.tor_progress", "BIGINT")} AS tor_progress,
    {_text_fields_sql("test_keys.tor_progress_summary", "test_keys.tor_progress_tag")},
    {_text_fields_sql("test_keys.tor_version", "test_keys.transport_name", "test_name")},
    {sql.typed_field("test_runtime", "DOUBLE")} AS test_runtime, {_timestamp_field_sql("test_start_time")},
    {_text_fields_sql("test_version")}
FROM {sql.RECORDS_AND_BROKEN} WHERE {sql.glob("'vanilla_tor'", "''", "[^/]*")}"""


def infer_test_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the fields of tests with no declared schema, and print samples and row counts."""
    report = inferred.infer_test_schemas(TableArchive(spark, sf_dir))
    report.show()
    return report.fields


INFER_TEST_SCHEMAS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT keyword, []::VARCHAR[] AS path, record AS node
    FROM unnest(['meek_fronted_requests', 'tor', 'bridge_reachability']) t(keyword)
    JOIN (FROM {sql.RECORDS} WHERE contains(object_key, '/2020-05-28/')) ON {sql.glob("keyword")}
    UNION ALL
    SELECT keyword,
        list_append(nodes.path, if(json_type(node) = 'ARRAY', '[]', '.' || child.key)),
        child.value
    FROM nodes, json_each(if(node::VARCHAR = '[]', '[null]'::JSON, node)) child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')),
fields AS (
    SELECT keyword, path,
        list(DISTINCT json_type(node)) FILTER (json_type(node) <> 'NULL') AS kinds, CASE
        WHEN kinds = ['OBJECT'] THEN 'struct'
        WHEN kinds = ['ARRAY'] THEN 'array'
        WHEN kinds = ['BOOLEAN'] THEN 'boolean'
        WHEN list_has_all(['BIGINT', 'UBIGINT'], kinds) THEN 'bigint'
        WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], kinds) THEN 'double'
        ELSE 'string' END AS data_type
    FROM nodes WHERE len(path) > 0 GROUP BY keyword, path),
visible AS (
    FROM fields f WHERE NOT EXISTS (
        FROM fields above WHERE above.keyword = f.keyword AND above.data_type = 'string'
            AND len(above.path) < len(f.path) AND f.path[:len(above.path)] = above.path))
SELECT keyword, array_to_string(path, '')[2:] AS field_path, data_type FROM visible f
WHERE EXISTS (
    FROM visible below WHERE below.keyword = f.keyword
        AND below.data_type NOT IN ('struct', 'array') AND below.path[:len(f.path)] = f.path)"""


def read_inferred_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse one day's records for tests with no declared schema and serialize them to JSON."""
    archive = TableArchive(spark, sf_dir)
    record_json = F.to_json("record").alias("record_json")
    test_dfs = (
        inferred.read_inferred_records(archive, keyword).select(
            F.lit(keyword).alias("keyword"),
            "object_key",
            "line_no",
            "record_no",
            record_json,
        )
        for keyword in inferred.UNDECLARED_KEYWORDS
    )
    return reduce(DataFrame.union, test_dfs)
