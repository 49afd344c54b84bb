"""Tests for schema inference and reading records without a declared schema. All data is synthetic."""

import json

from pyspark.sql import functions as F

from probelake.operators.field_types import record_shapes
from probelake.plans.inferred import infer_test_schemas, read_inferred
from probelake.queries import scans
from probelake.queries import sql_parts as sql
from probelake.schemas import quoted
from tests.building import make_dataframe, key, make_json_line, make_table_archive
from tests.comparing import rows_of, run_sql


def make_tor_lines_df(spark, *records):
    lines = (
        record if isinstance(record, str) else make_json_line("tor", **record)
        for record in records
    )
    return make_dataframe(
        spark, "archive_lines", [("k", n, text) for n, text in enumerate(lines)]
    )


def as_json(df, column_name: str) -> list[str]:
    json_rows = rows_of(
        df.select(F.to_json(F.col(quoted(column_name)).cast("variant")))
    )
    return [text for (text,) in json_rows if text is not None]


def test_schema_report_lists_types_samples_and_counts(spark, tmp_path):
    records = [
        {
            "n": 1,
            "x": 1,
            "mixed": {"a": 1},
            "text": "",
            "none": None,
            "hollow": {},
            "list": [],
        },
        {"n": 10**30, "x": 1.0, "mixed": [1], "text": 5, "rows": [{"on": True}, None]},
        {"empties": [{}]},
    ]
    archive = make_table_archive(
        spark, tmp_path, {key("tor"): [json.dumps(records), "{", ""]}
    )
    report = infer_test_schemas(archive)
    assert dict(rows_of(report.fields["field_path", "data_type"])) == {
        "n": "bigint",
        "x": "double",
        "mixed": "string",
        "text": "string",
        "none": "string",
        "list": "array",
        "list[]": "string",
        "rows": "array",
        "rows[]": "struct",
        "rows[].on": "boolean",
    }
    ((keyword, row_count, *examples),) = rows_of(report.samples)
    assert (keyword, row_count, len(set(examples))) == ("tor", 3, 2)


def test_record_shapes_ignore_values_and_field_order(spark):
    json_lines = [
        '{"a": 1.5, "b": ["x"]}',
        '{"b": ["y", "z"], "a": 20.25}',
        '{"a": 1, "b": ["x"]}',
    ]
    records_df = spark.createDataFrame(
        [("g", text) for text in json_lines], ["source", "record_text"]
    )
    assert rows_of(record_shapes(records_df, "source").select("row_count")) == [
        (1,),
        (2,),
    ]


def test_read_inferred_preserves_field_names_and_values(spark):
    first_record = {
        "n": 1,
        "big": 2**60 + 1,
        "huge": 10**30,
        "odd": "",
        "a.b`c": {"": 1},
        "N": True,
    }
    second_record = {"n": 2, "odd": 5, "hollow": {}, "list": [None, {"x": 1}]}
    result_df = read_inferred(
        make_tor_lines_df(spark, first_record, second_record)
    ).orderBy("line_no")
    assert [
        json.loads(text) for (text,) in result_df.select(F.to_json("record")).collect()
    ] == [
        {"test_name": "tor", **first_record},
        {"test_name": "tor", "n": 2, "odd": "5", "list": [None, {"x": 1}]},
    ]


def test_records_are_cast_to_inferred_schema_per_keyword(spark, tables):
    field_types = {
        row[:2]: row[2]
        for row in rows_of(run_sql(scans.INFER_TEST_SCHEMAS_SQL, tables))
    }

    def cast_to_schema(keyword: str, path: str, value):
        data_type = field_types.get((keyword, path[1:]), None if path else "struct")
        if data_type is None or value is None:
            return None
        if data_type == "struct":
            fields = {
                name: cast_to_schema(keyword, f"{path}.{name}", value[name])
                for name in value
            }
            return {
                name: field_value
                for name, field_value in fields.items()
                if field_value is not None
            }
        if data_type == "array":
            return [cast_to_schema(keyword, path + "[]", element) for element in value]
        if data_type == "string" and not isinstance(value, str):
            return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return value

    query = f"""
    SELECT keyword, object_key, line_no, items::VARCHAR[] FROM {sql.LINES}
    JOIN unnest(['meek_fronted_requests', 'tor', 'bridge_reachability']) t(keyword)
        ON {sql.glob("keyword")}"""
    expected = {
        (*line_key, record_no): cast_to_schema(line_key[0], "", json.loads(text))
        for *line_key, json_records in rows_of(run_sql(query, tables))
        for record_no, text in enumerate(json_records or [], 1)
    }
    actual = rows_of(scans.read_inferred_records(spark, tables))
    assert len(actual) == len(expected) > 0
    assert {row[:-1]: json.loads(row[-1]) for row in actual} == expected
