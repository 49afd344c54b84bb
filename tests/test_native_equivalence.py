"""Verify that parsing and schema inference match Spark's native JSON reader on typical data.

The two intentionally differ on some malformed input. For example, the native reader returns a
partial record for a line truncated inside a nested object, while this library treats it as malformed.
"""

import pytest

from probelake.functions.keys import day_glob, select_by_globs
from probelake.operators.records import parse_records
from probelake.plans.inferred import UNDECLARED_KEYWORDS, read_inferred
from probelake.schemas import BASE_RECORD_SCHEMA, NESTED_RECORD_SCHEMA
from probelake.sources.archive import TableArchive
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "schema", [BASE_RECORD_SCHEMA, NESTED_RECORD_SCHEMA], ids=["base", "nested"]
)
def test_parsing_with_explicit_schema_matches_native_reader(
    spark, sample_tables, output, schema
):
    lines_df = TableArchive(spark, sample_tables).scan()
    lines_df.select("line_text").write.text(str(output))
    native_df = spark.read.schema(schema).option("timeZone", "UTC").json(str(output))
    assert_same_rows(
        parse_records(lines_df, schema, keep_broken=True).drop("object_key"), native_df
    )


@pytest.mark.parametrize("keyword", UNDECLARED_KEYWORDS)
def test_inferred_schema_matches_native_reader(spark, sample_tables, output, keyword):
    lines_df = TableArchive(spark, sample_tables).scan(
        select_by_globs(day_glob("*", keyword))
    )
    lines_df.select("line_text").write.text(str(output))
    native_df = spark.read.json(str(output), mode="DROPMALFORMED")
    inferred_df = read_inferred(lines_df).select("record.*")
    assert inferred_df.schema == native_df.select(*inferred_df.columns).schema
    omitted_columns_df = native_df.drop(*inferred_df.columns)
    assert not any(
        value is not None for row in omitted_columns_df.collect() for value in row
    )
