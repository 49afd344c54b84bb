"""Parse raw lines `(object_key, line_text)` into typed records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from probelake.functions.json_lines import (
    parse_line_records_exact,
    is_blank,
    parse_line_records,
    may_contain_tests,
    extract_record_texts,
)
from probelake.functions.times import strict_date, strict_timestamp
from probelake.schemas import BASE_RECORD_SCHEMA, conform_to_schema

# Spark's JSON reader parses malformed dates leniently and interprets numbers as timestamps, so
# top-level fields of these types are read as strings and converted strictly.
_STRICT_CONVERSIONS = {DateType: strict_date, TimestampType: strict_timestamp}


def parse_records(
    lines: DataFrame, schema: StructType, keep_broken: bool = False
) -> DataFrame:
    """Parse `lines` into one row per record, with its `object_key` and the fields of `schema`.

    Blank lines are skipped. A malformed line yields one all-null record if `keep_broken` is set,
    and is dropped otherwise.
    """
    if keep_broken:
        return parse_with_broken_lines(lines, schema).drop("broken_line")
    records = F.explode(
        parse_line_records_exact(F.col("line_text"), _raw_schema(schema))
    ).alias("record")
    return lines.select("object_key", records).select(
        "object_key", *_typed_fields(schema)
    )


def parse_with_broken_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse like `parse_records`, but keep malformed lines.

    Each malformed line yields an all-null record with the raw text in `broken_line`.
    """
    records = F.coalesce(
        parse_line_records_exact(F.col("line_text"), _raw_schema(schema)),
        F.array(F.lit(None)),
    )
    return lines.select(
        "object_key", "line_text", F.explode(records).alias("record")
    ).select(
        "object_key",
        *_typed_fields(schema),
        F.when(F.col("record").isNull(), F.col("line_text")).alias("broken_line"),
    )


def record_count(line: Column) -> Column:
    """Return the number of rows that `parse_with_broken_lines` produces for a line."""
    return F.coalesce(F.array_size(parse_line_records(line, StructType())), F.lit(1))


def filter_tests(records: DataFrame, test_names: Sequence[str] | None) -> DataFrame:
    """Keep the records whose `test_name` exactly matches one of `test_names`; `None` keeps all."""
    return (
        records
        if test_names is None
        else records.filter(F.col("test_name").isin(*test_names))
    )


def target_records(lines: DataFrame, test_names: Sequence[str] | None) -> DataFrame:
    """Return the base records of the given tests, each with its `object_key`."""
    records = conform_to_schema(
        parse_records(lines, BASE_RECORD_SCHEMA),
        BASE_RECORD_SCHEMA,
        carry=["object_key"],
    )
    return filter_tests(records, test_names)


def records_of_test(lines: DataFrame, test_name: str, schema: StructType) -> DataFrame:
    """Return one test's records from mixed lines, parsing only the lines that may contain one."""
    candidates = lines.filter(may_contain_tests(F.col("line_text"), [test_name]))
    return filter_tests(parse_records(candidates, schema), [test_name])


def explode_record_texts(lines: DataFrame) -> DataFrame:
    """Explode `line_text` into a one-based `record_no` and `record_text`, keeping other columns."""
    line = F.col("line_text")
    texts = F.when(
        F.array_size(parse_line_records(line, StructType())) > 0,
        extract_record_texts(line),
    )
    records = lines.select("*", F.posexplode(texts).alias("record_no", "record_text"))
    return records.withColumn("record_no", F.col("record_no") + 1).drop("line_text")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's base `records` and its `line_class`: blank, broken, bad_date or good."""
    line = F.col("line_text")
    records = F.col("records")

    def has_bad_date(record: Column) -> Column:
        return (
            record["bucket_date"].isNotNull()
            & strict_date(record["bucket_date"]).isNull()
        )

    return lines.withColumn(
        "records", parse_line_records_exact(line, _raw_schema(BASE_RECORD_SCHEMA))
    ).withColumn(
        "line_class",
        F.when(is_blank(line), "blank")
        .when(records.isNull(), "broken")
        .when(F.exists(records, has_bad_date), "bad_date")
        .otherwise("good"),
    )


def extract_valid_records(classified_lines: DataFrame) -> DataFrame:
    """Return the base records of the lines that `classify_lines` labeled good."""
    return (
        classified_lines.filter(F.col("line_class") == "good")
        .select("object_key", F.explode("records").alias("record"))
        .select("object_key", *_typed_fields(BASE_RECORD_SCHEMA))
    )


def _raw_schema(schema: StructType) -> StructType:
    return StructType(
        [
            (
                StructField(f.name, StringType())
                if type(f.dataType) in _STRICT_CONVERSIONS
                else f
            )
            for f in schema
        ]
    )


def _typed_fields(schema: StructType) -> list[Column]:
    columns = []
    for field in schema:
        value = F.col("record")[field.name]
        convert = _STRICT_CONVERSIONS.get(type(field.dataType))
        columns.append((convert(value) if convert else value).alias(field.name))
    return columns
