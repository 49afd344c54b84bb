"""Infer schemas for tests that have no declared schema, and use them to read the records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from probelake.defaults import REPORT_DAY, REPORT_STAMP
from probelake.functions.json_lines import parse_json
from probelake.functions.keys import day_glob, select_by_globs, matching_keywords
from probelake.operators.field_types import (
    describe_fields,
    field_kinds,
    record_schema,
    record_shapes,
)
from probelake.operators.records import explode_record_texts
from probelake.sources.archive import Archive
from probelake.workspace import checkpoint

# Keywords that select the objects of tests without a declared schema.
UNDECLARED_KEYWORDS = ("meek_fronted_requests", "tor", "bridge_reachability")


@dataclass(frozen=True)
class SchemaReport:
    """Inferred schemas per keyword: types in `fields`, row count and two records in `samples`."""

    keywords: Sequence[str]
    fields: DataFrame
    samples: DataFrame

    def show(self, max_fields: int = 1000) -> None:
        """Print the schemas, then each keyword's row count and sample records."""
        self.fields.orderBy("keyword", "field_path").show(max_fields, truncate=False)
        samples = {keyword: rest for keyword, *rest in self.samples.collect()}
        for keyword in self.keywords:
            row_count, *records = samples.get(keyword, [0])
            print(f"{keyword}: {row_count} records", *records[:row_count], sep="\n  ")


def infer_test_schemas(
    archive: Archive,
    day: str = REPORT_DAY,
    stamp: str | None = REPORT_STAMP,
    keywords: Sequence[str] = UNDECLARED_KEYWORDS,
) -> SchemaReport:
    """Infer the nested schema of each keyword's objects for one day, in a single scan."""
    patterns = {keyword: day_glob(day, keyword, stamp) for keyword in keywords}
    records = explode_record_texts(
        archive.scan_text(select_by_globs(*patterns.values()))
    )
    records = records.withColumn("keyword", F.explode(matching_keywords(patterns)))
    shapes = checkpoint(record_shapes(records, "keyword"))
    return SchemaReport(
        keywords=list(patterns),
        fields=checkpoint(
            describe_fields(checkpoint(field_kinds(shapes, "keyword")), "keyword")
        ),
        samples=shapes.groupBy("keyword").agg(
            F.sum("row_count").alias("row_count"),
            F.min("example").alias("example"),
            F.max("other_example").alias("other_example"),
        ),
    )


def read_inferred_records(
    archive: Archive,
    keyword: str,
    day: str = REPORT_DAY,
    stamp: str | None = REPORT_STAMP,
) -> DataFrame:
    """Read a test's records for one day, using a schema inferred from all of them."""
    return read_inferred(archive.scan(select_by_globs(day_glob(day, keyword, stamp))))


def read_inferred(lines: DataFrame) -> DataFrame:
    """Parse `lines` with an inferred schema.

    Returns `(object_key, line_no, record_no, record)`; `record.*` are the typed, nested columns.
    """
    records = explode_record_texts(lines)
    shapes = record_shapes(records.withColumn("source", F.lit("")), "source")
    schema = ArrayType(record_schema(field_kinds(shapes, "source")))
    parsed_record = parse_json(F.concat(F.lit("["), "record_text", F.lit("]")), schema)[
        0
    ]
    return records.withColumn("record", parsed_record).drop("record_text")
