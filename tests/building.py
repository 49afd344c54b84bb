"""Helpers for building small test tables. All generated data is synthetic."""

import json
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from probelake.schemas import NESTED_RECORD_SCHEMA
from probelake.sources.archive import TableArchive

_TEXT = pa.string()
_WHOLE = pa.int64()
_TIME = pa.timestamp("us", "UTC")

SCHEMAS = {
    "archive_objects": pa.schema(
        {
            "object_key": _TEXT,
            "size_bytes": _WHOLE,
            "last_modified": _TIME,
            "etag": _TEXT,
        }
    ),
    "archive_lines": pa.schema(
        {"object_key": _TEXT, "line_no": _WHOLE, "line_text": _TEXT}
    ),
    "measurements": to_arrow_schema(NESTED_RECORD_SCHEMA),
    "manifest_lines": pa.schema({"object_key": _TEXT, "postfix": _TEXT}),
    "object_events": pa.schema(
        {
            "event_id": _WHOLE,
            "object_key": _TEXT,
            "event_type": _TEXT,
            "event_time": _TIME,
            "size_bytes": _WHOLE,
            "etag": _TEXT,
        }
    ),
    "client_logs": pa.schema(
        {
            "attempt_id": _WHOLE,
            "line_no": _WHOLE,
            "success": pa.bool_(),
            "message": _TEXT,
            "probe_cc": _TEXT,
            "logged_at": _TIME,
        }
    ),
    "scan_configs": pa.schema(
        {
            "config_id": _WHOLE,
            "prefix_root": _TEXT,
            "prefix_postfixes": pa.list_(_TEXT),
            "target_test_names": pa.list_(_TEXT),
        }
    ),
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def key(
    test="vanilla_tor", day="2020-05-28", stamp=None, country="DE", report="r1"
) -> str:
    """Build an object key in the standard format."""
    stamp = stamp or f"{day.replace('-', '')}T093000Z"
    return (
        f"autoclaved/jsonl/{day}/{stamp}-{country}-AS1-{test}-{report}-0.2.0-probe.json"
    )


def make_json_line(test="vanilla_tor", **fields) -> str:
    """Serialize one record as a JSON line."""
    return json.dumps({"test_name": test, **fields})


def make_measurement(platform="linux", **fields) -> dict:
    """Build a `measurements` row. Pass nested `test_keys` fields as top-level keyword arguments."""
    test_key_names = NESTED_RECORD_SCHEMA["test_keys"].dataType.names
    test_keys = {name: fields.pop(name, None) for name in test_key_names}
    defaults = {
        "test_name": "vanilla_tor",
        "probe_cc": "DE",
        "probe_asn": "AS1",
        "bucket_date": date(2020, 5, 1),
    }
    return {
        **defaults,
        "annotations": {"platform": platform},
        "test_keys": test_keys,
        **fields,
    }


def table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table with the named schema from dicts or tuples of leading column values."""
    schema = SCHEMAS[table_name]
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, table_name: str, rows: list) -> DataFrame:
    """Build a DataFrame from the same inputs as `table`."""
    return spark.createDataFrame(table(table_name, rows))


def add_parquet_file(folder: Path, table_name: str, rows: list | pa.Table) -> None:
    """Append a Parquet part file to a table in `folder`."""
    path = folder / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    rows = rows if isinstance(rows, pa.Table) else table(table_name, rows)
    pq.write_table(rows, path / f"part-{len(list(path.iterdir()))}.parquet")


def make_table_archive(
    spark: SparkSession, folder: Path, lines_by_key: dict[str, list[str]], **settings
) -> TableArchive:
    """Append objects and their lines to the archive tables in `folder` and return the archive."""
    sizes = {
        object_key: sum(len(line.encode()) + 1 for line in lines_by_key[object_key])
        for object_key in lines_by_key
    }
    listing_rows = [
        (object_key, size, parse_utc("2020-06-01"), object_key)
        for object_key, size in sizes.items()
    ]
    line_rows = [
        (object_key, 3 * i, line)
        for object_key in lines_by_key
        for i, line in enumerate(lines_by_key[object_key])
    ]
    add_parquet_file(folder, "archive_objects", listing_rows)
    add_parquet_file(folder, "archive_lines", line_rows[::-1])
    return TableArchive(spark, str(folder), **settings)


def write_files(root: Path, contents: dict[str, bytes]) -> str:
    """Write the given files to disk under `root`."""
    for relative_path, content in contents.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(content)
    return str(root)


def read_text_lines(folder: Path) -> list[str]:
    """Read the lines of a folder's part files in order, without using Spark."""
    text = "".join(part.read_bytes().decode() for part in sorted(folder.glob("part-*")))
    return text.split("\n")[:-1]
