"""Tests for JSON line parsing. All malformed lines are synthetic."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from probelake.defaults import TARGET_TESTS
from probelake.functions.json_lines import may_contain_tests
from probelake.operators.flat import flatten
from probelake.operators.records import (
    parse_records,
    target_records,
    explode_record_texts,
)
from probelake.schemas import (
    BASE_RECORD_SCHEMA,
    NESTED_RECORD_SCHEMA,
    MissingColumnsError,
    conform_to_schema,
    prune_schema,
)
from tests.awkward import EDGE_CASE_LINES
from tests.building import make_dataframe, make_json_line, make_measurement
from tests.comparing import assert_same_rows, rows_of


def make_lines_df(spark, lines):
    return make_dataframe(
        spark, "archive_lines", [(str(i), 1, line) for i, line in enumerate(lines)]
    )


def parse_records_in_python(line):
    """Parse a line into records with Python's `json` module, or return None if it is malformed."""
    if not line.strip(" \t"):
        return []
    try:
        value = json.loads(line)
    except ValueError:
        return None
    items = value if isinstance(value, list) else [value]
    return items if all(isinstance(item, dict) for item in items) else None


def test_record_counts_match_python_parser_on_fuzzed_lines(spark):
    rng = random.Random(1)
    record = make_json_line(
        id="a\\b", test_keys={"success": True, "error": "x"}, options=["-a", None]
    )
    lines = list(EDGE_CASE_LINES)
    for _ in range(20_000):
        characters = list(rng.choice([record, f"[{record}, {record}]"]))
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(characters) + 1)
            replacement = rng.choice([*'{}[]",:\\ 0e\t', "", "", "\\q", "null"])
            characters[position : position + rng.choice([0, 1, 1, 1000])] = replacement
        lines.append("".join(characters))

    counts_df = (
        parse_records(make_lines_df(spark, lines), NESTED_RECORD_SCHEMA)
        .groupBy("object_key")
        .count()
    )
    counts = dict(rows_of(counts_df))
    for i, line in enumerate(lines):
        assert counts.get(str(i), 0) == len(parse_records_in_python(line) or []), line


def test_blank_lines_are_dropped_and_malformed_lines_become_null_records(spark):
    lines = [
        make_json_line(
            "tor", id=7, bucket_date="2020-05-28", probe_cc="DE", extra={"x": 1}
        ),
        make_json_line("tor", id="e", bucket_date="nope"),
        f"[{make_json_line('tor', id='f')}, {make_json_line('TOR', id='g')}]",
        '{"id": "d", "test_name": "tor"',
        "",
    ]
    assert rows_of(
        parse_records(make_lines_df(spark, lines), BASE_RECORD_SCHEMA, keep_broken=True)
    ) == [
        ("0", "7", date(2020, 5, 28), "DE", "tor"),
        ("1", "e", None, None, "tor"),
        ("2", "f", None, None, "tor"),
        ("2", "g", None, None, "TOR"),
        ("3", None, None, None, None),
    ]
    assert target_records(make_lines_df(spark, lines), TARGET_TESTS).count() == 3


def test_truncated_lines_never_produce_partial_records(spark):
    line = make_json_line(
        id="a",
        test_keys={"success": True, "targets": {"x": [1, None]}},
        test_runtime=1.5,
    )
    truncated_df = make_lines_df(spark, [line[:end] for end in range(1, len(line))])
    parsed_df = parse_records(
        truncated_df, NESTED_RECORD_SCHEMA, keep_broken=True
    ).drop("object_key")
    assert rows_of(parsed_df) == [(None,) * len(NESTED_RECORD_SCHEMA)] * (len(line) - 1)


def test_timestamps_parse_as_utc_and_invalid_formats_become_null(spark):
    expected = {
        "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
        "2020-03-08T02:30:00.25Z": datetime(2020, 3, 8, 2, 30, 0, 250_000),
        "2020-03-08T02:30:00+02:00": datetime(2020, 3, 8, 0, 30),
        "2020-03-08": None,
        "2020-03-08 24:00:00": None,
        1583634600: None,
    }
    lines_df = make_lines_df(
        spark, [make_json_line(test_start_time=value) for value in expected]
    )
    parsed_df = parse_records(lines_df, NESTED_RECORD_SCHEMA).select(
        "object_key", "test_start_time"
    )
    assert [timestamp for _, timestamp in rows_of(parsed_df)] == list(expected.values())


def test_text_prefilter_has_no_false_negatives(spark):
    lines = [
        make_json_line("tor"),
        '{"test_name": "\\u0074or"}',
        make_json_line("psiphon"),
        '{"test_name": 7}',
    ]
    lines_df = make_lines_df(spark, lines)
    text_col = F.col("line_text")
    assert lines_df.filter(may_contain_tests(text_col, ["tor"])).count() == 2
    assert lines_df.filter(may_contain_tests(text_col, ["7"])).count() == 4


def test_explode_record_texts_splits_arrays_and_skips_malformed_lines(spark):
    records = rows_of(explode_record_texts(make_lines_df(spark, EDGE_CASE_LINES)))
    assert_same_rows(
        [(key, json.loads(text)) for key, *_, text in records],
        [
            (str(i), item)
            for i, line in enumerate(EDGE_CASE_LINES)
            for item in parse_records_in_python(line) or []
        ],
    )


def test_prune_schema_keeps_only_requested_fields():
    schema = prune_schema(NESTED_RECORD_SCHEMA, ["test_keys.success", "id"])
    assert (
        schema.simpleString() == "struct<id:string,test_keys:struct<success:boolean>>"
    )


def test_schema_validation_reports_missing_columns(spark):
    df = make_dataframe(spark, "measurements", [make_measurement()])
    assert conform_to_schema(df, BASE_RECORD_SCHEMA).columns == BASE_RECORD_SCHEMA.names
    with pytest.raises(MissingColumnsError, match="probe_cc"):
        conform_to_schema(df.drop("probe_cc"), BASE_RECORD_SCHEMA)
    with pytest.raises(MissingColumnsError, match="test_keys.timeout"):
        flatten(df.withColumn("test_keys", F.col("test_keys").dropFields("timeout")))


def test_numbers_in_string_fields_preserve_original_formatting(spark):
    literals = [
        "12345678.5",
        "1.10",
        "1e400",
        "-1E-3",
        "0.12345678901234567890123",
        "7",
    ]
    literals.append('{"a":[1.50,"2.50"]}')
    lines = [
        f'{{"id": {n}, "options": ["1.0", {n}], "test_keys": {{"error": {n}, "timeout": 3}}, '
        f'"input": "\\": 1.10", "test_runtime": 1.50}}'
        for n in literals
    ]
    lines_df = make_dataframe(
        spark, "archive_lines", [("k", 0, line) for line in [*lines, f"[{lines[1]}]"]]
    )
    fields = [
        "id",
        "options",
        "test_keys.error",
        "test_keys.timeout",
        "input",
        "test_runtime",
    ]
    expected = [(n, ["1.0", n], n, 3, '": 1.10', 1.5) for n in [*literals, literals[1]]]
    assert rows_of(parse_records(lines_df, NESTED_RECORD_SCHEMA)[fields]) == rows_of(
        expected
    )
