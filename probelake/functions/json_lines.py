"""Column expressions for parsing a single line of a JSON Lines file.

A line is blank (only spaces and tabs), one JSON object, an array of objects, or malformed.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from probelake.functions.keys import any_of
from probelake.schemas import nullable_struct

_END_FIELD = "probelake_end_of_line"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?!\s*+:)"

# Matches the start of a value that the parser re-serialized into a string field: a double, a
# quoted overflow value, or nested JSON that may contain either.
_RESERIALIZED_PATTERN = r'(?m)^(?:-?\d++\.\d++(?:E|$)|[\[{"])'
_DOUBLE_CHARS = 25

# A Unicode noncharacter that delimits a number literal while it is stored as a string.
_NUMBER_SENTINEL = "\ufdd0"


def parse_json(text: Column, schema: DataType | str) -> Column:
    """Parse `text` with `from_json`, accepting only standard JSON."""
    return F.from_json(text, schema, _PARSER_OPTIONS)


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def parse_line_records(line: Column, schema: StructType | MapType) -> Column:
    """Parse a line into an array of `schema` records: empty if blank, null if malformed.

    Missing fields and type mismatches become null, and the rest of the record is kept.

    `from_json` stops after the first value, so it would accept two concatenated records and drop
    the second. The line is therefore wrapped in an envelope with an end marker, and is valid only
    if the marker directly follows it. The parser also recovers from some syntax errors the same
    way it does from type mismatches, so the few lines flagged as corrupt are parsed again with an
    empty schema, where only syntax errors can fail.
    """
    is_array = _starts_with_array(line)
    wrapped_line = F.concat(
        F.when(is_array, '{"parts":[').otherwise('{"parts":[['),
        line,
        F.when(is_array, "").otherwise("]"),
        F.lit(f',[{{"{_END_FIELD}":"end"}}]]}}'),
    )
    is_well_formed = _parse_frame(wrapped_line, StructType())["trouble"].isNull()

    def extract_valid_records(envelope: Column) -> Column:
        parts = envelope["parts"]
        records = F.get(parts, 0)
        is_complete = (F.size(parts) == 2) & F.get(F.get(parts, 1), 0)[
            _END_FIELD
        ].isNotNull()
        has_valid_shape = is_array | (F.size(records) == 1) | is_blank(line)
        all_objects = F.forall(records, lambda record: record.isNotNull())
        return F.when(
            is_complete
            & has_valid_shape
            & all_objects
            & (envelope["trouble"].isNull() | is_well_formed),
            records,
        )

    return bind(_parse_frame(wrapped_line, schema), extract_valid_records)


def parse_line_records_exact(line: Column, schema: StructType) -> Column:
    """Like `parse_line_records`, but preserve number literals in string fields.

    The parser converts decimals to doubles, which turns `1.10` into `1.1`. The few lines with a
    string field that looks re-serialized are parsed again with their decimals quoted.
    """

    def looks_reserialized(record: Column) -> Column:
        prefixes = (
            F.substring(text, 1, _DOUBLE_CHARS)
            for text in _string_leaves(record, schema)
        )
        return F.concat_ws("\n", *prefixes).rlike(_RESERIALIZED_PATTERN)

    def restore_literals(records: Column) -> Column:
        quoted = parse_json(
            quote_numbers(line, r"-?\d++[.eE]", _NUMBER_SENTINEL), ArrayType(schema)
        )
        restored = _restore_number_literals(records, quoted, ArrayType(schema))
        return F.when(F.exists(records, looks_reserialized), restored).otherwise(
            records
        )

    parsed = F.transform(
        parse_line_records(line, schema), lambda record: record.dropFields(_END_FIELD)
    )
    return bind(parsed, restore_literals)


def quote_numbers(line: Column, prefix_pattern: str, sentinel: str = "") -> Column:
    """Quote the JSON numbers that start with `prefix_pattern`, wrapping each in `sentinel`."""
    target_pattern = rf"(?={prefix_pattern}){_NUMBER}"
    skip_pattern = rf'(?:{_STRING}|(?!{target_pattern})(?:[-\d][-+.\deE]*+|[^"]))*+'
    return F.regexp_replace(
        line, rf"\G({skip_pattern})({target_pattern})", f'$1"{sentinel}$2{sentinel}"'
    )


def extract_record_texts(line: Column) -> Column:
    """Return each record's JSON text, in order, for a line that `parse_line_records` accepts."""
    return F.when(
        _starts_with_array(line), parse_json(line, "array<string>")
    ).otherwise(F.array(line))


def may_contain_tests(line: Column, test_names: Sequence[str]) -> Column:
    """Build a cheap prefilter that is false only for lines with no record of these tests.

    JSON can encode a plain name only literally or with a `\\u00..` escape, so lines with neither
    do not need to be parsed.
    """
    if not all(
        re.fullmatch(r"(?!true\Z|false\Z)[A-Za-z]\w*", n, re.ASCII) for n in test_names
    ):
        return F.lit(True)
    patterns = [*(f'"{name}"' for name in test_names), r"\\u00[3-7]"]
    return any_of([line.rlike(pattern) for pattern in patterns])


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _string_leaves(value: Column, data_type: DataType) -> list[Column]:
    """Collect string leaf fields. For an array, use the first element that looks re-serialized."""
    if isinstance(data_type, StructType):
        return [
            leaf
            for f in data_type
            for leaf in _string_leaves(value[f.name], f.dataType)
        ]
    if data_type == ArrayType(StringType()):
        return [
            F.get(
                F.filter(value, lambda element: element.rlike(_RESERIALIZED_PATTERN)), 0
            )
        ]
    return [value] if isinstance(data_type, StringType) else []


def _restore_number_literals(
    parsed: Column, quoted: Column, data_type: DataType
) -> Column:
    """Take strings from `quoted`, with sentinels removed, and all other values from `parsed`."""
    if isinstance(data_type, StringType):
        return F.regexp_replace(
            quoted,
            f'"?{_NUMBER_SENTINEL}([^{_NUMBER_SENTINEL}]*){_NUMBER_SENTINEL}"?',
            "$1",
        )
    if isinstance(data_type, ArrayType):
        return F.zip_with(
            parsed,
            quoted,
            lambda a, b: _restore_number_literals(a, b, data_type.elementType),
        )
    if not isinstance(data_type, StructType):
        return parsed
    fields = (
        _restore_number_literals(parsed[f.name], quoted[f.name], f.dataType)
        for f in data_type
    )
    return F.when(
        parsed.isNotNull(), F.struct(*map(Column.alias, fields, data_type.names))
    )


def _starts_with_array(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\r\n")).startswith("[")


def _parse_frame(wrapped_line: Column, schema: StructType | MapType) -> Column:
    if isinstance(schema, StructType):
        schema = StructType([*schema.fields, StructField(_END_FIELD, StringType())])
    envelope_schema = nullable_struct(
        parts=ArrayType(ArrayType(schema)), trouble=StringType()
    )
    return F.from_json(
        wrapped_line,
        envelope_schema,
        {**_PARSER_OPTIONS, "columnNameOfCorruptRecord": "trouble"},
    )
