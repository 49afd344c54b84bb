"""Read JSON as VARIANT values for schemaless processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from probelake.functions.json_lines import parse_line_records, quote_numbers
from probelake.workspace import bind_to_session, create_isolated_session

MEMBER_MAP_TYPE = MapType(StringType(), VariantType())

# Without these settings, a record with duplicate JSON keys would be treated as malformed.
_DUPLICATE_KEYS_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# For each target type, a prefix pattern matching the names of compatible VARIANT types.
_COMPATIBLE_TYPE_PATTERNS = {
    "string": "",
    "boolean": r"\ABOOLEAN",
    "bigint": r"\ABIGINT",
    "double": r"\A(BIGINT|DECIMAL|DOUBLE)",
}

# A VARIANT stores up to 38 digits as a decimal, and any number with an exponent as a double.
_OVERSIZED_NUMBER_PATTERN = r"-?(?:[\d.]{39}|[\d.]{19,}+[eE]|[\d.]++[eE][+-]?\d{3})"


def allow_duplicate_keys(lines: DataFrame) -> DataFrame:
    """Bind `lines` to an isolated session that keeps the last value of a duplicate JSON key.

    Write derived results to storage before returning them to the caller's session.
    """
    return bind_to_session(
        lines, create_isolated_session(lines.sparkSession, _DUPLICATE_KEYS_CONF)
    )


def typed_member(variant: Column, path: str, data_type: str) -> Column:
    """Cast the member at a dotted `path` to `data_type`, or return null if it is incompatible.

    Every type can be read as a string.
    """
    member = F.try_variant_get(variant, f"$.{path}", "variant")
    return F.when(
        F.schema_of_variant(member).rlike(_COMPATIBLE_TYPE_PATTERNS[data_type]),
        member.try_cast(data_type),
    )


def parse_record_maps(lines: DataFrame) -> DataFrame:
    """Return one row per record, as the map `record`, in the `allow_duplicate_keys` session."""
    lines = allow_duplicate_keys(lines)
    records = lines.select(
        F.explode(parse_line_records(F.col("line_text"), MEMBER_MAP_TYPE)).alias(
            "record"
        )
    )
    return records.select(F.map_concat("record").alias("record"))


def with_exact_numbers(lines: DataFrame) -> DataFrame:
    """Quote the rare numbers that a VARIANT would round, to avoid losing precision."""
    line = F.col("line_text")
    may_lose_precision = line.rlike(rf"[:,\[]\s*+{_OVERSIZED_NUMBER_PATTERN}")
    exact_line = F.when(
        may_lose_precision, quote_numbers(line, _OVERSIZED_NUMBER_PATTERN)
    ).otherwise(line)
    return lines.withColumn("line_text", exact_line)
