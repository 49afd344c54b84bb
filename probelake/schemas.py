"""Record schemas and helpers for validating and conforming DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def nullable_struct(**fields: DataType) -> StructType:
    """Build a struct type whose fields are all nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Fields common to all tests.
BASE_RECORD_SCHEMA = nullable_struct(
    id=StringType(),
    bucket_date=DateType(),
    probe_cc=StringType(),
    test_name=StringType(),
)

# Full schema of a vanilla_tor measurement.
NESTED_RECORD_SCHEMA = nullable_struct(
    annotations=nullable_struct(platform=StringType()),
    backend_version=StringType(),
    bucket_date=DateType(),
    data_format_version=StringType(),
    id=StringType(),
    input=StringType(),
    input_hashes=ArrayType(StringType()),
    measurement_start_time=TimestampType(),
    options=ArrayType(StringType()),
    probe_asn=StringType(),
    probe_cc=StringType(),
    probe_city=StringType(),
    probe_ip=StringType(),
    report_filename=StringType(),
    report_id=StringType(),
    software_name=StringType(),
    software_version=StringType(),
    test_keys=nullable_struct(
        error=StringType(),
        success=BooleanType(),
        timeout=LongType(),
        tor_log=StringType(),
        tor_progress=LongType(),
        tor_progress_summary=StringType(),
        tor_progress_tag=StringType(),
        tor_version=StringType(),
        transport_name=StringType(),
    ),
    test_name=StringType(),
    test_runtime=DoubleType(),
    test_start_time=TimestampType(),
    test_version=StringType(),
)

# The ten vanilla_tor measurement columns used by the outcome reports.
FLAT_RECORD_SCHEMA = nullable_struct(
    platform=StringType(),
    measurement_start_time=TimestampType(),
    country=StringType(),
    probe_city=StringType(),
    error=StringType(),
    success=BooleanType(),
    timeout=LongType(),
    tor_progress_summary=StringType(),
    test_runtime=DoubleType(),
    test_start_time=TimestampType(),
)


class MissingColumnsError(ValueError):
    """Raised when the input is missing columns required by a schema."""


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune `schema` to the dotted `paths`, so that a parser skips all other fields."""
    paths = list(paths)
    fields = []
    for field in schema:
        nested_paths = [
            path.partition(".")[2]
            for path in paths
            if path.startswith(field.name + ".")
        ]
        if field.name in paths:
            fields.append(field)
        elif nested_paths:
            fields.append(
                StructField(field.name, prune_schema(field.dataType, nested_paths))
            )
    return StructType(fields)


def require_columns(df: DataFrame, paths: Iterable[str]) -> None:
    """Raise `MissingColumnsError` listing any dotted `paths` that are missing from `df`."""
    missing = [path for path in paths if not _has_path(df.schema, path)]
    if missing:
        raise MissingColumnsError(
            f"the input lacks declared columns: {', '.join(missing)}"
        )


def conform_to_schema(
    df: DataFrame, schema: StructType, carry: Iterable[str] = ()
) -> DataFrame:
    """Select and cast columns by name to match `schema`, passing the `carry` columns through.

    Raises on missing columns, which `DataFrame.to` alone would fill with nulls.
    """
    require_columns(df, schema.names)
    return df.to(StructType([df.schema[name] for name in carry] + schema.fields))


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _has_path(data_type: DataType, path: str) -> bool:
    for name in path.split("."):
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return False
        data_type = data_type[name].dataType
    return True
