"""Flatten nested measurements to the ten-column flat schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from probelake.schemas import (
    FLAT_RECORD_SCHEMA,
    NESTED_RECORD_SCHEMA,
    conform_to_schema,
    prune_schema,
    require_columns,
)

# Source path of each flat column in the nested schema.
FLAT_SOURCES = (
    "annotations.platform",
    "measurement_start_time",
    "probe_cc",
    "probe_city",
    "test_keys.error",
    "test_keys.success",
    "test_keys.timeout",
    "test_keys.tor_progress_summary",
    "test_runtime",
    "test_start_time",
)

# The nested schema pruned to the fields that flattening reads, which skips the large client log.
FLAT_SOURCE_RECORD = prune_schema(NESTED_RECORD_SCHEMA, FLAT_SOURCES)


def flatten_records(nested_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select `carry` and the ten fields under their leaf names. Null structs yield null fields."""
    require_columns(nested_df, [*carry, *FLAT_SOURCES])
    return nested_df.select(*carry, *FLAT_SOURCES)


def rename_country_column(df: DataFrame) -> DataFrame:
    """Rename `probe_cc` to `country`, the name used in reports."""
    return df.withColumnRenamed("probe_cc", "country")


def flatten(nested_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Convert nested measurements to flat records, with the `carry` columns first.

    Raises an error listing any required columns missing from the input.
    """
    return conform_to_schema(
        rename_country_column(flatten_records(nested_df, carry)),
        FLAT_RECORD_SCHEMA,
        carry,
    )


def filter_countries(flat_df: DataFrame, countries: Sequence[str] | None) -> DataFrame:
    """Keep rows whose `country` exactly matches one of `countries`; `None` keeps all rows."""
    return (
        flat_df
        if countries is None
        else flat_df.filter(F.col("country").isin(*countries))
    )


def leaf_columns(nested_df: DataFrame) -> DataFrame:
    """Flatten all measurement fields to columns, with `id` first and arrays joined by commas."""

    def flatten_field(field: StructField) -> Column:
        if isinstance(field.dataType, ArrayType):
            return F.array_join(field.name, ",", "null").alias(field.name)
        return F.col(
            f"{field.name}.*" if isinstance(field.dataType, StructType) else field.name
        )

    return nested_df.select("id", *map(flatten_field, nested_df.drop("id").schema))
