"""Jobs that export flat records for downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.functions.keys import any_of
from probelake.operators.flat import flatten
from probelake.schemas import FLAT_RECORD_SCHEMA
from probelake.sources.csv_files import read_csv, write_csv
from probelake.workspace import checkpoint, persisted, store

# Fields that downstream consumers treat as non-nullable, keyed by rejection reason.
REQUIRED_FIELDS = {
    "null_success": "success",
    "null_timeout": "timeout",
    "null_runtime": "test_runtime",
}

_SOFTWARE_COLUMNS = ("software_name", "software_version")


def export_flat_measurements(measurements: DataFrame, output: str) -> DataFrame:
    """Overwrite `output/flat` with the flat records as CSV, then read them back and return them."""
    write_csv(flatten(measurements), f"{output}/flat")
    return read_csv(measurements.sparkSession, f"{output}/flat", FLAT_RECORD_SCHEMA)


def validate_flat_records(measurements: DataFrame, output: str) -> DataFrame:
    """Reject flat records with a null required field; return counts per software name and version.

    Overwrites the tables `output/accepted` and `output/rejected`; rejected rows include their
    `reasons`. Both tables and the counts come from a single scan of the input.
    """
    null_checks = {
        reason: F.col(field).isNull() for reason, field in REQUIRED_FIELDS.items()
    }
    is_rejected = any_of(list(null_checks.values()))
    reasons = F.array_compact(
        F.array(*(F.when(is_null, reason) for reason, is_null in null_checks.items()))
    )
    count_conditions = {
        "accepted": ~is_rejected,
        "rejected": is_rejected,
        **null_checks,
    }
    count_aggs = (
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    )

    with persisted(flatten(measurements, carry=_SOFTWARE_COLUMNS)) as flat:
        store(
            flat.filter(~is_rejected).select(*FLAT_RECORD_SCHEMA.names),
            f"{output}/accepted",
        )
        store(
            flat.filter(is_rejected).withColumn("reasons", reasons),
            f"{output}/rejected",
        )
        return checkpoint(flat.groupBy(*_SOFTWARE_COLUMNS).agg(*count_aggs))
