"""Star schema of measurements for reporting tools, with stable surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from probelake.defaults import TARGET_TESTS
from probelake.operators.attempts import select_runs
from probelake.operators.joins import join_null_safe
from probelake.schemas import NESTED_RECORD_SCHEMA, prune_schema, nullable_struct
from probelake.sources.versions import AppendTables

# Natural key columns of each dimension.
DIMENSIONS = {
    "network": ("country", "probe_asn"),
    "client": ("software_name", "software_version", "platform"),
}

_FACT_SOURCE_COLUMNS = (
    "id",
    "bucket_date",
    "measurement_start_time",
    "test_name",
    "test_runtime",
)
_FACT_SCHEMA = StructType(
    [
        *nullable_struct(
            network_key=LongType(), client_key=LongType(), success=BooleanType()
        ),
        *prune_schema(NESTED_RECORD_SCHEMA, _FACT_SOURCE_COLUMNS),
    ]
)


class IntegrityError(RuntimeError):
    """Raised when a fact's foreign key does not match exactly one dimension row."""


class MeasurementWarehouse:
    """An append-only fact table and one append-only table for each of the `DIMENSIONS`.

    Each load commits its facts and new dimension rows atomically, so an interrupted load leaves
    the tables unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tables = AppendTables(spark, path, step_column="load_no")

    def load(
        self,
        name: str,
        measurements: DataFrame,
        test_names: Sequence[str] | None = TARGET_TESTS,
    ) -> bool:
        """Append one fact row per measurement of the given tests.

        Idempotent: returns False without writing if a load called `name` is already committed.
        Dimension joins are null-safe, so facts with nulls in a natural key are preserved.
        """
        committed_loads = self._tables.last_note().get("loads", [])
        if name in committed_loads:
            return False
        facts = runs = select_runs(measurements, test_names)
        dimension_dfs = {
            dimension: self._add_members(dimension, runs) for dimension in DIMENSIONS
        }
        for dimension, natural_key in DIMENSIONS.items():
            facts = join_null_safe(facts, dimension_dfs[dimension], natural_key, "left")
        facts = self._tables.store("facts", facts.select(*_FACT_SCHEMA.names))
        for dimension in DIMENSIONS:
            _check_referential_integrity(
                facts, dimension_dfs[dimension], f"{dimension}_key"
            )
        self._tables.commit(loads=[*committed_loads, name])
        return True

    def dimension(self, name: str) -> DataFrame:
        """Return a dimension table with its natural and surrogate keys."""
        column_types = dict.fromkeys(DIMENSIONS[name], StringType())
        schema = nullable_struct(**column_types, **{f"{name}_key": LongType()})
        return self._tables.read(name, schema).select(*schema.names)

    def facts(self) -> DataFrame:
        """Return the fact table with its foreign keys and `load_no`."""
        return self._tables.read("facts", _FACT_SCHEMA)

    def summary(self) -> DataFrame:
        """Count facts and failures per load, network and client."""
        foreign_keys = [f"{name}_key" for name in DIMENSIONS]
        counts = F.count("*").alias("fact_count"), F.count_if(~F.col("success")).alias(
            "failures"
        )
        summary_df = self.facts().groupBy("load_no", *foreign_keys).agg(*counts)
        for name, key in zip(DIMENSIONS, foreign_keys):
            summary_df = summary_df.join(self.dimension(name), key)
        dimension_columns = (
            column for columns in DIMENSIONS.values() for column in columns
        )
        return summary_df.select(
            "load_no", *dimension_columns, *foreign_keys, "fact_count", "failures"
        )

    def _add_members(self, name: str, runs: DataFrame) -> DataFrame:
        existing = self.dimension(name)
        natural_key = DIMENSIONS[name]
        surrogate_key = f"{name}_key"
        new_members = join_null_safe(
            runs.select(*natural_key).distinct(), existing, natural_key, "left_anti"
        )
        next_key = (existing.agg(F.max(surrogate_key)).first()[0] or 0) + 1
        inserts = new_members.withColumn(
            surrogate_key, next_key + F.monotonically_increasing_id()
        )
        return existing.union(self._tables.store(name, inserts))


def _check_referential_integrity(
    facts: DataFrame, dimension_df: DataFrame, key: str
) -> None:
    unique_keys = dimension_df.groupBy(key).count().filter(F.col("count") == 1)
    if not facts.select(key).distinct().join(unique_keys, key, "left_anti").isEmpty():
        raise IntegrityError(f"a fact's {key} does not name exactly one member")
