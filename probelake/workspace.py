"""Scratch space on the cluster's shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        folder = tempfile.mkdtemp(prefix="probelake-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/probelake/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to `path` as Parquet, overwriting any existing data, and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_as_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` as a Parquet staging table, as an alternative to `checkpoint`.

    Downstream reads get column pruning, and Spark knows the table's size in bytes, so joins
    broadcast it when it is small and shuffle it otherwise.
    """
    return store(rows, new_folder(rows.sparkSession, prefix))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Clone the session and apply `settings` to the clone, without affecting other queries."""
    isolated_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        isolated_session.conf.set(key, value)
    return isolated_session


def bind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind the DataFrame to `session` so that it is evaluated with that session's settings."""
    view_name = f"probelake_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan, so add a projection to keep it distinct from the caller's.
    rows.select("*").createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def with_default_settings(
    rows: DataFrame, defaults: Mapping[str, str | int]
) -> DataFrame:
    """Bind `rows` to an isolated session that uses `defaults` for any settings not already set."""
    spark = rows.sparkSession
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return bind_to_session(rows, create_isolated_session(spark, missing_settings))


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Unlike a checkpoint, this leaves no files behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply tuning `settings` session-wide, skipping any that are already set.

    Use this to start a streaming query, which copies the settings on startup and must remain
    registered with the original session.
    """
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
