"""Versioned output folders that become visible to readers only after a commit.

A job writes one or more tables to the next numbered folder and then commits it. If the job fails
before committing, readers still see only committed folders, and the restarted job overwrites the
uncommitted one. Concurrent writers are not supported. Cleanup of files from previous runs is left
to the storage retention policy.
"""

import json
from collections import deque
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from probelake.sources.folders import Folder
from probelake.sources.partitioned import read_files, rebalance_for_write
from probelake.workspace import empty_dataframe, store

# Number of commits an active reader has to finish before its files may be deleted.
RETAINED_VERSIONS = 10

_COMMITS_FOLDER = "_commits"


class CommitLog:
    """Log of sequentially numbered commits that record a job's completed steps."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._latest = 0

    def latest(self) -> int:
        """Return the latest commit number (starting at 1), or 0 if there are no commits."""
        # Exponential search keeps this cheap for long histories: double on a hit, halve on a miss.
        stride = 1
        while stride:
            if self._folder.exists(f"{_COMMITS_FOLDER}/{self._latest + stride}"):
                self._latest, stride = self._latest + stride, 2 * stride
            else:
                stride //= 2
        return self._latest

    def last_note(self) -> dict:
        """Return the latest commit's metadata, which is all a restart needs, or an empty dict."""
        number = self.latest()
        return (
            json.loads(self._folder.read_text(f"{_COMMITS_FOLDER}/{number}"))
            if number
            else {}
        )

    def commit(self, number: int, **metadata) -> None:
        """Commit step `number` with the given metadata."""
        self._folder.publish_text(f"{_COMMITS_FOLDER}/{number}", json.dumps(metadata))


class RetentionManager:
    """Deletes subfolders created by this writer `retain` commits after they are superseded.

    The delay gives active readers time to finish.
    """

    def __init__(self, folder: Folder, retain: int = RETAINED_VERSIONS):
        self._folder = folder
        self._retain = retain
        self._own: set[str] = set()
        self._waiting: deque[set[str]] = deque()

    def own(self, subfolders: Iterable[str]) -> None:
        """Register subfolders as created by this writer."""
        self._own.update(subfolders)

    def supersede(self, subfolders: Iterable[str]) -> None:
        """Queue the subfolders replaced by the latest commit, and delete any that have expired."""
        self._waiting.append(set(subfolders))
        if len(self._waiting) >= self._retain:
            self.remove(self._waiting.popleft())

    def remove(self, subfolders: Iterable[str]) -> None:
        """Delete the given subfolders immediately, skipping any this writer did not create."""
        for subfolder in self._own.intersection(subfolders):
            self._folder.discard(subfolder)
            self._own.remove(subfolder)


class SnapshotTables:
    """Named tables that are replaced atomically, with each snapshot in a new `version=N` folder.

    A writer retains only the last `retain` of the versions it wrote itself.
    """

    def __init__(self, spark: SparkSession, path: str, retain: int = RETAINED_VERSIONS):
        self.spark = spark
        self.path = path
        self._commits = CommitLog(spark, path)
        self._retirement = RetentionManager(Folder(spark, path), retain)

    def read(self, name: str, or_empty: StructType | str | None = None) -> DataFrame:
        """Read the latest snapshot, or an empty table with schema `or_empty` if there is none."""
        version = self._commits.latest()
        if not version:
            if or_empty is None:
                raise FileNotFoundError(f"nothing is committed under {self.path}")
            return empty_dataframe(self.spark, or_empty)
        schema = StructType.fromJson(self._commits.last_note()["schemas"][name])
        path = f"{self.path}/{_version_folder(name, version)}"
        return self.spark.read.schema(schema).parquet(path)

    def progress(self) -> dict:
        """Return the latest version's progress metadata, or an empty dict if there is none."""
        return self._commits.last_note().get("progress", {})

    def replace(self, tables: dict[str, DataFrame], **progress) -> None:
        """Write and commit the next version. `tables` may be derived from the current version."""
        version = self._commits.latest() + 1
        folders = [_version_folder(name, version) for name in tables]
        for folder, df in zip(folders, tables.values()):
            df.write.mode("overwrite").parquet(f"{self.path}/{folder}")
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        self._commits.commit(version, schemas=schemas, progress=progress)
        self._retirement.own(folders)
        self._retirement.supersede(
            _version_folder(name, version - 1) for name in tables
        )


class AppendTables:
    """Named append-only tables that are committed together, one `step_column` partition a step."""

    def __init__(self, spark: SparkSession, path: str, step_column: str = "step"):
        self.spark = spark
        self.path = path
        self.step_column = step_column
        self._commits = CommitLog(spark, path)

    def steps(self) -> int:
        """Return the number of committed steps. Steps are numbered from 1."""
        return self._commits.latest()

    def last_note(self) -> dict:
        """Return the latest committed step's metadata, or an empty dict if there is none."""
        return self._commits.last_note()

    def step_path(self, name: str, step: int) -> str:
        """Return the partition path for the given table and step."""
        return f"{self.path}/{name}/{self.step_column}={step}"

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write a table's partition for the pending step."""
        writer = rebalance_for_write(df, partition_by).write
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(
            self.step_path(name, self.steps() + 1)
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table's partition for the pending step and read it back for use in that step."""
        return store(df, self.step_path(name, self.steps() + 1))

    def commit(self, **metadata) -> None:
        """Commit the pending step, making it visible in all tables atomically."""
        self._commits.commit(self.steps() + 1, **metadata)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read all committed steps, with the step number as the last column."""
        schema = StructType(list(schema)).add(self.step_column, "integer")
        latest_step = self.steps()
        if not latest_step:
            return empty_dataframe(self.spark, schema)
        df = read_files(self.spark, f"{self.path}/{name}", "parquet", schema)
        return df.filter(df[self.step_column] <= latest_step)


def _version_folder(name: str, version: int) -> str:
    return f"{name}/version={version}"
