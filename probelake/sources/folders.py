"""Folder listing and marker file I/O on any file system that Spark can write to."""

import re

from pyspark.sql import SparkSession


def glob_literal(path: str) -> str:
    """Escape Hadoop glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or its entry `name`, exists."""
        return self._files.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the entry names directly under the folder or a subfolder; empty if it is missing."""
        if not self.exists(subfolder):
            return []
        statuses = self._files.listStatus(self._child(subfolder))
        return [status.getPath().getName() for status in statuses]

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a Hadoop glob, relative to the folder."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(
            self._hadoop_path(f"{glob_literal(self.path)}/{pattern}")
        )
        paths = (status.getPath().toString() for status in statuses or [])
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Raises `FileExistsError` if it already exists."""
        target_path = self._child(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".{target_path.getName()}.draft"
        )
        stream = self._files.create(temp_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{self.path}/{name} was already written by another run"
            )

    def discard(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries written by the current run."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
