"""Batch and streaming object readers built on Spark's native text source.

These scans run entirely in the JVM and use Spark's storage credentials, which suits a day or a
month of objects. However, Spark keeps the index of all files under the prefixes on the driver and
skips names that start with `_` or `.`; `FileArchive` has neither limitation.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.functions.keys import KeySelection, select_by_prefixes
from probelake.sources.folders import Folder, glob_literal
from probelake.workspace import empty_dataframe

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"

# Names that Spark treats as hidden, in-progress or compressed files, or parses as a URI.
_SPECIAL_NAME = (
    r"(?i)(\A|/)[_.]|:|\.(_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
)


def is_plain_file(key: Column) -> Column:
    """Return a predicate for keys that the text source neither skips nor decompresses."""
    return ~key.rlike(_SPECIAL_NAME)


def read_object_lines(
    spark: SparkSession, root: str, selection: KeySelection
) -> DataFrame:
    """Read the selected objects as `(object_key, line_text)` rows.

    Each prefix's parent folder is listed in full, but only the selected objects are opened.
    """
    folder = Folder(spark, root)
    parents = select_by_prefixes(
        *(prefix[: prefix.rfind("/") + 1] for prefix in selection.prefixes)
    ).prefixes
    paths = [
        glob_literal(f"{folder.path}/{parent}")
        for parent in parents
        if folder.exists(parent)
    ]
    if not paths:
        return empty_dataframe(spark, "object_key string, line_text string")
    return _select_object_lines(
        spark.read.text(paths, **_READ_OPTIONS), folder, selection
    )


def stream_object_lines(
    spark: SparkSession,
    root: str,
    selection: KeySelection,
    objects_per_batch: int = 100_000,
) -> DataFrame:
    """Like `read_object_lines`, but as a stream that reads each object once, on arrival."""
    reader = spark.readStream.option("maxFilesPerTrigger", objects_per_batch)
    return _select_object_lines(
        reader.text(glob_literal(root), **_READ_OPTIONS), Folder(spark, root), selection
    )


def _select_object_lines(
    lines_df: DataFrame, root: Folder, selection: KeySelection
) -> DataFrame:
    # The file URI is percent-encoded, but `+` is literal and must not be decoded as a space.
    file_uri = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    root_path = re.sub(_SCHEME_AND_HOST, "", root.uri()).rstrip("/")
    key = F.regexp_replace(file_uri, f"{_SCHEME_AND_HOST}{re.escape(root_path)}/", "")
    selected_df = lines_df.filter(selection.matches(key))
    return selected_df.select(
        key.alias("object_key"), F.col("value").alias("line_text")
    )
