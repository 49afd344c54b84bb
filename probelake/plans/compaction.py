"""Compact many small objects into a few compressed files."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from probelake.functions.json_lines import is_blank
from probelake.functions.keys import ALL_KEYS, KeySelection
from probelake.functions.numbers import total
from probelake.operators.key_parts import with_key_parts
from probelake.sources.archive import Archive
from probelake.sources.partitioned import read_text_partitions, rebalance_for_write
from probelake.workspace import checkpoint

_FOLDERS = ("folder_date", "test_name")

# Gzip files are not splittable, so a large partition is written as several files.
_FILE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "lineSep": "\n",
    "maxRecordsPerFile": 500_000,
    "partitionOverwriteMode": "static",
}


class LineCountMismatchError(RuntimeError):
    """The line count of the compacted files does not match the input."""


def compact_archive(
    archive: Archive, output: str, selection: KeySelection = ALL_KEYS
) -> DataFrame:
    """Overwrite `output/lines` with gzipped JSON Lines files, partitioned by upload day and test.

    Only blank lines are dropped; lines from nonstandard keys share one partition. Reads the output
    back, validates the total against the input, and returns each partition's line count and sizes.
    """
    text = F.col("line_text")
    lines = with_key_parts(archive.scan(selection).filter(~is_blank(text))).select(
        *_FOLDERS, text
    )
    input_metrics = Observation()
    # Count in the write stage so the metric stays exact if lost shuffle output is recomputed.
    observed = rebalance_for_write(lines, _FOLDERS).observe(
        input_metrics, F.count("*").alias("lines")
    )
    observed.write.save(
        f"{output}/lines", "text", "overwrite", list(_FOLDERS), **_FILE_OPTIONS
    )

    compacted = read_text_partitions(archive.spark, f"{output}/lines", lines.schema)
    summary = checkpoint(
        compacted.groupBy(*_FOLDERS).agg(
            F.count("*").alias("line_count"),
            F.sum(F.octet_length(text)).alias("text_bytes"),
            F.max(F.octet_length(text)).cast("bigint").alias("max_line_bytes"),
        )
    )
    expected = input_metrics.get["lines"]
    actual = summary.agg(total("line_count")).first()[0]
    if actual != expected:
        raise LineCountMismatchError(
            f"{expected} lines went in, but {output}/lines holds {actual}"
        )
    return summary
