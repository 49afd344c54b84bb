"""Verify that streaming results match batch results regardless of batching, restarts and replays."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from probelake.functions.keys import ALL_KEYS
from probelake.sources.tables import stream_table
from probelake.sources.text_objects import stream_object_lines
from probelake.streaming import ingest, networks
from probelake.workspace import shared_folder
from tests.building import (
    add_parquet_file,
    parse_utc,
    key,
    make_json_line,
    make_measurement,
    write_files,
)
from tests.comparing import rows_of


def run_interrupted(
    spark, job, tables_dir: str, table_name: str, input_dir: Path, output_dir: Path
):
    """Stream a table in three micro-batches, simulating a crash between the second's write and commit."""
    table = pq.read_table(Path(tables_dir) / f"{table_name}.parquet")

    def run_job():
        return job(
            stream_table(spark, str(input_dir), table_name, files_per_batch=1),
            str(output_dir),
        ).finish()

    add_parquet_file(input_dir, table_name, table[0::3])
    add_parquet_file(input_dir, table_name, table[1::3])
    run_job()
    for commit_file in ("1", ".1.crc"):
        (output_dir / "_progress" / "commits" / commit_file).unlink()
    add_parquet_file(input_dir, table_name, table[2::3])
    return run_job()


@pytest.mark.parametrize("job", [networks.keep_status, networks.keep_sessions])
def test_micro_batch_rewrites_only_affected_files_and_leaves_no_temp_files(
    spark, tmp_path, output, job
):
    def process_batch(day_offsets):
        start_times = {
            f"AS{n}": parse_utc("2020-05-01T20:00") + timedelta(n) for n in day_offsets
        }
        rows = [
            make_measurement(
                probe_asn=asn, measurement_start_time=start_time, success=False
            )
            for asn, start_time in start_times.items()
        ]
        add_parquet_file(tmp_path, "measurements", rows)
        return job(
            stream_table(spark, str(tmp_path), "measurements"), str(output)
        ).finish()

    initial_temp_files = set(
        Path(shared_folder(spark).removeprefix("file:")).rglob("*")
    )
    files_before, files_after = (
        set(process_batch(days).inputFiles()) for days in (range(40), [3])
    )
    assert len(files_before) > 15 and len(files_before ^ files_after) == 2
    assert (
        set(Path(shared_folder(spark).removeprefix("file:")).rglob("*"))
        <= initial_temp_files
    )


def test_new_objects_are_ingested_once_and_malformed_lines_quarantined(
    spark, tmp_path, output
):
    # The truncated line is synthetic.
    content = "\n".join(
        [make_json_line(), "", "{cut", make_json_line("dns_check")]
    ).encode()
    object_keys = [key(day="2020-05-01"), key(day="2020-05-02")]
    for object_count, object_key in enumerate(object_keys, start=1):
        root = write_files(tmp_path / "archive", {object_key: content})
        lines_df = stream_object_lines(spark, root, ALL_KEYS)
        assert (
            ingest.ingest_lines(lines_df, str(output)).finish().count() == object_count
        )
    assert rows_of(ingest.read_quarantined_lines(spark, str(output))) == [
        (k, "{cut") for k in object_keys
    ]


def test_late_arriving_success_merges_sessions_and_lowers_failure_count(
    spark, tmp_path
):
    def process_batch(*attempts):
        rows = [
            make_measurement(
                measurement_start_time=parse_utc(f"2020-05-01T{time_of_day}"),
                success=success,
            )
            for time_of_day, success in attempts
        ]
        add_parquet_file(tmp_path, "measurements", rows)
        stream_df = stream_table(spark, str(tmp_path), "measurements")
        sessions_df = networks.keep_sessions(
            stream_df, str(tmp_path / "sessions")
        ).finish()
        status_df = networks.keep_status(stream_df, str(tmp_path / "status")).finish()
        return sessions_df.count(), status_df.first().failures_since

    assert process_batch(("09:00", False), ("10:00", False)) == (2, 2)
    assert process_batch(("09:30", True), ("09:30", False)) == (1, 1)
