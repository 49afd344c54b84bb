"""Tests for the CLI against an on-disk archive."""

import inspect

import pytest

from probelake import cli
from tests.building import (
    add_parquet_file,
    key,
    make_json_line,
    make_table_archive,
    read_text_lines,
    write_files,
)


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


@pytest.fixture
def archive(tmp_path):
    late_upload_key = key(stamp="20190430T193926Z")
    content = (
        f"{make_json_line(probe_cc='DE')}\n{make_json_line(probe_cc='IR')}\n".encode()
    )
    non_target_files = {key("dns_check"): make_json_line("dns_check").encode()}
    return write_files(
        tmp_path / "archive",
        {key(): content, late_upload_key: content} | non_target_files,
    )


def test_count_manifests_reads_build_manifests_output(
    spark, archive, tmp_path, output, capsys
):
    manifests_dir = tmp_path / "manifests"
    run(
        spark,
        "build-manifests",
        "--archive",
        archive,
        "--output",
        manifests_dir,
        "--postfixes",
        "2020",
    )
    run(
        spark,
        "count-manifests",
        "--archive",
        archive,
        "--manifests",
        manifests_dir,
        "--output",
        output,
    )
    assert "|2020|2|0|4|" in capsys.readouterr().out.replace(" ", "")


def test_empty_test_names_selects_all_tests(spark, archive, capsys):
    run(spark, "count", "--archive", archive, "--test-names")
    assert "|5|" in capsys.readouterr().out.replace(" ", "")


def test_empty_stamp_includes_late_uploads(spark, archive, output):
    options = ["--stamp", "", "--countries", "DE"]
    run(spark, "outcome-report", "--archive", archive, "--output", output, *options)
    assert read_text_lines(output / "counts") == ["DE,,,2"]


def test_count_manifests_reads_streaming_output(spark, tmp_path, output, capsys):
    tables_dir = tmp_path / "tables"
    manifests_dir = tmp_path / "live"
    make_table_archive(
        spark,
        tables_dir,
        {key(): [make_json_line()], key(report="deleted"): [make_json_line()]},
    )
    add_parquet_file(
        tables_dir, "object_events", [(1, key(report="deleted"), "delete")]
    )
    run(spark, "stream", "manifests", "--tables", tables_dir, "--output", manifests_dir)
    run(
        spark,
        "count-manifests",
        "--tables",
        tables_dir,
        "--manifests",
        manifests_dir,
        "--output",
        output,
    )
    assert "|2020-05-2|1|0|1|" in capsys.readouterr().out.replace(" ", "")


def test_query_saves_result_as_parquet(spark, sample_tables, output):
    run(
        spark,
        "query",
        "outcome_report_head",
        "--tables",
        sample_tables,
        "--save",
        output,
    )
    assert spark.read.parquet(str(output)).count() == 20


@pytest.mark.parametrize("command", cli.JOBS)
def test_every_required_parameter_has_an_option(command):
    _, *parameters = inspect.signature(cli.JOBS[command]).parameters.values()
    required = [p.name for p in parameters if p.default is p.empty]
    options = [f"--{name}=x" for name in required]
    args = cli.build_parser().parse_args([command, "--tables", "t", *options])
    assert all(getattr(args, name) == "x" for name in required)
