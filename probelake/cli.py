"""Command-line interface. Run with `python -m probelake COMMAND` or through `spark-submit`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from probelake.defaults import PREFIX_ROOT, TARGET_TESTS
from probelake.plans import (
    compaction,
    counting,
    estimation,
    inferred,
    loads,
    manifest_fetch,
    manifests,
    mirror,
    outcome_reports,
)
from probelake.queries.index import all_queries
from probelake.sources.archive import Archive, TableArchive
from probelake.sources.file_archive import FileArchive
from probelake.sources.manifests import open_manifests
from probelake.sources.tables import stream_table
from probelake.streaming import ingest, networks, reports
from probelake.streaming.manifests import keep_manifests


def load_new_objects(
    archive: Archive,
    output: str,
    prefix: str = PREFIX_ROOT,
    test_names: Sequence[str] | None = TARGET_TESTS,
) -> DataFrame:
    """Incrementally append target records from new objects to a partitioned table."""
    loader = loads.MeasurementLoader(archive.spark, output)
    loader.load(archive, prefix, test_names)
    return loader.summary()


JOBS: dict[str, Callable] = {
    "build-manifests": manifests.build_manifests,
    "balance-manifests": manifests.build_balanced_manifests,
    "count": counting.count_target_measurements,
    "count-daily": counting.daily_target_counts,
    "count-globs": counting.glob_scan_counts,
    "count-manifests": manifest_fetch.count_from_manifests,
    "estimate": estimation.estimate_target_count,
    "outcome-report": outcome_reports.report_day,
    "backfill": outcome_reports.backfill_outcome_reports,
    "infer-schemas": inferred.infer_test_schemas,
    "read-inferred": inferred.read_inferred_records,
    "read-day": loads.scan_day_records,
    "load": load_new_objects,
    "load-nested": loads.load_nested_records,
    "load-strict": loads.strict_load,
    "mirror": mirror.mirror_objects,
    "compact": compaction.compact_archive,
}

# Streaming jobs and their source tables.
STREAMS: dict[str, tuple[Callable, str]] = {
    "ingest": (ingest.ingest_lines, "archive_lines"),
    "distinct": (ingest.pass_distinct, "measurements"),
    "daily-counts": (reports.keep_daily_counts, "measurements"),
    "outcome-report": (reports.keep_outcome_report, "archive_lines"),
    "failure-windows": (reports.keep_failure_windows, "measurements"),
    "sessions": (networks.keep_sessions, "measurements"),
    "status": (networks.keep_status, "measurements"),
    "manifests": (keep_manifests, "object_events"),
}

# argparse settings for each job parameter. Defaults come from the job's signature.
_OPTIONS = {
    "output": {"help": "folder for the job's output"},
    "manifests": {"help": "folder of saved manifests"},
    "root": {"help": "start of all keys, before the day"},
    "postfixes": {"nargs": "+", "help": "starts of dates, one manifest each"},
    "prefix": {"help": "start of the keys to list"},
    "test_names": {
        "nargs": "*",
        "help": "tests to select; without any name, all of them",
    },
    "append": {"action": "store_true", "help": "keep the manifests' earlier lines"},
    "batches": {"type": int, "help": "number of manifests"},
    "day": {"help": "upload day as yyyy-MM-dd; wildcards are allowed"},
    "stamp": {"help": "pattern of the reports' start stamps; '' includes late uploads"},
    "keyword": {"help": "start of the test's name in a key"},
    "keywords": {"nargs": "+", "help": "starts of the tests' names in a key"},
    "countries": {"nargs": "+", "help": "country codes to keep"},
    "redo": {"nargs": "+", "help": "finished days to write again"},
    "fraction": {"type": float, "help": "share of the objects to fetch"},
    "seed": {"type": int, "help": "seed of the sample"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand per batch job, plus `stream` and `query`."""
    parser = argparse.ArgumentParser(prog="probelake")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    add_command = partial(
        subparsers.add_parser, formatter_class=argparse.ArgumentDefaultsHelpFormatter
    )
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = add_command(
            name, help=description.splitlines()[0], description=description
        )
        source_group = job_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--archive", help="path or URI of an archive of JSON Lines objects"
        )
        source_group.add_argument(
            "--tables", help="folder of an archive held as Parquet tables"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTIONS:
                required = parameter.default is parameter.empty
                extra_kwargs = (
                    {"required": True} if required else {"default": parameter.default}
                )
                flag = "--" + parameter.name.replace("_", "-")
                job_parser.add_argument(
                    flag, **_OPTIONS[parameter.name], **extra_kwargs
                )

    stream_parser = add_command("stream", help="Start or resume a streaming job.")
    stream_parser.add_argument(
        "name", choices=STREAMS, metavar="NAME", help="%(choices)s"
    )
    stream_parser.add_argument(
        "--tables", required=True, help="folder of the Parquet tables"
    )
    stream_parser.add_argument("--output", required=True, **_OPTIONS["output"])
    stream_parser.add_argument(
        "--every", help="keep running, with batches this far apart: '1 minute'"
    )

    query_parser = add_command(
        "query", help="Run a ready-made query over a folder of Parquet tables."
    )
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder of the Parquet tables"
    )
    query_parser.add_argument(
        "--save", help="new folder to write the whole result to, as Parquet"
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the parsed command, then save its result or print the first rows."""
    if args.command == "query":
        result = all_queries()[args.name](spark, args.tables)
    elif args.command == "stream":
        result = _run_stream(spark, args)
    else:
        result = _run_job(spark, args)

    if getattr(args, "save", None):
        result.write.parquet(args.save)
    elif isinstance(result, DataFrame):
        result.show(100, truncate=False)
    else:
        result.show()


def main() -> None:
    """Parse the command line and run the command with the deployment's Spark configuration."""
    args = build_parser().parse_args()
    with SparkSession.builder.appName(
        f"probelake {args.command}"
    ).getOrCreate() as spark:
        run(spark, args)


def _run_job(spark: SparkSession, args: argparse.Namespace):
    job_kwargs = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    if job_kwargs.get("test_names") == []:
        job_kwargs["test_names"] = None
    if "manifests" in job_kwargs:
        job_kwargs["manifests"] = open_manifests(spark, job_kwargs["manifests"])
    if args.archive:
        archive = FileArchive(spark, args.archive)
    else:
        archive = TableArchive(spark, args.tables)
    return JOBS[args.command](archive, **job_kwargs)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job, table = STREAMS[args.name]
    if job is keep_manifests:
        job = partial(job, TableArchive(spark, args.tables))
    source_stream = stream_table(spark, args.tables, table)
    return job(source_stream, args.output, every=args.every).finish()
