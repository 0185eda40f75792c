"""Command-line interface for running the main jobs. See ``python -m rowtide --help``."""

import argparse
import hashlib
import json
import re
import sys
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rowtide import __version__
from rowtide.config import SAMPLE_CONFIG, Config, ConfigError, parse_config
from rowtide.jobs.change_tables import ChangeTable
from rowtide.jobs.forwarder import STARTS_SCHEMA, Forwarder
from rowtide.operators import offsets
from rowtide.operators.rule_sets import FixedRules
from rowtide.schemas import EVENT_KEY
from rowtide.sinks.tables import StoredTable
from rowtide.sinks.transports import HttpTransport, RecordingTransport
from rowtide.sources import log_files
from rowtide.sources.tables import read_landing_folder, stream_table
from rowtide.streaming import followers, recovery
from rowtide.workspace import materialize, scratch_scope


@scratch_scope()
def main(arguments: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit code is 1 if there are dead letters, and 2 for an invalid configuration."""
    options = (parser := _build_parser()).parse_args(arguments)
    if vars(options).get("recover") and not (
        options.events and options.follow == "once"
    ):
        parser.error("--recover needs --events and --follow once")
    try:
        return options.command(options)
    except ConfigError as error:
        print(f"{options.config}: {error.verdict}: {error}", file=sys.stderr)
        return 2


def _run_forward(options: argparse.Namespace) -> int:
    config_text = options.config.read_text(encoding="utf-8") if options.config else "{}"
    forwarder = _build_forwarder(options, parse_config(config_text))
    spark = forwarder.spark
    if options.follow and options.events:
        events_df = stream_table(spark, options.events, "binlog_events")
        followers.forward_stream(
            events_df, forwarder, **_get_trigger_options(options)
        ).awaitTermination()
        if options.recover:
            recovery.recover_requests(forwarder)
    elif options.follow:
        files_df = log_files.stream_log_files(spark, options.logs)
        followers.forward_log_files(
            files_df, forwarder, **_get_trigger_options(options)
        ).awaitTermination()
    elif options.events:
        events_df = read_landing_folder(spark, options.events, "binlog_events")
        forwarder.forward_events(
            events_df,
            _compute_run_id(options, config_text, events_df.select(*EVENT_KEY)),
        )
    else:
        files_df = log_files.read_latest_log_files(spark, options.logs)
        forwarder.forward_files(
            files_df, _compute_run_id(options, config_text, files_df)
        )
    _report_file_errors(forwarder.files)
    return int(not forwarder.delivery.dead_letters().isEmpty())


def _build_forwarder(options: argparse.Namespace, config: Config) -> Forwarder:
    spark = _get_spark_session()
    rules = FixedRules(config.rules, options.dest or config.dest)
    flags = {
        "in_order": not options.unordered,
        "prefer_old": options.old_images,
        "with_op": options.with_op,
    }
    if options.dry_run:
        forwarder = Forwarder(
            spark, rules, RecordingTransport(), f"{options.output}/dry-run", **flags
        )
    else:
        forwarder = Forwarder(spark, rules, HttpTransport(), options.output, **flags)
    if options.from_tail:
        forwarder.start_at(
            offsets.get_tail_positions(
                read_landing_folder(spark, options.from_tail, "log_listings")
            )
        )
    elif options.start:
        starts_by_source = {start[0]: start for start in options.start}
        forwarder.start_at(
            spark.createDataFrame(list(starts_by_source.values()), STARTS_SCHEMA)
        )
    return forwarder


def _compute_run_id(
    options: argparse.Namespace, config_text: str, input_df: DataFrame
) -> str:
    """Return ``--run`` or a deterministic hash of the input and settings, so that rerunning a command resumes it."""
    fingerprint = input_df.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS DECIMAL(38, 0)))"
    ).first()
    settings = (
        config_text,
        options.dest,
        options.unordered,
        options.old_images,
        options.with_op,
    )
    return (
        options.run
        or hashlib.sha256(repr((*fingerprint, *settings)).encode()).hexdigest()[:24]
    )


def _run_load(options: argparse.Namespace) -> int:
    spark = _get_spark_session()
    table = ChangeTable(spark, options.output)
    if options.follow and options.events:
        events_df = stream_table(spark, options.events, "binlog_events")
        followers.follow_events(
            events_df, table, **_get_trigger_options(options)
        ).awaitTermination()
        if options.recover:
            recovery.recover_changes(table)
    elif options.follow:
        files_df = log_files.stream_log_files(spark, options.logs)
        followers.follow_log_files(
            files_df, table, **_get_trigger_options(options)
        ).awaitTermination()
    elif options.events:
        table.load(read_landing_folder(spark, options.events, "binlog_events"))
    else:
        table.add_files(
            materialize(log_files.read_log_files(spark, options.logs)),
            label=uuid.uuid4().hex,
        )
    _report_file_errors(table.files)
    return 0


def _report_file_errors(files_table: StoredTable) -> None:
    for status, count in (
        files_table.read().where("verdict != 'ok'").groupBy("verdict").count().collect()
    ):
        print(
            f"{count} log files have the verdict {status}; see {files_table.folder}",
            file=sys.stderr,
        )


def _print_sample_config(_: argparse.Namespace) -> int:
    print(json.dumps(SAMPLE_CONFIG, indent=2))
    return 0


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.getOrCreate()


def _parse_log_position(text: str) -> tuple[int, str, int]:
    if not (match := re.fullmatch(r"(-?\d+):(.*\.\d+):(\d+)", text)):
        raise argparse.ArgumentTypeError(f"{text!r} is not like 7:mysql-bin.000012:154")
    return int(match[1]), match[2], int(match[3])


def _get_trigger_options(options: argparse.Namespace) -> dict:
    return (
        {"availableNow": True}
        if options.follow == "once"
        else {"processingTime": options.follow}
    )


def _build_parser() -> argparse.ArgumentParser:
    job_parser = argparse.ArgumentParser(add_help=False)
    source_group = job_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--events", metavar="FOLDER", help="Parquet files with one log event per row"
    )
    source_group.add_argument(
        "--logs", metavar="FOLDER", help="raw log files, as <source_id>/<log_file>"
    )
    job_parser.add_argument(
        "--output",
        metavar="FOLDER",
        required=True,
        help="where results, reports and progress are kept",
    )
    job_parser.add_argument(
        "--follow",
        metavar="WHEN",
        help='read only new input: "once", or at an interval like "1 minute"',
    )
    job_parser.add_argument(
        "--recover",
        action="store_true",
        help="then retry events that came before their format or map",
    )

    parser = argparse.ArgumentParser(
        prog="rowtide", description="Change data capture from MySQL binary logs."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True)

    forward_parser = subparsers.add_parser(
        "forward", parents=[job_parser], help="post changed rows to a receiver"
    )
    forward_parser.add_argument(
        "--config",
        type=Path,
        help="a JSON configuration; without one, everything is forwarded",
    )
    forward_parser.add_argument(
        "--dest", metavar="URL", help="post here instead of to the configuration's dest"
    )
    forward_parser.add_argument(
        "--dry-run",
        action="store_true",
        help="record the requests under dry-run/ instead",
    )
    forward_parser.add_argument(
        "--unordered",
        action="store_true",
        help="post in parallel instead of in log order",
    )
    forward_parser.add_argument(
        "--old-images",
        action="store_true",
        help="filter and send updates by their old values",
    )
    forward_parser.add_argument(
        "--with-op",
        action="store_true",
        help="add insert, update or delete to each record",
    )
    forward_parser.add_argument(
        "--run",
        metavar="LABEL",
        help="name the run; one that was finished is not sent again",
    )
    start_group = forward_parser.add_mutually_exclusive_group()
    start_group.add_argument(
        "--from-tail",
        metavar="FOLDER",
        help="on the first run, start where these log listings end",
    )
    start_group.add_argument(
        "--start",
        metavar="SOURCE:FILE:POS",
        type=_parse_log_position,
        action="append",
        help="or start here",
    )
    forward_parser.set_defaults(command=_run_forward)
    subparsers.add_parser(
        "load", parents=[job_parser], help="store changed rows in a change table"
    ).set_defaults(command=_run_load)
    subparsers.add_parser(
        "sample-config", help="print a configuration to start from"
    ).set_defaults(command=_print_sample_config)
    return parser
