"""Ingest raw log files into an event table, and split events into valid and quarantined partitions."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.events import EventLog
from rowtide.sinks.tables import StoredTable
from rowtide.sources import log_files
from rowtide.workspace import scratch_scope


class ScannedLogs(NamedTuple):
    """The ``events`` read from a log folder with their raw bytes, and the validation results for its ``files``."""

    events: DataFrame
    files: DataFrame


class ValidatedEvents(NamedTuple):
    """Deduplicated events with raw bytes: valid ones in ``sound``, the rest in ``quarantine`` with their ``fault``."""

    sound: DataFrame
    quarantine: DataFrame


@scratch_scope()
def scan_log_folder(spark: SparkSession, log_folder: str, folder: str) -> ScannedLogs:
    """Store the events and end-of-file records from the latest copy of each file in ``log_folder``, in one pass."""
    rows = log_files.split_into_events(
        log_files.read_latest_log_files(spark, log_folder), with_ends=True
    )
    table = StoredTable(spark, folder, partition_by=["part"])
    table.replace(
        rows.selectExpr("*", "if(file_end IS NULL, 'events', 'files') AS part")
    )
    events, file_ends = (
        table.read().where(f"part = '{partition}'") for partition in ("events", "files")
    )
    return ScannedLogs(
        events.drop("file_end", "part"), log_files.validate_from_file_ends(file_ends)
    )


@scratch_scope()
def isolate_faults(events: DataFrame, folder: str) -> ValidatedEvents:
    """Write valid and invalid events to separate partitions under ``folder`` in one pass.

    Malformed event bytes never fail the job.
    """
    table = StoredTable(events.sparkSession, folder, partition_by=["part"])
    partition_expr = "if(fault IS NULL, 'sound', 'quarantine') AS part"
    table.replace(
        EventLog.of(events)
        .checked()
        .rows.selectExpr(*events.columns, "event_type", "fault", partition_expr)
    )
    stored = table.read()
    return ValidatedEvents(
        stored.where("part = 'sound'").drop("fault", "part"),
        stored.where("part = 'quarantine'").drop("part"),
    )
