"""Streaming queries that keep receivers, change tables and replicas up to date."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from rowtide.jobs.change_tables import ChangeTable
from rowtide.jobs.forwarder import Forwarder
from rowtide.jobs.replicas import Replica
from rowtide.operators.events import EventLog
from rowtide.operators.rule_sets import RuleSet
from rowtide.sinks.tables import StoredTable
from rowtide.sources.log_files import LISTING_SCHEMA
from rowtide.streaming.batches import BatchHandler, start_foreach_batch
from rowtide.streaming.decoding import decode_stream


def forward_stream(
    events: DataFrame,
    forwarder: Forwarder,
    reload_rules: Callable[[], RuleSet] | None = None,
    **trigger,
) -> StreamingQuery:
    """Forward events as they arrive. An incomplete micro-batch may be resent after a restart; a completed one is not.

    ``reload_rules``, such as ``ConfigHistory.rules``, is called to refresh the rules before each micro-batch. In a
    long-running stream, requests for a failing receiver are deferred to later batches instead of blocking them.
    """

    def forward_batch(log: EventLog, label: str) -> None:
        if reload_rules is not None:
            forwarder.rules = reload_rules()
        forwarder.forward(log, label, may_hold=_is_long_running(trigger))

    return decode_stream(events, forward_batch, forwarder.folder, **trigger)


def forward_log_files(
    files: DataFrame, forwarder: Forwarder, **trigger
) -> StreamingQuery:
    """Forward new or growing files from ``stream_log_files``. Each event is sent from its first valid copy."""
    forward_batch = partial(forwarder.forward_files, may_hold=_is_long_running(trigger))
    return _start_new_files_stream(files, forward_batch, forwarder.folder, **trigger)


def follow_events(events: DataFrame, table: ChangeTable, **trigger) -> StreamingQuery:
    """Append the changes from an event stream to a change table, with exactly-once semantics."""
    return decode_stream(events, table.add_events, table.folder, **trigger)


def follow_log_files(files: DataFrame, table: ChangeTable, **trigger) -> StreamingQuery:
    """Ingest files from ``stream_log_files`` into a change table. A longer copy of a file adds only new changes."""
    return _start_new_files_stream(files, table.add_files, table.folder, **trigger)


def follow_changes(changes: DataFrame, replica: Replica, **trigger) -> StreamingQuery:
    """Merge a stream of parsed changes into a replica, handling late, duplicate and out-of-order changes."""
    return start_foreach_batch(
        changes, replica.merge, replica.folder, "changes", **trigger
    )


def _start_new_files_stream(
    listings: DataFrame, handler: BatchHandler, folder: str, **trigger
) -> StreamingQuery:
    """Pass files with a new (path, size) to ``handler``. They are recorded first, so a retry gets the same files."""
    seen_files = StoredTable(
        listings.sparkSession, f"{folder}/landed", f"{LISTING_SCHEMA}, label string"
    )

    def process_new_files(listing: DataFrame, label: str) -> None:
        new_files = listing.join(seen_files.read(), ["path", "file_size"], "left_anti")
        seen_files.append(new_files.withColumn("label", lit(label)), label)
        batch_files = (
            seen_files.read([label]).where(col("label") == label).drop("label")
        )
        if not batch_files.isEmpty():
            handler(batch_files, label)

    return start_foreach_batch(listings, process_new_files, folder, "files", **trigger)


def _is_long_running(trigger: dict) -> bool:
    return not (trigger.get("availableNow") or trigger.get("once"))
