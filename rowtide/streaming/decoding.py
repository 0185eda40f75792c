"""Stateful decoding of a stream of log events, using context from earlier batches and runs.

A context table stores the key of every event seen, plus the bytes of valid format events and table maps.
The context a micro-batch may need is prepended to it, and the result goes through the batch decoder. This keeps
streaming and batch results consistent, and skewed files are split in both modes.

A batch reads context for its own files only. While a file's events arrive in order, only the ``is_latest`` rows
are needed. When an event arrives at or before the highest position seen, the file's full history is read to
distinguish duplicates from late events and to find the table map that was active at that position.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from rowtide.codes import EventType
from rowtide.operators.events import QUARANTINE_SCHEMA, EventLog
from rowtide.operators.lookups import FileSet, unseen
from rowtide.operators.payloads import has_event_type, with_declared_map
from rowtide.schemas import EVENT_KEY, EVENT_KEY_SCHEMA, FILE
from rowtide.sinks.tables import StoredTable
from rowtide.streaming.batches import BatchHandler, start_foreach_batch
from rowtide.workspace import materialize, run_concurrently

_CONTEXT_SCHEMA = f"{EVENT_KEY_SCHEMA}, is_latest boolean, event_bytes binary"


def decode_stream(
    events: DataFrame, handle: Callable[[EventLog, str], None], folder: str, **trigger
) -> StreamingQuery:
    """Call ``handle`` for each micro-batch with an event log that outputs only new events, and the batch label.

    Events are deduplicated by key, however late they arrive. Each is decoded with the formats and table maps
    received so far, so an event that arrives before its own gets the fault ``no_format`` or ``no_table_map``, or
    is decoded with a stale map for its table id; ``recovery`` handles both cases. A failed batch is replayed
    unchanged.
    """
    context = open_context_table(events.sparkSession, folder)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        log = EventLog.of(materialize(batch_df))
        if context.exists():
            log = _prepare_batch(log, context.read(without=label))
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: context.append(extract_context(log), label),
                lambda: handle(log, label),
            ],
        )

    return start_foreach_batch(events, process_batch, folder, "events", **trigger)


def on_events(
    events: DataFrame, hook: BatchHandler, folder: str, **trigger
) -> StreamingQuery:
    """Call ``hook`` with each micro-batch's valid events (see ``EventLog.decoded``) and the batch label.

    Invalid events are written to ``<folder>/quarantine``. If the hook raises, the query stops and
    ``awaitTermination`` raises with the hook's message. A restart replays the same events with the same label.
    """
    quarantine = StoredTable(
        events.sparkSession, f"{folder}/quarantine", QUARANTINE_SCHEMA
    )

    def route_events(log: EventLog, label: str) -> None:
        decoded_df = materialize(log.decoded().drop("carried"))
        quarantine.append(decoded_df.where("fault IS NOT NULL"), label)
        hook(decoded_df.where("fault IS NULL").drop("fault"), label)

    return decode_stream(events, route_events, folder, **trigger)


def open_context_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the table of event keys, formats and table maps seen by the stream in ``folder``."""
    return StoredTable(
        spark, f"{folder}/known", _CONTEXT_SCHEMA, cluster_by=["is_latest", "log_file"]
    )


def with_context(log: EventLog, context_df: DataFrame) -> EventLog:
    """Add the formats and table maps from ``context_df`` to the log for decoding, excluding them from its output."""
    metadata_df = context_df.where("event_bytes IS NOT NULL").selectExpr(
        *EVENT_KEY, "event_bytes", "true AS carried"
    )
    return log.with_events(
        log.events.unionByName(metadata_df, allowMissingColumns=True),
        wanted="carried IS NULL",
    )


def extract_context(log: EventLog) -> DataFrame:
    """Return the context rows to persist for later batches.

    Every format is marked ``is_latest``, because each table map is decoded with the format that preceded it.
    """
    metadata_bytes = expr(
        f"if({has_event_type(EventType.FORMAT, EventType.TABLE_MAP)}, event_bytes, NULL)"
    )
    return (
        log.with_events(log.events.withColumn("event_bytes", metadata_bytes))
        .with_formats()
        .transform(lambda events: with_declared_map(events.where(log.wanted)))
        .transform(
            lambda events: events.selectExpr(
                "*", "if(declared_map IS NULL, -1, table_id) AS slot"
            )
        )
        .scan(after={"next_pos": "start_pos"}, within=["slot"])
        .rows.selectExpr(
            *EVENT_KEY,
            "next_pos IS NULL OR declared_format IS NOT NULL AS is_latest",
            "if(declared_format IS NULL AND slot < 0, NULL, event_bytes) AS event_bytes",
        )
        .sortWithinPartitions("is_latest", "log_file")
    )


def _prepare_batch(log: EventLog, context_df: DataFrame) -> EventLog:
    """Drop previously seen events from a batch and add the decoding context for its files."""
    batch_context = FileSet(log.files).restrict(context_df.where("is_latest = true"))
    new_events = log.events
    positions = batch_context.selectExpr(*FILE, "start_pos AS seen").unionByName(
        new_events.select(*EVENT_KEY), allowMissingColumns=True
    )
    overlapping_files = FileSet(
        positions.groupBy(*FILE)
        .agg(expr("min(start_pos) <= max(seen) AS behind"))
        .where("behind")
    )
    if overlapping_files:
        history_df = overlapping_files.restrict(context_df)
        batch_context = batch_context.union(history_df.where("is_latest = false"))
        new_events = unseen(new_events, history_df, EVENT_KEY)
    return with_context(log.with_events(new_events), batch_context)
