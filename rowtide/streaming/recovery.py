"""Reprocessing of events that a stream quarantined because they arrived before their format event or table map.

The quarantine holds their raw bytes, and the missing metadata is added to the stream's context table when it
arrives, so they can be decoded without the source log. Recovery writes to the stream's tables, which do not
support concurrent writers: run it only while the stream is stopped.

Events that happen to match an earlier map of their table id are not quarantined; use ``find_stale_map_events``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from rowtide.jobs.change_tables import ChangeTable
from rowtide.jobs.forwarder import Forwarder
from rowtide.operators.events import (
    DEFAULT_FILE_BUCKET_BYTES,
    EventLog,
    with_received_at,
)
from rowtide.operators.lookups import FileSet, Lookup, unseen
from rowtide.operators.ordered import OrderedGroups
from rowtide.schemas import EVENT_KEY, EVENT_KEY_SCHEMA, FILE
from rowtide.sinks.tables import StoredTable
from rowtide.streaming.decoding import extract_context, open_context_table, with_context
from rowtide.workspace import materialize, scratch_scope

# Faults that a late-arriving format event or table map can resolve. The last two occur when a stale one was used.
_IS_CONTEXT_FAULT = (
    "fault IN ('no_format', 'no_table_map', 'unsupported_type', 'bad_payload')"
)
_TABLE_ID_KEY = [*FILE, "table_id"]
_RECOVERED_SCHEMA = (
    f"{EVENT_KEY_SCHEMA}, received_at timestamp_ntz, event_bytes binary, run int"
)


def recover_requests(forwarder: Forwarder) -> int:
    """Forward quarantined events that are now decodable, after all previously sent events. Return the event count."""
    return QuarantineRecovery(forwarder.spark, forwarder.folder).run(
        forwarder.quarantine.read(), forwarder.forward
    )


def recover_changes(table: ChangeTable) -> int:
    """Store the changes from quarantined events that are now decodable. Return the event count."""
    return QuarantineRecovery(table.spark, table.folder).run(
        table.quarantine(), table.add_missing
    )


def find_stale_map_events(table: ChangeTable) -> DataFrame:
    """Return streamed events decoded with a stale table map because a map with a different layout arrived late.

    Each row has the event key, the ``map_pos`` used and the ``right_map_pos``. ``read_as`` and ``meant_as`` hold
    the names, types and metadata of those two maps. Read-only, so it is safe to call while the stream is running.
    """
    table_maps = _get_maps_for_reused_table_ids(
        open_context_table(table.spark, table.folder).read()
    )
    streamed_changes = (
        table.changes().where("file_id IS NULL").select(*EVENT_KEY, "map_pos")
    )
    events = Lookup(
        table_maps.withColumnRenamed("layout", "read_as"), [*FILE, "map_pos"]
    ).join(streamed_changes)
    map_events = table_maps.selectExpr(
        *_TABLE_ID_KEY, "map_pos AS start_pos", "struct(map_pos, layout) AS declared"
    )
    events_and_maps = materialize(
        events.unionByName(map_events, allowMissingColumns=True)
    )
    ordered_groups = OrderedGroups.split_if_hot(
        events_and_maps,
        _TABLE_ID_KEY,
        ["start_pos"],
        [f"start_pos DIV {DEFAULT_FILE_BUCKET_BYTES}"],
    )
    return (
        ordered_groups.scan(before={"own": "declared"})
        .rows.where("read_as != own.layout")
        .selectExpr(
            *EVENT_KEY,
            "map_pos",
            "own.map_pos AS right_map_pos",
            "read_as",
            "own.layout AS meant_as",
        )
    )


class QuarantineRecovery:
    """Recovers events for the stream in ``folder`` and tracks them in ``recovered``. The quarantine is not modified."""

    def __init__(self, spark: SparkSession, folder: str):
        self.context = open_context_table(spark, folder)
        self.recovered = StoredTable(spark, f"{folder}/recovered", _RECOVERED_SCHEMA)

    def outstanding(self, quarantine: DataFrame) -> DataFrame:
        """Return the quarantined events that no run has recovered yet."""
        return unseen(quarantine, self.recovered.read(), EVENT_KEY)

    @scratch_scope()
    def run(
        self, quarantine: DataFrame, handler: Callable[[EventLog, str], None]
    ) -> int:
        """Pass the events that are now valid to ``handler``, as the stream would, and return their count.

        Each event is recovered once. Events are recorded before they are processed, so the next call resumes a
        failed run with the same events and label.
        """
        last_run = self.recovered.read().agg(F.max("run")).first()[0] or 0
        resumed_count = (
            self._hand_over(last_run, handler)
            if last_run and not self.context.holds(_format_run_label(last_run))
            else 0
        )
        pending = self.outstanding(quarantine.where(_IS_CONTEXT_FAULT)).dropDuplicates(
            list(EVENT_KEY)
        )
        pending = materialize(
            with_received_at(pending)
            .withColumn("run", lit(last_run + 1))
            .to(self.recovered.schema)
        )
        if pending.isEmpty():
            return resumed_count
        valid_events = materialize(
            self._in_context(pending)
            .checked()
            .rows.where("fault IS NULL")
            .select(*pending.columns)
        )
        if valid_events.isEmpty():
            return resumed_count
        self.recovered.append(valid_events, _format_run_label(last_run + 1))
        return resumed_count + self._hand_over(last_run + 1, handler)

    def _hand_over(self, run_id: int, handler: Callable[[EventLog, str], None]) -> int:
        """Process a run's events. Their table maps are appended to the context last, which marks the run complete."""
        events = (
            self.recovered.read([_format_run_label(run_id)])
            .where(col("run") == run_id)
            .drop("run")
        )
        log = self._in_context(events)
        handler(log, _format_run_label(run_id))
        self.context.append(extract_context(log), _format_run_label(run_id))
        return events.count()

    def _in_context(self, events: DataFrame) -> EventLog:
        context_df = FileSet(events).restrict(self.context.read())
        log = EventLog.of(
            events.select(*EVENT_KEY).union(context_df.select(*EVENT_KEY))
        )
        return with_context(log.with_events(events), context_df)


def _get_maps_for_reused_table_ids(context_df: DataFrame) -> DataFrame:
    """Materialize a stream's table maps for the table ids that have more than one ``layout`` within a file."""
    context_log = EventLog.of(
        context_df.where("event_bytes IS NOT NULL").select(*EVENT_KEY, "event_bytes")
    )
    layout_expr = "struct(db_name, table_name, types, metadata) AS layout"
    table_maps = materialize(
        context_log.table_maps().rows.selectExpr(*_TABLE_ID_KEY, "map_pos", layout_expr)
    )
    reused_ids = (
        table_maps.groupBy(_TABLE_ID_KEY)
        .agg(expr("min(layout) != max(layout) AS reused"))
        .where("reused")
    )
    return materialize(
        Lookup(materialize(reused_ids), _TABLE_ID_KEY, spread_by="map_pos").join(
            table_maps, "left_semi"
        )
    )


def _format_run_label(run_id: int) -> str:
    return f"recovery-{run_id}"
