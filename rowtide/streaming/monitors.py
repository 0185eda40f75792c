"""Small monitoring tables that track a capture's change rates and progress, updated after every micro-batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.positions import file_number
from rowtide.operators.events import EventLog
from rowtide.operators.lookups import FileSet, unseen
from rowtide.operators.payloads import with_statement
from rowtide.operators.profiles import compute_hourly_rates
from rowtide.operators.transactions import OUTCOME_EXPR
from rowtide.schemas import EVENT_KEY_SCHEMA, CHANGE_KEY, TABLE_KEY
from rowtide.sinks.tables import MergedTable, StoredTable
from rowtide.streaming.batches import start_foreach_batch
from rowtide.streaming.decoding import decode_stream
from rowtide.workspace import materialize, run_concurrently

_COUNT_COLUMNS = ("inserts", "updates", "deletes", "late_count")
_POSITION_TYPE = (
    "struct<file_no:bigint, start_pos:bigint, log_file:string, end_pos:bigint>"
)


class ChangeRates:
    """Hourly insert, update and delete counts per table. Changes are bucketed by event time, with no lateness limit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        schema = f"db_name string, table_name string, hour_start timestamp_ntz, {count_fields}"
        self._counts = MergedTable(spark, f"{folder}/counts", schema, _sum_per_hour)
        key_schema = f"{EVENT_KEY_SCHEMA}, row_idx int"
        self._counted = StoredTable(
            spark, f"{folder}/counted", key_schema, cluster_by=["log_file"]
        )

    def follow(self, changes: DataFrame, **trigger) -> StreamingQuery:
        """Count each parsed change in a stream exactly once, regardless of duplicates and arrival order.

        Counted keys are persisted, and each batch is deduplicated only against the keys from its own log files.
        """
        change_metadata = changes.select(
            *CHANGE_KEY, *TABLE_KEY, "op", "event_time", "received_at"
        )
        return start_foreach_batch(
            change_metadata, self._add, self.folder, "changes", **trigger
        )

    def counts(self) -> DataFrame:
        """Return the current counts, in the same format as ``profiles.compute_hourly_rates``."""
        return self._counts.merged()

    def _add(self, batch_df: DataFrame, label: str) -> None:
        new_changes = materialize(batch_df.distinct())
        if self._counted.exists():
            new_changes = unseen(
                new_changes,
                FileSet(new_changes).restrict(self._counted.read(without=label)),
                CHANGE_KEY,
            )
        writes = [
            partial(self._counts.merge, compute_hourly_rates(new_changes), label),
            partial(self._counted.append, new_changes, label),
        ]
        run_concurrently(batch_df.sparkSession, writes)


class ReadPositions:
    """Tracks each source's latest log position and the last transaction boundary that is safe to resume from."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = f"source_id bigint, last {_POSITION_TYPE}, safe {_POSITION_TYPE}"
        self._positions = MergedTable(
            spark, f"{folder}/positions", schema, _max_position_per_source
        )

    def follow(self, events: DataFrame, **trigger) -> StreamingQuery:
        """Track a stream of events. Positions advance monotonically, regardless of file arrival order."""
        return decode_stream(events, self._advance, self.folder, **trigger)

    def positions(self) -> DataFrame:
        """Return the end positions of each source's last complete event and last commit or rollback, if any."""
        return self._positions.merged().selectExpr(
            "source_id",
            *("last.log_file AS last_file", "last.end_pos AS last_pos"),
            *("safe.log_file AS safe_file", "safe.end_pos AS safe_pos"),
        )

    def _advance(self, log: EventLog, label: str) -> None:
        position_expr = f"struct({file_number()} AS file_no, start_pos, log_file, start_pos + event_size AS end_pos)"
        batch_positions = (
            with_statement(log.with_formats().rows)
            .where("is_whole")
            .selectExpr(
                "source_id",
                f"{position_expr} AS last",
                f"if({OUTCOME_EXPR} IS NULL, NULL, {position_expr}) AS safe",
            )
        )
        self._positions.merge(batch_positions, label)


def _sum_per_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*TABLE_KEY, "hour_start").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _max_position_per_source(positions: DataFrame) -> DataFrame:
    return positions.groupBy("source_id").agg(
        F.max("last").alias("last"), F.max("safe").alias("safe")
    )
