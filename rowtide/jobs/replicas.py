"""Replicas of the source tables, kept up to date by merging changes into them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rowtide.functions.positions import POSITION_TYPE, log_position
from rowtide.functions.sql import quoted
from rowtide.operators import history, replay
from rowtide.operators.changes import filter_by_table
from rowtide.operators.typed import TypedColumn, normalize_cells
from rowtide.sinks.tables import MergedTable, StoredTable
from rowtide.workspace import scratch_scope

_ROW_KEY = ["source_id", "row_id"]


class Replica:
    """The current state of every logged row across all source tables.

    Merges are idempotent and order-independent. To support this, a deleted row is kept as a tombstone outside
    the live partition, which prevents an older change from restoring it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = f"{replay.STATE_SCHEMA}, is_live boolean"
        self._states = MergedTable(
            spark,
            f"{folder}/rows",
            schema,
            _get_latest_states,
            partition_by=["is_live"],
        )

    def merge(self, changes: DataFrame, label: str = "") -> None:
        """Merge parsed changes. Reruns are idempotent; a non-empty ``label`` only avoids repeating the work."""
        self._states.merge(_with_live_flag(replay.to_row_states(changes)), label)

    def rows(self) -> DataFrame:
        """Return the live rows with their ``cells`` as JSON and the log position and time of their last change."""
        return replay.get_live_rows(self._states.merged().where("is_live"))


class TypedReplica:
    """A replica of one table with typed ``columns``, initialized from a dump. The first column is the primary key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str,
        table: str,
        columns: Sequence[TypedColumn],
    ):
        self.database = database
        self.table = table
        self.columns = columns
        fields = ", ".join(
            f"{quoted(column.name)}: {column.spark_type}" for column in columns
        )
        schema = f"source_id bigint, row_id bigint, place {POSITION_TYPE}, origin string, content struct<{fields}>"
        self._rows = MergedTable(spark, folder, schema, _get_latest_per_key)

    def start_from(self, dump: DataFrame) -> None:
        """Reinitialize from a text dump. Each row reflects the changes before its ``log_file`` and ``log_pos``.

        Values that cannot be cast to the column type, such as zero dates, become null.
        """
        cast_exprs = ", ".join(
            f"try_cast({quoted(c.name)} AS {c.spark_type}) AS {quoted(c.name)}"
            for c in self.columns
        )
        rows = dump.selectExpr(
            "source_id",
            f"bigint({quoted(self.columns[0].name)}) AS row_id",
            f"{log_position(position='log_pos', row_idx='-1')} AS place",
            "'dump' AS origin",
            f"struct({cast_exprs}) AS content",
        )
        self._rows.replace(_get_latest_per_key(rows))

    def merge(self, changes: DataFrame) -> None:
        """Apply changes newer than each row's stored log position and ignore the rest."""
        existing_rows = self._rows.merged().selectExpr(
            *_ROW_KEY, "place AS stored_place", "content AS stored"
        )
        value_exprs = []
        for ordinal, column in enumerate(self.columns):
            name = quoted(column.name)
            is_newer = f"get(cell_places, {ordinal}) > stored_place"
            keep_existing = (
                f"{ordinal} < array_size(cell_places) AND ({is_newer}) IS NOT TRUE"
            )
            incoming_value = column.value_of(f"get(image, {ordinal})")
            value_exprs.append(
                f"if(stored_place IS NOT NULL AND {keep_existing}, stored.{name}, {incoming_value}) AS {name}"
            )
        newer_states = (
            replay.merge_row_states(
                replay.to_row_states(
                    filter_by_table(changes, self.database, self.table)
                )
            )
            .join(existing_rows, _ROW_KEY, "left")
            .where("stored_place IS NULL OR place > stored_place")
            .withColumn(
                "image", expr(normalize_cells("image", dict(enumerate(self.columns))))
            )
        )
        content_expr = (
            f"if(image IS NULL, NULL, struct({', '.join(value_exprs)})) AS content"
        )
        self._rows.merge(
            newer_states.selectExpr(*_ROW_KEY, "place", "'log' AS origin", content_expr)
        )

    def rows(self) -> DataFrame:
        """Return the live rows with their ``origin``: ``dump`` if no change was applied, otherwise ``log``."""
        return (
            self._rows.merged()
            .where("content IS NOT NULL")
            .select("source_id", "content.*", "origin")
        )


@scratch_scope()
def write_history(changes: DataFrame, folder: str) -> DataFrame:
    """Write every version of every logged row to ``folder`` and return the stored table."""
    table = StoredTable(changes.sparkSession, folder)
    table.replace(history.versions(changes))
    return table.read()


def _with_live_flag(states: DataFrame) -> DataFrame:
    return states.selectExpr("*", "image IS NOT NULL AS is_live")


def _get_latest_states(states: DataFrame) -> DataFrame:
    return _with_live_flag(replay.merge_row_states(states))


def _get_latest_per_key(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy(*_ROW_KEY).agg(
        expr("max_by(struct(place, origin, content), place) AS newest")
    )
    return latest.select(*_ROW_KEY, "newest.*")
