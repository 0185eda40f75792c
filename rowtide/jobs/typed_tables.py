"""Write typed change tables, using a schema supplied by the caller or inferred from the log."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, expr

from rowtide.codes import ColumnType as Type
from rowtide.functions.binary import byte_at
from rowtide.functions.names import QUARANTINE_FOLDER, table_folder
from rowtide.functions.sql import Sql, is_in, bind
from rowtide.operators.changes import explode_current_images, filter_by_table
from rowtide.operators.events import QUARANTINE_SCHEMA, EventLog
from rowtide.operators.layouts import layout_columns_expr
from rowtide.operators.typed import (
    INTEGER_TYPES,
    MAX_DECIMAL_DIGITS,
    TypedColumn,
    matches_layout,
    with_typed_columns,
)
from rowtide.schemas import EVENT_KEY, EVENT_KEY_SCHEMA, TABLE_KEY
from rowtide.sinks.tables import StoredTable
from rowtide.workspace import materialize, run_concurrently, scratch_scope

# Log column types by Spark type. DECIMAL is handled separately, and other unlisted types map to binary.
_LOG_TYPES_BY_SPARK_TYPE = {
    "tinyint": (Type.TINYINT,),
    "smallint": (Type.SMALLINT, Type.YEAR),
    "int": (Type.INT, Type.MEDIUMINT, Type.ENUM),
    "bigint": (Type.BIGINT, Type.SET),
    "float": (Type.FLOAT,),
    "double": (Type.DOUBLE,),
    "date": Type.DATES,
    "timestamp_ntz": Type.DATETIMES,
    "timestamp": Type.TIMESTAMPS,
    "interval day to second": Type.TIMES,
    "string": (*Type.STRINGS, Type.NULL),
}
_COUNTS_SCHEMA = "folder string, change_count bigint, value_counts array<bigint>"


class TypedChanges(NamedTuple):
    """One table's ``changes`` with typed columns, and the events sent to ``quarantine`` for a layout mismatch."""

    changes: DataFrame
    quarantine: DataFrame


@scratch_scope()
def load_typed_table(
    events: DataFrame,
    database: str,
    table: str,
    columns: Sequence[TypedColumn],
    folder: str,
) -> TypedChanges:
    """Store the current image of each change to one table as typed ``columns``, quarantining layout mismatches."""
    row_events = EventLog.of(events).row_events(
        narrow=lambda df: filter_by_table(df, database, table)
    )
    validated = row_events.withColumn(
        "fault", expr(f"if({matches_layout(columns)}, NULL, 'layout_mismatch')")
    )
    validated = validated.withColumn(
        "changes", expr("if(fault IS NULL, changes, NULL)")
    )
    partition_expr = f"if(fault IS NULL, 'changes', '{QUARANTINE_FOLDER}') AS part"
    rows = explode_current_images(
        validated,
        "fault",
        "if(fault IS NULL, NULL, event_bytes) AS event_bytes",
        partition_expr,
        keep_empty=True,
    )

    target = StoredTable(events.sparkSession, folder, partition_by=["part"])
    target.replace(
        with_typed_columns(
            rows.where("row_idx IS NOT NULL OR fault IS NOT NULL"),
            dict(enumerate(columns)),
        )
    )
    stored = target.read()
    return TypedChanges(
        stored.where("part = 'changes'").drop(
            *TABLE_KEY, "fault", "event_bytes", "part"
        ),
        stored.where(col("part") == QUARANTINE_FOLDER).select(
            *EVENT_KEY, "fault", "event_bytes"
        ),
    )


class TypedExport:
    """Export one change table per source table, with columns c0, c1, ... typed from the table maps.

    Each table has as many columns as its widest layout. Conflicting column types resolve to the widest type if
    all are integers, and to string otherwise. ``catalog`` lists the tables with their ``folder``, ``col_types``,
    and the ``change_count`` and ``value_counts`` metrics observed during the write.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        metadata_schema = "db_name string, table_name string, col_types array<string>"
        self.catalog = StoredTable(
            spark, f"{folder}/catalog", f"{metadata_schema}, {_COUNTS_SCHEMA}"
        )

    @scratch_scope()
    def export(self, events: DataFrame) -> None:
        """Overwrite the tables with the changes in ``events``, decoding the events only once."""
        decoded = EventLog.of(events).changes_and_faults()
        partition_expr = (
            f"if(fault IS NULL, {table_folder()}, '{QUARANTINE_FOLDER}') AS folder"
        )
        events_with_folder = decoded.selectExpr(
            *EVENT_KEY,
            *TABLE_KEY,
            "kind",
            "table_map",
            "changes",
            "fault",
            "event_bytes",
            partition_expr,
        )
        staged = materialize(
            events_with_folder.hint("rebalance", "folder"), partition_by=["folder"]
        )
        is_quarantined = col("folder") == QUARANTINE_FOLDER
        schemas = materialize(_infer_schemas(staged.where(~is_quarantined)))
        writes = [
            partial(self._write, staged, entry) for entry in schemas.toLocalIterator()
        ]
        *counts, _ = run_concurrently(
            self.spark,
            [*writes, partial(self.quarantine.replace, staged.where(is_quarantined))],
        )
        self.catalog.replace(
            schemas.join(self.spark.createDataFrame(counts, _COUNTS_SCHEMA), "folder")
        )

    def tables(self) -> dict[tuple[str, str], DataFrame]:
        """Return the exported tables, keyed by database and table name."""
        entries = self.catalog.read().toLocalIterator()
        return {
            (entry.db_name, entry.table_name): self._table(entry).read()
            for entry in entries
        }

    def column_counts(self) -> DataFrame:
        """Return each exported column's type and non-null count, along with its table's change count."""
        columns = self.catalog.read().selectExpr(
            "*", "posexplode(col_types) AS (col_idx, col_type)"
        )
        return columns.selectExpr(
            *TABLE_KEY,
            "col_idx",
            "col_type",
            "change_count",
            "value_counts[col_idx] AS value_count",
        )

    def _write(self, events: DataFrame, entry: Row) -> tuple[str, int, list[int]]:
        columns = {
            ordinal: TypedColumn(f"c{ordinal}", spark_type)
            for ordinal, spark_type in enumerate(entry.col_types)
        }
        changes = with_typed_columns(
            explode_current_images(events.where(col("folder") == entry.folder)), columns
        )
        observation = Observation()
        count_exprs = ", ".join(f"count(c{ordinal})" for ordinal in columns)
        self._table(entry).replace(
            changes.observe(
                observation,
                expr("count(*) AS n"),
                expr(f"array({count_exprs}) AS each"),
            )
        )
        return entry.folder, observation.get["n"], observation.get["each"]

    def _table(self, entry: Row) -> StoredTable:
        columns = ", ".join(
            f"c{ordinal} {spark_type}"
            for ordinal, spark_type in enumerate(entry.col_types)
        )
        schema = f"{EVENT_KEY_SCHEMA}, row_idx int, op string, {columns}"
        return StoredTable(self.spark, f"{self.folder}/tables/{entry.folder}", schema)


def _infer_schemas(row_events: DataFrame) -> DataFrame:
    """Return one row per source table with each column's Spark type, merged across all of the table's layouts."""
    layout_expr = (
        "struct(table_map.types, table_map.metadata, table_map.nullable) AS layout"
    )
    integer_types = f"array({', '.join(map(repr, INTEGER_TYPES))})"
    common_type = f"""CASE
        WHEN size(kinds) = 1 THEN kinds[0]
        WHEN size(array_except(kinds, {integer_types})) = 0 THEN element_at(array_intersect({integer_types}, kinds), -1)
        ELSE 'string' END"""
    return (
        row_events.selectExpr(*TABLE_KEY, "folder", layout_expr)
        .distinct()
        .selectExpr(
            "*", f"posexplode({layout_columns_expr('layout')}) AS (col_idx, column)"
        )
        .groupBy(*TABLE_KEY, "folder", "col_idx")
        .agg(expr(f"collect_set({_spark_type('column')}) AS kinds"))
        .groupBy(*TABLE_KEY, "folder")
        .agg(
            expr(
                f"sort_array(collect_list(struct(col_idx, {common_type} AS kind))).kind AS col_types"
            )
        )
    )


def _spark_type(column: Sql) -> Sql:
    """Build an expression for the Spark type name of a column from ``layouts.layout_columns_expr``."""
    first_byte, second_byte = (
        byte_at(f"{column}.metadata", offset) for offset in (0, 1)
    )
    is_enum_or_set = f"{column}.type_code = {Type.CHAR} AND {is_in(first_byte, (Type.ENUM, Type.SET))}"
    type_code = f"if({is_enum_or_set}, {first_byte}, {column}.type_code)"
    when_clauses = " ".join(
        f"WHEN {is_in('code', codes)} THEN '{spark_type}'"
        for spark_type, codes in _LOG_TYPES_BY_SPARK_TYPE.items()
    )
    case_expr = f"""CASE {when_clauses}
        WHEN code != {Type.DECIMAL} THEN 'binary'
        WHEN {first_byte} > {MAX_DECIMAL_DIGITS} OR {first_byte} < greatest({second_byte}, 1) THEN 'string'
        ELSE concat('decimal(', {first_byte}, ',', {second_byte}, ')') END"""
    return bind("code", type_code, case_expr)
