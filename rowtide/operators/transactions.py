"""Summarize binlog transactions and group the tables that they modify together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr

from rowtide.codes import EventType
from rowtide.operators.events import EventLog
from rowtide.operators.graphs import with_connected_components
from rowtide.operators.payloads import with_statement
from rowtide.schemas import TABLE_KEY
from rowtide.workspace import materialize

# Transaction outcome for a valid event; null if the event does not end a transaction.
OUTCOME_EXPR = f"""CASE
    WHEN event_type = {EventType.COMMIT} OR statement.sql_text = 'COMMIT' THEN 'committed'
    WHEN statement.sql_text = 'ROLLBACK' THEN 'rolled_back' END"""


def summarize_transactions(log: EventLog) -> DataFrame:
    """Return one row per BEGIN, with its ``outcome``, log positions, duration, change count and ``tables``.

    A transaction that is still open at the next BEGIN or at the end of its file is ``unfinished``.
    """
    is_begin = "statement.sql_text <=> 'BEGIN'"
    boundary_struct = (
        f"struct(start_pos, event_time, event_second, {is_begin} AS opens)"
    )

    def with_boundaries(events: DataFrame) -> DataFrame:
        valid_events = with_statement(
            events.where("fault IS NULL AND kind NOT IN ('format', 'table_map')")
        )
        boundary = f"if({is_begin} OR outcome IS NOT NULL, {boundary_struct}, NULL)"
        return valid_events.selectExpr(
            "*", f"{OUTCOME_EXPR} AS outcome", f"{boundary} AS boundary"
        )

    events = (
        log.checked(EventType.STATEMENT, EventType.COMMIT, *EventType.ROWS)
        .transform(with_boundaries)
        .scan(before={"previous": "boundary"})
        .rows.selectExpr("*", "if(boundary.opens, boundary, previous) AS opening")
        .where("opening.opens")
    )
    return (
        events.groupBy(*log.file_key, "opening")
        .agg(
            F.max("outcome").alias("outcome"),
            expr("max(if(outcome IS NULL, NULL, start_pos)) AS close_pos"),
            expr(
                "max(if(outcome IS NULL, NULL, event_second - opening.event_second)) AS span_seconds"
            ),
            expr("coalesce(sum(change_count), 0L) AS change_count"),
            expr(
                "collect_set(if(change_count > 0, struct(db_name, table_name), NULL)) AS tables"
            ),
        )
        .selectExpr(
            *(*log.file_key, "opening.start_pos", "opening.event_time AS began_at"),
            "coalesce(outcome, 'unfinished') AS outcome",
            *(
                "close_pos",
                "span_seconds",
                "change_count",
                "size(tables) AS table_count",
                "tables",
            ),
        )
    )


def find_table_groups(log: EventLog) -> DataFrame:
    """Group each source's tables into connected components, so that no committed transaction spans two groups.

    Each transaction adds an edge from every table to its first table, rather than between all pairs. Duplicate
    edges are aggregated before materializing, so the graph size is bounded by the catalog, not the log length.
    """
    edges = materialize(
        summarize_transactions(log)
        .where("outcome = 'committed'")
        .selectExpr("source_id", "array_min(tables) AS first", "tables")
        .selectExpr("source_id", "first", "inline(tables)")
        .groupBy(
            expr("struct(source_id, db_name, table_name) AS a"),
            expr("struct(source_id, first.db_name, first.table_name) AS b"),
        )
        .count()
    )
    tables = edges.groupBy(col("a").alias("node")).agg(
        F.sum("count").alias("transaction_count")
    )
    tables = materialize(
        with_connected_components(tables, edges.select("a", "b"))
    ).select("node.*", "*")
    groups = tables.groupBy("component").agg(
        F.min(concat_ws(".", *TABLE_KEY)).alias("group_name"),
        count("*").cast("int").alias("group_size"),
    )
    return tables.join(groups, "component").select(
        "source_id", *TABLE_KEY, "group_name", "group_size", "transaction_count"
    )
