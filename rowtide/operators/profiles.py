"""Log profiling: write activity per table, most frequently changed rows and column statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from rowtide.functions import times
from rowtide.functions.cells import as_text, is_null_or_absent
from rowtide.operators import changes as change_ops
from rowtide.operators.changes import ROW_ID
from rowtide.operators.events import EventLog
from rowtide.schemas import CHANGE_KEY, ROW_KEY, TABLE_KEY

OPS = ("insert", "update", "delete")

# Sketches keep the 2**14 smallest hashes: they are exact up to that many rows, and within about 1% beyond.
_SKETCH_BITS = 14


def aggregate_write_activity(event_log: EventLog) -> DataFrame:
    """Aggregate change counts by op, row event counts and event sizes per source, table and UTC day."""
    return (
        event_log.counted_row_events()
        .groupBy("source_id", *TABLE_KEY, expr("date(event_time) AS change_day"))
        .agg(
            *(expr(f"sum(if(kind = '{op}', change_count, 0)) AS {op}s") for op in OPS),
            count("*").alias("event_count"),
            F.sum("event_size").alias("log_bytes"),
            F.max("event_size").alias("largest_event"),
        )
    )


def compute_hourly_rates(
    distinct_changes: DataFrame, late_seconds: int = 600
) -> DataFrame:
    """Count changes by op per table and UTC hour, and those received over ``late_seconds`` after their event time."""
    hour_start = times.timestamp(f"{times.epoch_hour('event_time')} * {times.HOUR}")
    return distinct_changes.groupBy(
        *TABLE_KEY, expr(f"{hour_start} AS hour_start")
    ).agg(
        *(expr(f"count_if(op = '{op}') AS {op}s") for op in OPS),
        expr(
            f"count_if(received_at - event_time > INTERVAL {late_seconds} SECONDS) AS late_count"
        ),
    )


def find_hot_rows(changes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each table's ``top_n`` most frequently changed rows across all sources.

    Spark applies the rank limit in every task before the last shuffle, so no task receives all of a table's rows.
    """
    rank_window = Window.partitionBy(*TABLE_KEY).orderBy(
        desc("change_count"), "source_id", "row_id"
    )
    return (
        changes.selectExpr(*CHANGE_KEY, *TABLE_KEY, "event_time", f"{ROW_ID} AS row_id")
        .where("row_id IS NOT NULL")
        .distinct()
        .groupBy(*ROW_KEY)
        .agg(count("*").alias("change_count"), F.max("event_time").alias("last_time"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(*TABLE_KEY, "place", "source_id", "row_id", "change_count", "last_time")
    )


def profile_columns(changes: DataFrame) -> DataFrame:
    """Compute value, null and absent counts and text statistics per table, column ordinal and type."""
    text_expr = f"if({is_null_or_absent('cell')}, NULL, {as_text('cell')})"
    group_cols = [*TABLE_KEY, "col_idx", "type_code"]
    return (
        change_ops.explode_current_cells(changes)
        .selectExpr(
            *TABLE_KEY,
            "col_idx",
            "cell.type_code",
            "cell.present",
            f"{text_expr} AS text",
        )
        .groupBy(*group_cols, "present", "text")
        .count()
        .groupBy(*group_cols)
        .agg(
            expr("sum(if(text IS NOT NULL, count, 0)) AS value_count"),
            expr("sum(if(text IS NULL AND present, count, 0)) AS null_count"),
            expr("sum(if(present, 0, count)) AS absent_count"),
            count("text").alias("distinct_texts"),
            expr("sum(if(text = '', count, 0)) AS empty_count"),
            expr("bigint(max(octet_length(text))) AS max_bytes"),
        )
    )


def estimate_distinct_rows(changes: DataFrame) -> DataFrame:
    """Estimate the number of distinct rows changed in each table, per UTC day and for ``all`` days.

    Daily theta sketches are merged for the total, so the changes are read once and never shuffled. A
    sketch depends only on the set of input rows, so ordering and duplicates do not affect it.
    """
    keyed_changes = changes.where(f"{ROW_ID} IS NOT NULL")
    daily_sketches = keyed_changes.groupBy(
        *TABLE_KEY, expr("date(event_time) AS day")
    ).agg(
        expr(
            f"theta_sketch_agg(xxhash64(source_id, {ROW_ID}), {_SKETCH_BITS}) AS sketch"
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(array(string(day), 'all')) AS period")
        .groupBy(*TABLE_KEY, "period")
        .agg(
            expr(
                f"theta_sketch_estimate(theta_union_agg(sketch, {_SKETCH_BITS})) AS row_estimate"
            )
        )
    )
