"""Queries that convert, name and profile the cells of parsed changes."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions import cells, records, times
from rowtide.operators import changes, profiles, typed
from rowtide.schemas import CHANGE_KEY
from rowtide.sources.tables import read_table


def cell_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each current cell to the text that is forwarded."""
    return _convert_current_cells(
        spark, data_dir, f"{cells.as_text('cell')} AS cell_text"
    )


def cell_longs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each current cell to the long used in integer comparisons."""
    return _convert_current_cells(
        spark, data_dir, f"{cells.as_long('cell')} AS cell_long"
    )


def cell_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each current cell to the double used in floating-point comparisons."""
    return _convert_current_cells(
        spark, data_dir, f"{cells.as_double('cell')} AS cell_double"
    )


def cell_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each current cell to the bytes used in blob comparisons, hex-encoded."""
    return _convert_current_cells(
        spark, data_dir, f"hex({cells.as_binary('cell')}) AS cell_hex"
    )


def cell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each current cell as a timestamp with microsecond precision."""
    timestamps = _convert_current_cells(
        spark, data_dir, f"{cells.as_timestamp('cell')} AS moment"
    )
    return timestamps.selectExpr(
        "* EXCEPT (moment)", f"{times.precise_text('moment')} AS cell_time"
    )


def json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each change as the JSON record sent to a receiver."""
    current_images = changes.with_current_image(
        read_table(spark, data_dir, "row_changes")
    )
    return current_images.selectExpr(
        *CHANGE_KEY,
        "op",
        f"to_json({records.record(records.texts('image'))}) AS record",
    )


def named_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each change as a JSON object keyed by column name."""
    catalog = read_table(spark, data_dir, "column_catalog")
    return typed.named_records(read_table(spark, data_dir, "row_changes"), catalog)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's columns by ordinal, to help with writing rules."""
    return profiles.profile_columns(read_table(spark, data_dir, "row_changes"))


def _convert_current_cells(
    spark: SparkSession, data_dir: str, conversion: str
) -> DataFrame:
    current_cells = changes.explode_current_cells(
        read_table(spark, data_dir, "row_changes")
    )
    return current_cells.selectExpr(
        *CHANGE_KEY, "col_idx", "cell.type_code", conversion
    )
