"""Audits of captured logs: checksums, DDL statements and capture lag."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    percentile_approx,
    regexp_extract,
    upper,
)

from rowtide.codes import CHECKSUM_BYTES, EventType
from rowtide.functions import times
from rowtide.functions.binary import bytes_at, little_endian
from rowtide.operators.events import EventLog, filter_complete_events
from rowtide.schemas import EVENT_KEY, FILE

_DDL_VERBS = ("CREATE", "ALTER", "DROP", "RENAME", "TRUNCATE")
_FIRST_WORD = r"(?s)\A(?:\s|/\*.*?\*/)*+([A-Za-z]+)"
_QUANTILE_ACCURACY = 10_000


def checksums(events: DataFrame) -> DataFrame:
    """Count the complete events checked and the CRC mismatches per checksummed file, and locate the first mismatch.

    Checksums are computed before the shuffle, so only format events have their bytes shuffled.
    """
    checksum_offset = f"length(event_bytes) - {CHECKSUM_BYTES}"
    checked_events = (
        filter_complete_events(events)
        .selectExpr("*", f"{bytes_at('event_bytes', checksum_offset)} AS checksum")
        .selectExpr(
            *EVENT_KEY,
            f"crc32({bytes_at('event_bytes', 0, checksum_offset)}) != {little_endian('checksum', 0, CHECKSUM_BYTES)} AS is_bad",
            f"if(event_type = {EventType.FORMAT}, event_bytes, NULL) AS event_bytes",
        )
    )
    return (
        EventLog.of(events)
        .with_events(checked_events)
        .with_formats()
        .rows.where("declared_format.checksum_kind = 1 OR format.has_checksum")
        .groupBy(*FILE)
        .agg(
            count("*").alias("checked"),
            count_if("is_bad").alias("bad_count"),
            expr("min(if(is_bad, start_pos, NULL)) AS first_bad_pos"),
        )
    )


def find_ddl_statements(log: EventLog) -> DataFrame:
    """Return statements that start with CREATE, ALTER, DROP, RENAME or TRUNCATE, ignoring leading block comments."""
    verb = upper(regexp_extract("sql_text", _FIRST_WORD, 1))
    statements = (
        log.statements().withColumn("verb", verb).where(col("verb").isin(*_DDL_VERBS))
    )
    return statements.select(
        *EVENT_KEY, "event_time", "db_name", "verb", "error_code", "sql_text"
    )


def compute_capture_lags(
    events: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute approximate quantiles and the maximum of each source's capture lag, in microseconds.

    ``quantiles`` maps output column names to probabilities.
    """
    lag_expr = f"{times.epoch_micros('received_at')} - event_second * {times.SECOND}"
    quantile_columns = [
        col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return (
        filter_complete_events(events)
        .groupBy(*EVENT_KEY)
        .agg(expr(f"min({lag_expr}) AS lag"))
        .groupBy("source_id")
        .agg(
            count("*").alias("event_count"),
            percentile_approx(
                "lag", list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("estimates"),
            F.max("lag").alias("max_us"),
        )
        .select("source_id", "event_count", *quantile_columns, "max_us")
    )
