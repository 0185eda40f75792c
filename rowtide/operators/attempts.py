"""Analysis of HTTP delivery attempts: delivered events, pending events and receiver outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    row_number,
    struct,
    when,
)

from rowtide.config import DEFAULT_DEST
from rowtide.functions import times
from rowtide.functions.positions import EVENT_POSITION
from rowtide.operators.changes import bundle_changes
from rowtide.operators.lookups import Lookup
from rowtide.operators.ordered import OrderedGroups, group_by_source
from rowtide.operators.rules import with_unfiltered_bodies
from rowtide.schemas import EVENT_KEY, CHANGE_KEY
from rowtide.workspace import materialize

# Only status 200 counts as a success; 202, 204 and a missing response do not.
SUCCEEDED = "(http_status <=> 200)"
# Bucket a receiver's attempts by day and then by minute, since its request rate bounds the rows per minute.
POST_TIME_BUCKETS = (
    "date(posted_at)",
    f"{times.epoch_hour('posted_at')} * 60 + minute(posted_at)",
)


def count_attempts(attempts: DataFrame) -> DataFrame:
    """Count ``attempts`` and ``successes`` per event, and find the time of the first success."""
    return attempts.groupBy(*EVENT_KEY).agg(
        count("*").alias("attempts"),
        expr(f"count_if({SUCCEEDED}) AS successes"),
        expr(f"min(if({SUCCEEDED}, posted_at, NULL)) AS delivered_at"),
    )


def reconcile(changes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return every logged or posted event with its counts and delivery ``outcome``."""
    logged_events = (
        changes.select(*CHANGE_KEY)
        .distinct()
        .groupBy(*EVENT_KEY)
        .agg(count("*").alias("change_count"))
    )
    count_columns = ["change_count", "attempts", "successes"]
    outcome_expr = """CASE
        WHEN change_count = 0 THEN 'unknown_event'
        WHEN attempts = 0 THEN 'never_sent'
        WHEN successes = 0 THEN 'failed'
        WHEN successes = 1 THEN 'delivered'
        ELSE 'repeated' END"""
    events = logged_events.join(
        count_attempts(attempts), list(EVENT_KEY), "full"
    ).fillna(0, count_columns)
    return events.selectExpr(
        *EVENT_KEY, *count_columns, f"{outcome_expr} AS outcome", "delivered_at"
    )


def find_resume_points(changes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each source's total and pending event counts, and the position of its first pending event, if any.

    A forwarder can resume from that position without data loss, so the log before it is no longer needed.
    """
    first_pending_expr = f"min_by(struct(log_file, start_pos), if(successes = 0, {EVENT_POSITION}, NULL)) AS first"
    return (
        reconcile(changes, attempts)
        .where("change_count > 0")
        .groupBy("source_id")
        .agg(
            count("*").alias("event_count"),
            expr("count_if(successes = 0) AS owed_count"),
            expr(first_pending_expr),
        )
        .selectExpr(
            "* EXCEPT (first)",
            "first.log_file AS resume_file",
            "first.start_pos AS resume_pos",
        )
    )


def build_pending_requests(changes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Build a request for every undelivered logged event, numbered by ``send_no`` in its source's log order.

    Each request uses the destination of the source's latest attempt, falling back to the default destination.
    """
    pending = reconcile(changes, attempts).where("change_count > 0 AND successes = 0")
    pending = materialize(
        pending.selectExpr(
            *EVENT_KEY, "attempts AS earlier_attempts", f"{EVENT_POSITION} AS place"
        )
    )
    numbered = group_by_source(pending).scan(totals={"send_no": "1"}).rows
    events = bundle_changes(
        Lookup(pending.select(*EVENT_KEY), EVENT_KEY).prefilter(changes)
    ).join(numbered, list(EVENT_KEY))
    latest_dests = attempts.groupBy("source_id").agg(
        expr("max_by(dest, struct(posted_at, attempt_id)) AS dest")
    )
    return (
        Lookup(materialize(latest_dests), ["source_id"])
        .join(with_unfiltered_bodies(events), "left")
        .fillna({"dest": DEFAULT_DEST})
        .select(*EVENT_KEY, "send_no", "dest", "body", "earlier_attempts")
    )


def get_first_statuses(attempts: DataFrame, limit: int) -> DataFrame:
    """Return the HTTP ``statuses`` of each event's first ``limit`` attempts, in order. Null means no response."""
    attempt_number = row_number().over(
        Window.partitionBy(*EVENT_KEY).orderBy("posted_at", "attempt_id")
    )
    return (
        attempts.withColumn("turn", attempt_number)
        .where(col("turn") <= limit)
        .groupBy(*EVENT_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(turn, http_status))).http_status AS statuses"
            )
        )
    )


def find_outages(attempts: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find runs of at least ``min_failures`` consecutive failures per destination, with their recovery times."""
    ordered_attempts = OrderedGroups.all_split(
        attempts, ["dest"], ["posted_at", "attempt_id"], POST_TIME_BUCKETS
    )
    # Gaps and islands: a run's id is the number of preceding successes, so it includes the success that ends it.
    runs = (
        ordered_attempts.scan(
            before={"follows_success": SUCCEEDED},
            totals={"successes": f"int({SUCCEEDED})"},
        )
        .rows.selectExpr(
            "*", f"NOT {SUCCEEDED} AS failed", f"successes - int({SUCCEEDED}) AS run"
        )
        .where("failed OR NOT follows_success")
    )
    return (
        runs.groupBy("dest", "run")
        .agg(
            expr("min(struct(posted_at, attempt_id)) AS first"),
            expr("max(if(failed, posted_at, NULL)) AS ended_at"),
            count_if("failed").alias("failures"),
            count_distinct(when(col("failed"), struct(*EVENT_KEY))).alias(
                "event_count"
            ),
            expr("max(if(failed, NULL, posted_at)) AS recovered_at"),
        )
        .where(col("failures") >= min_failures)
        .selectExpr(
            *(
                "dest",
                "first.attempt_id AS first_attempt_id",
                "first.posted_at AS started_at",
            ),
            *("ended_at", "failures", "event_count", "recovered_at"),
        )
    )
