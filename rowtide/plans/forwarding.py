"""Queries that forward changes through a recording transport or analyze delivery history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowtide.config import DEFAULT_DEST
from rowtide.jobs.forwarder import Forwarder
from rowtide.jobs.redelivery import redeliver
from rowtide.operators import attempts, forecasts, offsets
from rowtide.operators.changes import bundle_changes
from rowtide.operators.rule_sets import FixedRules
from rowtide.operators.rules import with_unfiltered_bodies
from rowtide.schemas import EVENT_KEY
from rowtide.sinks.delivery import DeliverySink
from rowtide.sinks.posting import RetryPolicy
from rowtide.sinks.transports import RecordingTransport, ScriptedTransport
from rowtide.sources.tables import read_table
from rowtide.workspace import new_folder

FORWARDERS_START = datetime(2025, 3, 10)
TRAINING_START = datetime(2025, 3, 3)
TRAINING_END = datetime(2025, 3, 13)


def create_recording_forwarder(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> Forwarder:
    """Create a forwarder for all configurations that records requests instead of sending them."""
    configs = read_table(spark, data_dir, "forward_configs")
    return Forwarder.for_configs(
        configs, RecordingTransport(), folder or new_folder(spark, "forwarder")
    )


def read_recorded_requests(forwarder: Forwarder, *extra_columns: str) -> DataFrame:
    """Return the requests captured by a recording forwarder, plus any ``extra_columns`` from its receipts."""
    return forwarder.delivery.recorded().select(
        "config_id", *EVENT_KEY, *extra_columns, "dest", "body"
    )


def forward_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the captured events for all configurations and return the recorded requests."""
    forwarder = create_recording_forwarder(spark, data_dir)
    forwarder.forward_events(read_table(spark, data_dir, "binlog_events"))
    return read_recorded_requests(forwarder)


def forward_from_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests sent when starting without a checkpoint from the log tails as of ``FORWARDERS_START``."""
    forwarder = create_recording_forwarder(spark, data_dir)
    tail_positions = offsets.get_tail_positions(
        read_table(spark, data_dir, "log_listings"), as_of=FORWARDERS_START
    )
    forwarder.forward_from(read_table(spark, data_dir, "binlog_events"), tail_positions)
    return read_recorded_requests(forwarder)


def forward_unfiltered(
    spark: SparkSession, data_dir: str, dest: str = DEFAULT_DEST
) -> DataFrame:
    """Forward every change from every source to ``dest`` without rules and return the recorded requests."""
    forwarder = Forwarder(
        spark,
        FixedRules(dest=dest),
        RecordingTransport(),
        new_folder(spark, "forwarder"),
    )
    forwarder.forward_events(read_table(spark, data_dir, "binlog_events"))
    return forwarder.delivery.recorded().select(*EVENT_KEY, "record_count", "body")


def http_batches(
    spark: SparkSession, data_dir: str, dest: str = DEFAULT_DEST
) -> DataFrame:
    """Simulate delivery with up to three attempts per event, replaying the recorded response statuses."""
    retry = RetryPolicy(tries=3, pause_seconds=0.05)
    statuses = attempts.get_first_statuses(
        read_table(spark, data_dir, "post_attempts"), retry.tries
    )
    events = bundle_changes(read_table(spark, data_dir, "row_changes")).join(
        statuses, list(EVENT_KEY), "left"
    )
    requests = with_unfiltered_bodies(events).selectExpr(
        *EVENT_KEY, "body", "statuses AS context"
    )
    delivery = DeliverySink(
        spark, new_folder(spark, "delivery"), ScriptedTransport(), retry
    )
    delivery.send(requests.withColumn("dest", lit(dest)))
    return delivery.recorded().select(
        *EVENT_KEY, "body", "tries", "last_status", "delivered"
    )


def http_records(
    spark: SparkSession, data_dir: str, dest: str = DEFAULT_DEST
) -> DataFrame:
    """Return the requests that bootstrap a receiver from the accounts dump, one JSON object per row."""
    key_columns = ["source_id", "account_id"]
    delivery = DeliverySink(spark, new_folder(spark, "delivery"), RecordingTransport())
    delivery.send_rows(
        read_table(spark, data_dir, "account_dump").distinct(), dest, key_columns
    )
    return delivery.recorded().select(*key_columns, "body")


def redeliver_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliver events that were never posted successfully and return the recorded requests."""
    delivery = DeliverySink(spark, new_folder(spark, "delivery"), RecordingTransport())
    redeliver(
        read_table(spark, data_dir, "row_changes"),
        read_table(spark, data_dir, "post_attempts"),
        delivery,
    )
    return delivery.recorded().select(
        *EVENT_KEY, "send_no", "dest", "body", "earlier_attempts"
    )


def delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event as lost, failed, delivered or delivered more than once."""
    return attempts.reconcile(
        read_table(spark, data_dir, "row_changes"),
        read_table(spark, data_dir, "post_attempts"),
    )


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each source's forwarder must resume to avoid data loss, which also determines log retention."""
    changes, post_attempts = (
        read_table(spark, data_dir, name) for name in ("row_changes", "post_attempts")
    )
    return attempts.find_resume_points(changes, post_attempts)


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which every request to a receiver was rejected or got no response."""
    return attempts.find_outages(read_table(spark, data_dir, "post_attempts"))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four days of hourly request volume per database from the previous ten days."""
    changes = read_table(spark, data_dir, "row_changes")
    return forecasts.forecast_volume(
        changes, TRAINING_START, training_hours=240, horizon_hours=96
    )


def post_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted failure risk and actual outcome of each POST after the training period."""
    return forecasts.predict_failure_risk(
        read_table(spark, data_dir, "post_attempts"), TRAINING_END
    )
