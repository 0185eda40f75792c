"""Batch and streaming readers for a capture's Parquet tables, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.schemas import EVENT_KEY_SCHEMA, CHANGES_SCHEMA, EVENTS_SCHEMA

SCHEMAS = {
    "binlog_events": EVENTS_SCHEMA,
    "binlog_files": "file_id bigint, source_id bigint, log_file string, landed_at timestamp_ntz, file_bytes binary",
    "row_changes": CHANGES_SCHEMA,
    "forward_configs": "config_id bigint, source_id bigint, config_text string",
    "named_configs": "config_id bigint, source_id bigint, config_text string",
    "config_versions": "version_id bigint, config_id bigint, valid_from timestamp_ntz, config_text string",
    "column_catalog": (
        "db_name string, table_name string, col_idx int, col_name string, col_type string, is_nullable boolean"
    ),
    "log_listings": "source_id bigint, polled_at timestamp_ntz, log_file string, file_size string",
    "replay_requests": (
        "request_id bigint, source_id bigint, from_file string, from_pos bigint, to_file string, to_pos bigint"
    ),
    "post_attempts": (
        f"attempt_id bigint, {EVENT_KEY_SCHEMA}, dest string, posted_at timestamp_ntz, http_status int, duration_ms int"
    ),
    "account_dump": (
        "source_id bigint, log_file string, log_pos bigint, account_id string, email string, nickname string, "
        "tier string, balance string, birth_date string, updated_at string, locale string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<data_dir>/<name>.parquet``. The schema is inferred if it is not in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_landing_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Recursively read the Parquet files currently under ``folder``, using the schema of table ``name``."""
    return (
        spark.read.schema(SCHEMAS[name])
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of ``read_landing_folder``. File age is ignored, so archived files can be backfilled."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        recursiveFileLookup=True, maxFileAge="365000d"
    )
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)
