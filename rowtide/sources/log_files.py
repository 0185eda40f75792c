"""Discover raw binary log files, split them into events and validate them.

The folder layout is ``<source_id>/<log_file>``. Where a file can land more than once, each copy is named
``<file_id>@<log_file>``, and a higher id means a later copy. Files can be any size, since tasks read them in
chunks. Functions that take ``files`` accept either a folder listing or a table with the columns ``file_id``,
``source_id``, ``log_file`` and ``file_bytes``.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, regexp_extract, when

from rowtide.functions.binary import utf8
from rowtide.operators import payloads
from rowtide.operators.events import EventLog
from rowtide.operators.lookups import Lookup
from rowtide.operators.ordered import SkewStats, OrderedGroups
from rowtide.schemas import FILE
from rowtide.sources import folders, framing
from rowtide.sources.framing import FILE_COPY_KEY
from rowtide.workspace import limit_arrow_batches, materialize

# Size in bytes of the chunks that tasks read files in. The session config overrides the default.
CHUNK_BYTES_CONF = "spark.rowtide.fileChunkBytes"
DEFAULT_CHUNK_BYTES = 4 * 2**20

_FILE_COPY_SCHEMA = "file_id bigint, source_id bigint, log_file string"
LISTING_SCHEMA = f"{_FILE_COPY_SCHEMA}, {folders.LISTING_SCHEMA}"
FILE_VALIDATION_SCHEMA = f"{_FILE_COPY_SCHEMA}, verdict string, event_count bigint, good_bytes bigint, spare_bytes bigint"

_PATH_PATTERN = r"/(-?[0-9]+)/(?:(-?[0-9]+)@)?([^/]*\.[0-9]+)\z"
_TYPICAL_EVENT_BYTES = 100
_MIN_TASK_BYTES, _MAX_TASK_BYTES = 2**18, 2**27


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under ``folder``. Invalid paths get a null ``source_id`` and the path as ``log_file``."""
    return _parse_listing_paths(folders.list_files(spark, folder))


def stream_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full ``read_log_files`` listing whenever it changes, for the jobs in ``streaming.followers``."""
    return _parse_listing_paths(folders.watch_files(spark, folder))


def find_superseded_copies(files: DataFrame) -> DataFrame:
    """Return the keys of file copies superseded by a later copy, without reading file contents."""
    latest_ids = files.groupBy(*FILE).agg(F.max("file_id").alias("file_id"))
    return files.select(*FILE_COPY_KEY).join(
        latest_ids, list(FILE_COPY_KEY), "left_anti"
    )


def get_latest_copies(files: DataFrame) -> DataFrame:
    """Return the latest copy of each file, anti-joining the few older copies to avoid shuffling file contents."""
    return Lookup(find_superseded_copies(files), FILE_COPY_KEY).join(files, "left_anti")


def read_latest_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_log_files``, but latest copies only. Materialized so every step of a job sees the same files."""
    is_latest = (
        f"file_id = max(file_id) OVER (PARTITION BY {', '.join(FILE)}) AS is_latest"
    )
    return materialize(
        read_log_files(spark, folder)
        .selectExpr("*", is_latest)
        .where("is_latest")
        .drop("is_latest")
    )


def find_duplicate_files(files: DataFrame) -> Lookup:
    """Return a lookup of the files that have more than one copy."""
    return Lookup(files.groupBy(*FILE).count().where("count > 1").select(*FILE), FILE)


def deduplicate_across_copies(
    df: DataFrame, duplicates: Lookup, key: tuple[str, ...], *extra_cols: str
) -> DataFrame:
    """Keep the rows with the lowest ``file_id`` for each ``key``, deduplicated on ``key`` and ``extra_cols``.

    ``df`` is scanned twice, but only rows from the files in ``duplicates`` are shuffled.
    """
    rank_expr = (
        f"rank() OVER (PARTITION BY {', '.join(key)} ORDER BY file_id) AS copy_rank"
    )
    earliest_df = (
        duplicates.join(df, "left_semi")
        .selectExpr("*", rank_expr)
        .where("copy_rank = 1")
        .drop("copy_rank")
    )
    return duplicates.join(df, "left_anti").unionByName(
        earliest_df.dropDuplicates([*key, *extra_cols])
    )


def split_into_events(files: DataFrame, with_ends: bool = False) -> DataFrame:
    """Split files into one row per event, with its ``start_pos`` and ``event_bytes``.

    A file without the magic bytes yields no events. A truncated header or invalid event size causes the rest of
    the file to be skipped. ``with_ends`` adds a row per file containing only its ``file_end`` summary, for
    ``validate_from_file_ends``.
    """
    return _split_files(files, with_context=False, with_ends=with_ends)


def build_event_log(files: DataFrame, with_ends: bool = False) -> EventLog:
    """Build an event log that decodes each file copy independently. Only events from skewed files are shuffled.

    The summary rows added by ``with_ends`` pass through decoding as invalid events.
    """
    sizes = _with_file_size(files).where("source_id IS NOT NULL")
    sizes = sizes.selectExpr(
        *FILE_COPY_KEY, f"file_size DIV {_TYPICAL_EVENT_BYTES} AS count"
    )
    skew_stats = SkewStats.of(sizes)
    split = partial(_split_files, with_context=True, with_ends=with_ends)
    regular_files, skewed_files = skew_stats.separate(files, list(FILE_COPY_KEY))
    event_dfs = [] if regular_files is None else [split(regular_files)]
    event_dfs += (
        []
        if skewed_files is None
        else [skew_stats.partition(split(skewed_files), *FILE_COPY_KEY, "start_pos")]
    )
    return _FileEventLog(reduce(DataFrame.union, event_dfs), sizes, skew_stats)


def validate_files(files: DataFrame) -> DataFrame:
    """Classify each file as ``ok``, ``bad_tail``, ``no_magic`` or ``bad_path``, with its event and byte counts."""
    measure = partial(framing.measure, _get_chunk_bytes(files))
    return validate_from_file_ends(
        _prepare_file_reads(files).mapInArrow(
            measure, f"{_FILE_COPY_SCHEMA}, {framing.FILE_END_SCHEMA}"
        )
    )


def validate_from_file_ends(df: DataFrame) -> DataFrame:
    """Like ``validate_files``, but use existing ``file_end`` rows to avoid reading the files again."""
    status_expr = "CASE good_bytes WHEN 0 THEN 'no_magic' WHEN file_size THEN 'ok' ELSE 'bad_tail' END"
    summaries = df.where("file_end IS NOT NULL").select(*FILE_COPY_KEY, "file_end.*")
    return summaries.selectExpr(
        *FILE_COPY_KEY,
        f"if(source_id IS NULL, 'bad_path', {status_expr}) AS verdict",
        "event_count",
        "good_bytes",
        "file_size - good_bytes AS spare_bytes",
    )


class _FileEventLog(EventLog):
    """An event log whose decoding context was attached while the files were read."""

    def with_table_maps(self, *event_types: int) -> OrderedGroups:
        events = (
            payloads.filter_by_event_type(self.events, *event_types)
            if event_types
            else self.events
        )
        name_exprs = [
            f"{utf8(f'layout.{name}')} AS {name}" for name in ("db_name", "table_name")
        ]
        table_map_expr = "struct(map_pos, db_name, table_name, layout.types, layout.metadata, layout.nullable)"
        df = (
            payloads.with_payload(
                payloads.with_declared_format(payloads.with_header(events))
            )
            .selectExpr("*", f"{payloads.EVENT_KIND_EXPR} AS kind", *name_exprs)
            .selectExpr(
                "* EXCEPT (map_pos, layout)",
                f"if(layout IS NULL, NULL, {table_map_expr}) AS table_map",
            )
        )
        return OrderedGroups(
            self.file_key, ["start_pos"], df, None, [], stores_summaries=False
        )


def _split_files(files: DataFrame, with_context: bool, with_ends: bool) -> DataFrame:
    context = [framing.CONTEXT_SCHEMA] if with_context else []
    schema = ", ".join(
        [
            _FILE_COPY_SCHEMA,
            "start_pos bigint, event_bytes binary",
            *context,
            framing.FILE_END_SCHEMA,
        ]
    )
    df = _prepare_file_reads(files).mapInArrow(
        partial(framing.split, _get_chunk_bytes(files), with_context), schema
    )
    return df if with_ends else df.where("file_end IS NULL").drop("file_end")


def _prepare_file_reads(files: DataFrame) -> DataFrame:
    """Select the columns needed to read the files. A listing is also repartitioned based on total file size."""
    limit_arrow_batches(files.sparkSession)
    if "file_bytes" in files.columns:
        return _with_file_size(files).select(*FILE_COPY_KEY, "file_size", "file_bytes")
    total_bytes = files.agg(F.sum("file_size")).first()[0] or 0
    cores = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(total_bytes // _MIN_TASK_BYTES + 1, cores), total_bytes // _MAX_TASK_BYTES
    )
    return files.select(*FILE_COPY_KEY, "file_size", "folder", "path").repartition(
        num_partitions, "path"
    )


def _parse_listing_paths(listing: DataFrame) -> DataFrame:
    source_id, file_id, name = (
        regexp_extract(concat_ws("/", "folder", "path"), _PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    source_id = source_id.try_cast("bigint")
    return listing.select(
        coalesce(file_id.try_cast("bigint"), lit(0)).alias("file_id"),
        source_id.alias("source_id"),
        when(source_id.isNull(), col("path")).otherwise(name).alias("log_file"),
        "*",
    )


def _with_file_size(files: DataFrame) -> DataFrame:
    if "file_size" in files.columns:
        return files
    return files.selectExpr("*", "coalesce(length(file_bytes), 0L) AS file_size")


def _get_chunk_bytes(files: DataFrame) -> int:
    return int(files.sparkSession.conf.get(CHUNK_BYTES_CONF, str(DEFAULT_CHUNK_BYTES)))
