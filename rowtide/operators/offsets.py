"""Source log offsets: tail positions, capture backlog, gap detection and range replay."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_sum

from rowtide.codes import MAGIC
from rowtide.functions import times
from rowtide.functions.positions import EVENT_POSITION, file_number, log_position
from rowtide.operators.changes import bundle_events
from rowtide.operators.events import EventLog, filter_complete_events
from rowtide.operators.lookups import FileSet
from rowtide.operators.ordered import group_by_source
from rowtide.operators.rules import with_unfiltered_bodies
from rowtide.schemas import EVENT_KEY, FILE
from rowtide.workspace import materialize

# Replay requests are joined to events on pages of PAGE_BYTES log bytes, and repartitioned in runs of PAGES_PER_RUN.
PAGE_BYTES = 2**14
PAGES_PER_RUN = 2**12
REQUESTS_PER_SALT = 2**10

_PAGE_KEY = [*FILE, "page"]
_END_OF_FILE = 2**63 - 1


def get_tail_positions(listings: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the end of each source's newest log file in its latest poll (at or before ``as_of``, UTC, if given)."""
    if as_of is not None:
        listings = listings.where(f"polled_at <= {times.literal(as_of)}")
    polls = (
        listings.selectExpr(*FILE, "polled_at", "try_cast(file_size AS BIGINT) AS size")
        .distinct()
        .groupBy("source_id", "polled_at")
        .agg(
            expr(
                f"max_by(struct(log_file, size AS tail_pos), {file_number()}) AS newest"
            ),
            count("*").alias("file_count"),
            try_sum("size").alias("total_bytes"),
        )
    )
    poll = (
        "struct(polled_at, newest.log_file, newest.tail_pos, file_count, total_bytes)"
    )
    return (
        polls.groupBy("source_id")
        .agg(expr(f"max({poll}) AS poll"))
        .select("source_id", "poll.*")
    )


def backlog(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Return each listed file's maximum listed size, the end offset of its complete events, and the lag in bytes."""
    listed = listings.groupBy(*FILE).agg(
        expr("max(try_cast(file_size AS BIGINT)) AS listed_size")
    )
    captured = (
        filter_complete_events(events)
        .groupBy(*FILE)
        .agg(expr("max(start_pos + event_size) AS captured_to"))
    )
    return (
        listed.join(captured, list(FILE), "left")
        .fillna(len(MAGIC), ["captured_to"])
        .selectExpr("*", "greatest(listed_size - captured_to, 0L) AS behind_bytes")
    )


def find_log_gaps(events: DataFrame) -> DataFrame:
    """Return complete events that aren't contiguous with the previous one, with counts of missing bytes and files."""
    spans = (
        filter_complete_events(events)
        .selectExpr(*EVENT_KEY, "length(event_bytes) AS size")
        .distinct()
    )
    return (
        group_by_source(spans.selectExpr("*", f"{EVENT_POSITION} AS place"))
        .scan(before={"previous": "struct(place.file_no, start_pos + size AS end_pos)"})
        .rows.selectExpr(
            *EVENT_KEY,
            f"start_pos - if(previous.file_no = place.file_no, previous.end_pos, {len(MAGIC)}) AS missing_bytes",
            "greatest(place.file_no - previous.file_no - 1, 0L) AS missing_files",
        )
        .where("missing_bytes != 0 OR missing_files != 0")
    )


def replay_ranges(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``body`` of every valid, non-empty row event in a requested range, once per request.

    A range runs from ``from_pos`` in ``from_file`` (inclusive) to ``to_pos`` in ``to_file`` (exclusive).
    ``to_file`` defaults to ``from_file``, and ``to_pos`` to the end of the file. Unrequested files are pruned
    before the shuffle. Decoding context for the rest is built from the start of each file, so a replay can begin
    at any position, but rows are decoded only for requested events, once each. Hot pages are salted and
    replicated across tasks in proportion to their request count.
    """
    request_pages = materialize(_join_requests_to_pages(events, requests))
    page_stats = request_pages.groupBy(*_PAGE_KEY).agg(
        F.min("first_place").alias("wanted_from"),
        F.max("end_place").alias("wanted_to"),
        expr(f"count(*) DIV {REQUESTS_PER_SALT} + 1 AS salts"),
    )

    def filter_requested_events(row_events: DataFrame) -> DataFrame:
        paged = row_events.selectExpr(
            "*", f"start_pos DIV {PAGE_BYTES} AS page", f"{EVENT_POSITION} AS place"
        )
        return paged.join(page_stats, _PAGE_KEY).where(
            "place >= wanted_from AND place < wanted_to"
        )

    log = EventLog.of(FileSet(request_pages).restrict(events))
    bodies = with_unfiltered_bodies(
        bundle_events(log.row_events(narrow=filter_requested_events))
    ).where("record_count > 0")
    salted_requests = request_pages.join(page_stats, _PAGE_KEY).selectExpr(
        *request_pages.columns, "pmod(hash(request_id), salts) AS salt"
    )
    return (
        bodies.selectExpr(
            *EVENT_KEY,
            "page",
            "place",
            "body",
            "explode(sequence(0, salts - 1)) AS salt",
        )
        .join(salted_requests.hint("merge"), [*_PAGE_KEY, "salt"])
        .where("place >= first_place AND place < end_place")
        .select("request_id", *EVENT_KEY, "body")
    )


def _join_requests_to_pages(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to every captured page it overlaps.

    Joining on source and filtering by range would produce a cross join of requests and pages within each source.
    Instead, pages are numbered in log order with the request endpoints sorted in among them. This maps each
    request to a range of page numbers, regardless of which files it spans or whether they exist.
    """
    request_ranges = requests.selectExpr(
        "request_id",
        "source_id",
        f"{log_position('from_file', 'from_pos')} AS first_place",
        f"{log_position('coalesce(to_file, from_file)', f'coalesce(to_pos, {_END_OF_FILE})')} AS end_place",
    ).where("first_place < end_place")

    # row_idx breaks ties within a page: request starts (-1), then the page itself (0), then request ends (1).
    def build_sort_key(position: str, tiebreaker: int) -> str:
        page_start = f"{position}.start_pos DIV {PAGE_BYTES} * {PAGE_BYTES}"
        return f"struct({position}.file_no, {page_start} AS start_pos, {tiebreaker} AS row_idx)"

    endpoints = request_ranges.selectExpr(
        "*",
        f"explode(array({build_sort_key('first_place', -1)}, {build_sort_key('end_place', 1)})) AS place",
    )
    pages = events.selectExpr(*FILE, f"start_pos DIV {PAGE_BYTES} AS page").distinct()
    pages = pages.selectExpr(
        "*", f"{log_position(position=f'page * {PAGE_BYTES}')} AS place"
    )
    combined = pages.unionByName(endpoints, allowMissingColumns=True)
    numbered = materialize(
        group_by_source(combined)
        .scan(totals={"page_no": "int(request_id IS NULL)"})
        .rows
    )

    requested_pages = (
        numbered.where("request_id IS NOT NULL")
        .groupBy(*request_ranges.columns)
        .agg(expr("min(page_no) + 1 AS first_no"), F.max("page_no").alias("last_no"))
        .where("first_no <= last_no")
        .selectExpr(
            "*", f"explode(sequence(first_no, last_no, {PAGES_PER_RUN})) AS run"
        )
        .repartition("request_id", "run")
        .selectExpr(
            *request_ranges.columns,
            f"explode(sequence(run, least(run + {PAGES_PER_RUN - 1}, last_no))) AS page_no",
        )
    )
    captured_pages = numbered.where("request_id IS NULL").select(
        *FILE, "page", "page_no"
    )
    return requested_pages.join(captured_pages, ["source_id", "page_no"]).drop(
        "page_no"
    )
