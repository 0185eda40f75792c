"""Expected results for the binlog event and binlog file queries."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import pairwise, zip_longest
from types import SimpleNamespace

from tests.model.binlog import OPS, file_no, split_file
from tests.model.capture import group_by
from tests.model.cells import dumps, record


def event_headers(data):
    readable = [e for e in data.events if e.event_type is not None]
    return [
        (
            *e.address,
            e.time,
            e.event_type,
            e.server_id,
            e.size,
            e.end_pos,
            e.flags,
            e.whole,
        )
        for e in readable
    ]


def event_kinds(data):
    for (source, code, kind), events in group_by(
        data.events, lambda e: (e.source_id, e.event_type, e.kind)
    ).items():
        version = 1 + (code >= 30) if code in OPS else None
        total_bytes = sum(len(e.event_bytes or b"") for e in events)
        yield source, -1 if code is None else code, kind, version, len(
            events
        ), total_bytes


def log_formats(data):
    return [
        (*e.address, *e.content.fields, e.content.checksum_kind)
        for e in data.sound("format")
    ]


def statement_log(data):
    return [(*e.address, e.time, *e.content) for e in data.sound("statement")]


def ddl_audit(data):
    for event in data.sound("statement"):
        _, _, error_code, _, database, sql = event.content
        stripped_sql = sql.lstrip(" \t\n\r\f\v")
        while stripped_sql.startswith("/*") and "*/" in stripped_sql[2:]:
            stripped_sql = stripped_sql[2:].partition("*/")[2].lstrip(" \t\n\r\f\v")
        keyword = re.match("[A-Za-z]*", stripped_sql)[0].upper()
        if keyword in ("CREATE", "ALTER", "DROP", "RENAME", "TRUNCATE"):
            yield *event.address, event.time, database, keyword, error_code, sql


def table_catalog(data):
    by_schema = group_by(
        data.sound("table_map"),
        lambda e: (e.source_id, e.table_map.names, e.table_map.columns),
    )
    for (_, names, columns), maps in by_schema.items():
        for ordinal, (code, metadata, nullable) in enumerate(columns):
            yield *maps[0].address, ordinal, maps[
                0
            ].table_id, *names, code, metadata.hex().upper(), nullable, len(maps)


def schema_drift(data):
    for (_, names), maps in group_by(
        data.sound("table_map"), lambda e: (e.source_id, e.table_map.names)
    ).items():
        for previous, current in pairwise(maps):
            for ordinal, (old, new) in enumerate(
                zip_longest(previous.table_map.columns, current.table_map.columns)
            ):
                if old != new:
                    drift = (
                        "added"
                        if old is None
                        else "dropped" if new is None else "altered"
                    )
                    yield *current.address, ordinal, *names, drift, old and old[
                        0
                    ], new and new[0]


def format_lookup(data):
    for e in data.events:
        if e.whole and e.event_type in (19, *OPS):
            active_format = (
                (e.format.pos, e.format.id_bytes, e.format.checksum_kind == 1)
                if e.format
                else [None] * 3
            )
            yield *e.address, e.event_type, *active_format, e.table_id


def schema_asof(data):
    for e in data.events:
        if e.format and e.event_type in OPS:
            schema = (
                (e.table_map.pos, *e.table_map.names, len(e.table_map.columns))
                if e.table_map
                else [None] * 4
            )
            yield *e.address, e.table_id, *schema


def error_isolation(data):
    failed = [e for e in data.events if e.fault]
    return [
        (
            *e.address,
            e.fault,
            e.event_type,
            None if e.event_bytes is None else len(e.event_bytes),
        )
        for e in failed
    ]


def checksum_audit(data):
    def has_checksum(event):
        formats = [event.format, event.content if event.kind == "format" else None]
        return any(fmt and fmt.checksum_kind == 1 for fmt in formats)

    for file, events in group_by(
        filter(has_checksum, data.events), lambda e: e.address[:2]
    ).items():
        corrupt_positions = [
            e.start_pos
            for e in events
            if _compute_checksum(e.event_bytes[:-4]) != e.event_bytes[-4:]
        ]
        yield *file, len(events), len(corrupt_positions), min(
            corrupt_positions, default=None
        )


def log_scan(data):
    for e in data.archived_events:
        yield *e.address, e.time, e.event_type, e.size, hashlib.md5(
            e.event_bytes
        ).hexdigest()


def log_file_check(data):
    for file in data.table("binlog_files"):
        content, events = file.file_bytes or b"", split_file(file.file_bytes)
        valid_bytes = (
            4 + sum(len(event) for _, event in events)
            if content.startswith(b"\xfebin")
            else 0
        )
        status = (
            "no_magic"
            if not valid_bytes
            else "ok" if valid_bytes == len(content) else "bad_tail"
        )
        file_key = file.file_id, file.source_id, file.log_file
        yield *file_key, status, len(events), valid_bytes, len(
            content
        ) - valid_bytes, file.file_id in data.latest_ids


def log_tail_position(data, until=None):
    listings = [
        row
        for row in data.table("log_listings")
        if until is None or row.polled_at <= until
    ]
    for source, rows in group_by(listings, lambda row: row.source_id).items():
        last_polled_at = max(row.polled_at for row in rows)
        sizes = {
            row.log_file: int(row.file_size)
            for row in rows
            if row.polled_at == last_polled_at
        }
        latest_file = max(sizes, key=file_no)
        yield source, last_polled_at, latest_file, sizes[latest_file], len(sizes), sum(
            sizes.values()
        )


def log_seek(data):
    by_source = group_by((e for e in data.events if e.changes), lambda e: e.source_id)
    for request in data.table("replay_requests"):
        end = file_no(request.to_file or request.from_file), (
            float("inf") if request.to_pos is None else request.to_pos
        )
        for event in by_source[request.source_id]:
            if (file_no(request.from_file), request.from_pos) <= event.place < end:
                yield request.request_id, *event.address, dumps(
                    [record(change) for change in event.changes]
                )


def log_gaps(data):
    for events in group_by(
        (e for e in data.events if e.whole), lambda e: e.source_id
    ).values():
        for previous, event in pairwise([None, *events]):
            if previous and previous.log_file == event.log_file:
                gap = event.start_pos - previous.start_pos - previous.size, 0
            else:
                gap = event.start_pos - 4, (
                    event.place[0] - previous.place[0] - 1 if previous else 0
                )
            if any(gap):
                yield *event.address, *gap


def capture_backlog(data):
    events_by_file = group_by(
        (e for e in data.events if e.whole), lambda e: e.address[:2]
    )
    for file, rows in group_by(
        data.table("log_listings"), lambda row: (row.source_id, row.log_file)
    ).items():
        listed_size = max(int(row.file_size) for row in rows)
        captured_pos = max(
            (e.start_pos + e.size for e in events_by_file[file]), default=4
        )
        yield *file, listed_size, captured_pos, max(listed_size - captured_pos, 0)


def transactions(data):
    for txn in _group_transactions(data):
        begin, end = txn.begin, txn.end
        end_fields = "unfinished", None, None
        if end:
            end_fields = (
                _get_transaction_outcome(end),
                end.start_pos,
                int((end.time - begin.time).total_seconds()),
            )
        yield *begin.address, begin.time, *end_fields, len(txn.tables), len(
            set(txn.tables)
        )


def table_groups(data):
    groups, txn_counts = {}, Counter()
    for txn in _group_transactions(data):
        if txn.end and _get_transaction_outcome(txn.end) == "committed":
            tables = {(txn.begin.source_id, *names) for names in txn.tables}
            txn_counts.update(tables)
            merged = tables.union(*(groups.get(table, ()) for table in tables))
            groups |= dict.fromkeys(merged, merged)
    for table, group in groups.items():
        yield *table, min(f"{database}.{name}" for _, database, name in group), len(
            group
        ), txn_counts[table]


def write_activity(data):
    daily_events = group_by(
        data.sound(*OPS.values()),
        lambda e: (e.source_id, *e.table_map.names, e.time.date()),
    )
    for key, events in daily_events.items():
        counts = [
            sum(len(e.changes) for e in events if e.kind == op)
            for op in ("insert", "update", "delete")
        ]
        yield *key, *counts, len(events), sum(e.size for e in events), max(
            e.size for e in events
        )


def event_hook(data):
    for e in data.events:
        if not e.fault:
            detail = ".".join(e.table_map.names) if e.table_map else _get_sql(e)
            detail = e.content.fields[1] if e.kind == "format" else detail
            yield *e.address, e.event_type, e.kind, detail, (
                len(e.changes) if e.event_type in OPS else None
            )


def stream_offsets(data):
    for source, events in group_by(
        (e for e in data.events if e.whole), lambda e: e.source_id
    ).items():
        txn_ends = [
            (None, None),
            *(
                (e.log_file, e.start_pos + e.size)
                for e in events
                if _get_transaction_outcome(e)
            ),
        ]
        yield source, events[-1].log_file, events[-1].start_pos + events[
            -1
        ].size, *txn_ends[-1]


def _compute_checksum(data):
    return zlib.crc32(data).to_bytes(4, "little")


def _get_sql(event):
    return event.content[-1] if event.kind == "statement" and not event.fault else None


def _get_transaction_outcome(event):
    statement = "COMMIT" if event.event_type == 16 else _get_sql(event)
    return {"COMMIT": "committed", "ROLLBACK": "rolled_back"}.get(statement)


def _group_transactions(data):
    txns = []
    for events in group_by(
        (e for e in data.events if not e.fault), lambda e: e.address[:2]
    ).values():
        open_txn = None
        for event in events:
            if _get_sql(event) == "BEGIN":
                txns.append(
                    open_txn := SimpleNamespace(begin=event, end=None, tables=[])
                )
            elif open_txn and _get_transaction_outcome(event):
                open_txn.end, open_txn = event, None
            elif open_txn:
                open_txn.tables += [change.names for change in event.changes]
    return txns
