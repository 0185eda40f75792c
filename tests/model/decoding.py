"""Expected results for the queries that decode row events."""

import re
from decimal import Decimal

from tests.model.binlog import INTEGER_BYTES
from tests.model.capture import group_by
from tests.model.cells import double, image_text, micros_to_datetime, text

INTEGER_TYPES = ["tinyint", "smallint", "int", "bigint"]
EXPORT_TYPES_BY_CODE = {
    **{
        1: "tinyint",
        2: "smallint",
        13: "smallint",
        3: "int",
        9: "int",
        247: "int",
        8: "bigint",
        248: "bigint",
    },
    **{
        4: "float",
        5: "double",
        10: "date",
        14: "date",
        12: "timestamp_ntz",
        18: "timestamp_ntz",
    },
    **{
        7: "timestamp",
        17: "timestamp",
        11: "interval day to second",
        19: "interval day to second",
    },
    **dict.fromkeys([6, 15, 253, 254], "string"),
}


def as_int(cell):
    return cell.i


def as_decimal(cell):
    return Decimal(cell.s)


def as_moment(cell):
    return micros_to_datetime(cell.i)


def cast_row_image(image, converters):
    return [
        cast(image[i]) if i < len(image) and not image[i].blank else None
        for i, cast in enumerate(converters)
    ]


def row_events_only(data):
    for e in data.events:
        if e.changes:
            version = 1 + (e.event_type >= 30)
            yield *e.address, e.kind, version, *e.table_map.names, e.row_flags, e.extra_hex, len(
                e.changes
            )


def row_inserts(data):
    inserts = [c for _, c in _flatten_changes(data.archived_events) if c.op == "insert"]
    return [(*c.key, c.event_time, *c.names, image_text(c.new_image)) for c in inserts]


def row_updates(data):
    for _, c in _flatten_changes(data.events):
        if c.op == "update":
            images = c.old_image, c.new_image
            yield *c.key, *c.names, *map(image_text, images), *(
                sum(cell.present for cell in image) for image in images
            )


def row_deletes(data):
    deletes = {}
    for origin, events in [("capture", data.events), ("archive", data.archived_events)]:
        deletes |= {
            c.key: (origin, c) for _, c in _flatten_changes(events) if c.op == "delete"
        }
    for key, (origin, c) in deletes.items():
        yield *key, origin, c.event_time, *c.names, image_text(c.image), all(
            cell.present for cell in c.image
        )


def typed_cells(data):
    for _, change in _flatten_changes(data.events):
        for side, image in [("old", change.old_image), ("new", change.new_image)]:
            for ordinal, cell in enumerate(image or []):
                yield *change.key, side, ordinal, *cell[:-1], (
                    None if cell.b is None else cell.b.hex().upper()
                )


def change_table_load(data):
    return [
        (*c.key, c.event_time, e.server_id, *_content(c))
        for e, c in _flatten_changes(data.events)
    ]


def change_table_incremental(data):
    return [
        (*c.key, c.event_time, *_content(c), e.file_id)
        for e, c in _flatten_changes(data.archived_events)
    ]


def stream_schema_state(data):
    return [
        (*c.key, c.event_time, *_content(c), e.table_map.pos)
        for e, c in _flatten_changes(data.events)
    ]


def stream_log_files(data):
    first_seen = {}
    for event, change in _flatten_changes(
        sorted(data.landed_events, key=lambda e: e.file_id)
    ):
        first_seen.setdefault(
            change.key,
            (*change.key, change.event_time, *_content(change), event.file_id),
        )
    return first_seen.values()


def backfill_then_follow(data):
    deduped = {
        c.key: (e.file_id is not None, c)
        for e, c in _flatten_changes(data.events + data.archived_events)
    }
    for table, rows in group_by(
        deduped.values(), lambda row: (row[1].source_id, *row[1].names)
    ).items():
        archived_count = sum(is_archived for is_archived, _ in rows)
        event_times = [c.event_time for _, c in rows]
        yield *table, archived_count, len(rows) - archived_count, min(event_times), max(
            event_times
        )


def typed_table(data):
    converters = [
        as_int,
        as_int,
        text,
        as_int,
        as_decimal,
        as_decimal,
        double,
        text,
        as_moment,
        as_moment,
        text,
    ]
    for event, c in _flatten_changes(data.events):
        codes, metadata, _ = zip(*event.table_map.columns)
        types_match = codes in [
            (8, 8, 15, quantity_type, 246, 246, 5, 15, 18, 17, 252)
            for quantity_type in (2, 3)
        ]
        if (
            c.names == ("shop", "purchases")
            and types_match
            and metadata[4] == metadata[5] == bytes([10, 2])
        ):
            yield *c.key, c.op, *cast_row_image(c.image, converters), sum(
                not cell.present for cell in c.image
            )


def typed_table_declared(data):
    enum_labels, set_labels = (
        re.findall("'(.*?)'", data.catalog["billing", "ledger", i].col_type)
        for i in (2, 7)
    )

    def as_unsigned(cell):
        return cell.i % 256 ** INTEGER_BYTES[cell.type_code]

    def as_enum(cell):
        return enum_labels[cell.i - 1] if 0 < cell.i <= len(enum_labels) else ""

    def as_set(cell):
        return ",".join(
            label for bit, label in enumerate(set_labels) if cell.i >> bit & 1
        )

    converters = [
        as_int,
        as_unsigned,
        as_enum,
        as_decimal,
        as_decimal,
        text,
        as_unsigned,
        as_set,
        as_moment,
    ]
    ledger_changes = [
        c for _, c in _flatten_changes(data.events) if c.names == ("billing", "ledger")
    ]
    return [
        (*c.key, c.op, *cast_row_image(c.image, converters)) for c in ledger_changes
    ]


def typed_export(data):
    for names, rows in group_by(
        _flatten_changes(data.events), lambda row: row[1].names
    ).items():
        for ordinal in range(max(len(c.image) for _, c in rows)):
            cells = [
                (c.image[ordinal], e.table_map.columns[ordinal][1])
                for e, c in rows
                if ordinal < len(c.image)
            ]
            dtypes = {
                _get_export_type(cell.type_code, metadata) for cell, metadata in cells
            }
            if len(dtypes) > 1:
                dtypes = {
                    (
                        max(dtypes, key=INTEGER_TYPES.index)
                        if dtypes <= set(INTEGER_TYPES)
                        else "string"
                    )
                }
            yield *names, ordinal, dtypes.pop(), len(rows), sum(
                not cell.blank for cell, _ in cells
            )


def _get_export_type(code, metadata):
    if code == 246:
        return "string" if metadata[0] > 38 else f"decimal({metadata[0]},{metadata[1]})"
    return EXPORT_TYPES_BY_CODE.get(code, "binary")


def _flatten_changes(events):
    return [(event, change) for event in events for change in event.changes]


def _content(change):
    return (
        *change.names,
        change.op,
        image_text(change.old_image),
        image_text(change.new_image),
    )
