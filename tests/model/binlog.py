"""Sequential reference parser for MySQL binlogs."""

import io
import re
import struct
from dataclasses import dataclass, field
from datetime import datetime
from itertools import groupby
from types import SimpleNamespace

from tests.model.cells import (
    BLOBS,
    DECIMAL,
    FLOATS,
    INSTANTS,
    OPAQUE,
    STRINGS,
    TIMES,
    WHOLE,
    Cell,
    datetime_to_micros,
    micros_to_datetime,
    decode_utf8,
)

HEADER = struct.Struct("<IBIIIH")
KINDS = {2: "statement", 15: "format", 19: "table_map"}
OPS = {
    23: "insert",
    24: "update",
    25: "delete",
    30: "insert",
    31: "update",
    32: "delete",
}
SUPPORTED = WHOLE | FLOATS | INSTANTS | TIMES | STRINGS | BLOBS | OPAQUE | {DECIMAL, 6}
METADATA_BYTES = dict.fromkeys(
    FLOATS | BLOBS | OPAQUE | {17, 18, 19}, 1
) | dict.fromkeys(STRINGS | {0, 16, DECIMAL}, 2)
INTEGER_BYTES = {1: 1, 2: 2, 9: 3, 3: 4, 8: 8}
GROUP_BYTES = [0, 1, 1, 2, 2, 3, 3, 4, 4, 4]


def file_no(log_file):
    return int(log_file.rpartition(".")[2])


def decimal_groups(precision, scale):
    int_digits = precision - scale
    return [
        digits
        for digits in [int_digits % 9, *[9] * (int_digits // 9 + scale // 9), scale % 9]
        if digits
    ]


@dataclass
class LogPositionMixin:
    source_id: int
    log_file: str
    start_pos: int

    @property
    def address(self):
        return self.source_id, self.log_file, self.start_pos

    @property
    def place(self):
        return file_no(self.log_file), self.start_pos


@dataclass
class Change(LogPositionMixin):
    row_idx: int
    event_time: datetime
    db_name: str
    table_name: str
    op: str
    old_image: list | None
    new_image: list | None
    received_at: datetime | None = None

    def __post_init__(self):
        self.key = (*self.address, self.row_idx)
        self.names = self.db_name, self.table_name
        self.image = (self.old_image if self.op == "delete" else self.new_image) or []
        ids = [
            image[0].i
            for image in (self.old_image, self.new_image)
            if image and not image[0].blank
        ] or [None]
        self.row_id, self.new_id = ids[0], ids[-1]


@dataclass
class Event(LogPositionMixin):
    event_bytes: bytes | None
    received_at: datetime | None = None
    file_id: int | None = None
    changes: list = field(default_factory=list)
    fault = event_type = format = table_id = table_map = content = None
    kind, whole = "unreadable", False


class PayloadReader(io.BytesIO):
    def take(self, size):
        data = self.read(min(size, 2**31))
        if len(data) != size:
            raise EOFError
        return data

    def number(self, size, byteorder="little", signed=False):
        return int.from_bytes(self.take(size), byteorder, signed=signed)

    def count(self):
        prefix = self.number(1)
        return (
            prefix
            if prefix < 251
            else self.number({252: 2, 253: 3, 254: 8}.get(prefix, 2**31))
        )

    def bits(self, count):
        bitmap = self.number((count + 7) // 8)
        return [bool(bitmap >> bit & 1) for bit in range(count)]

    def name(self):
        return decode_utf8(self.take(self.number(1) + 1)[:-1])


def split_file(data):
    """Split a binlog file into one (position, bytes) pair per event."""
    events, offset = [], 4
    while data and data[:4] == b"\xfebin" and len(data) - offset >= 19:
        size = int.from_bytes(data[offset + 9 : offset + 13], "little")
        if size < 19 or offset + size > len(data):
            break
        events.append((offset, data[offset : offset + size]))
        offset += size
    return events


def decode(events):
    """Deduplicate events, decode them file by file and return them in log order."""
    ordered = sorted(
        {
            (e.source_id, e.place[0], e.file_id or 0, e.start_pos): e for e in events
        }.items()
    )
    for _, file_events in groupby(ordered, key=lambda entry: entry[0][:3]):
        context = SimpleNamespace(format=None, maps={})
        for _, event in file_events:
            try:
                event.fault = _decode_event(event, context)
            except EOFError:
                event.fault, event.changes = "bad_payload", []
    return [event for _, event in ordered]


def _decode_event(event, context):
    data = event.event_bytes
    if data is None or len(data) < 19:
        return "short_header"
    (
        epoch_secs,
        event.event_type,
        event.server_id,
        event.size,
        event.end_pos,
        event.flags,
    ) = HEADER.unpack_from(data)
    event.time, event.kind = micros_to_datetime(epoch_secs * 10**6), (
        KINDS | OPS
    ).get(event.event_type, "other")
    if event.size != len(data):
        return "size_mismatch"
    event.whole, event.format = True, context.format
    if event.kind == "format":
        event.content = context.format = _parse_format_description(
            PayloadReader(data[19:]), event.start_pos
        )
    if event.kind in ("format", "other"):
        return None
    if context.format is None:
        return "no_format"
    payload = PayloadReader(
        data[19 : len(data) - 4 * (context.format.checksum_kind == 1)]
    )
    if event.kind == "statement":
        event.content = _parse_statement(payload)
        return None
    if len(payload.getvalue()) < context.format.id_bytes:
        return "bad_payload" if event.kind == "table_map" else "no_table_map"
    event.table_id = payload.number(context.format.id_bytes)
    if event.kind == "table_map":
        event.table_map = context.maps[event.table_id] = _parse_table_map(
            payload, event.start_pos
        )
        return None
    event.table_map = context.maps.get(event.table_id)
    if event.table_map is None:
        return "no_table_map"
    if any(code not in SUPPORTED for code, _, _ in event.table_map.columns):
        return "unsupported_type"
    return _rows(event, payload)


def _parse_format_description(payload, position):
    log_version, server_version, created_secs, header_length = struct.unpack(
        "<H50sIB", payload.take(57)
    )
    server_version = decode_utf8(server_version).rstrip("\0")
    has_checksum_footer = [
        int(part) for part in re.findall("[0-9]+", server_version)[:3]
    ] >= [5, 6, 1]
    post_header_lengths = payload.take(
        max(len(payload.getvalue()) - 57 - 5 * has_checksum_footer, 0)
    )
    checksum_kind = payload.take(5)[0] if has_checksum_footer else 0
    created_at = micros_to_datetime(created_secs * 10**6) if created_secs else None
    fields = (
        log_version,
        server_version,
        created_at,
        header_length,
        ",".join(map(str, post_header_lengths)),
    )
    id_bytes = 4 if post_header_lengths[18:19] == b"\6" else 6
    return SimpleNamespace(
        pos=position, fields=fields, checksum_kind=checksum_kind, id_bytes=id_bytes
    )


def _parse_statement(payload):
    thread_id, exec_seconds, db_name_size, error_code, status_size = struct.unpack(
        "<IIBHH", payload.take(13)
    )
    status_hex = payload.take(status_size).hex().upper()
    database = decode_utf8(payload.take(db_name_size + 1)[:-1])
    return (
        thread_id,
        exec_seconds,
        error_code,
        status_hex,
        database,
        decode_utf8(payload.read()),
    )


def _parse_table_map(payload, position):
    payload.take(2)
    names = payload.name(), payload.name()
    codes = payload.take(payload.count())
    metadata = PayloadReader(payload.take(payload.count()))
    columns = zip(
        codes,
        [metadata.read(METADATA_BYTES.get(code, 0)) for code in codes],
        payload.bits(len(codes)),
    )
    return SimpleNamespace(pos=position, names=names, columns=tuple(columns))


def _rows(event, payload):
    columns = event.table_map.columns
    event.row_flags = payload.number(2)
    event.extra_hex = (
        payload.take(payload.number(2) - 2).hex().upper()
        if event.event_type >= 30
        else None
    )
    if payload.count() != len(columns):
        raise EOFError
    presence_masks = [
        payload.bits(len(columns)) for _ in range(1 + (event.kind == "update"))
    ]
    while (start := payload.tell()) < len(payload.getvalue()):
        images = [_parse_row_image(payload, columns, mask) for mask in presence_masks]
        if payload.tell() == start:
            raise EOFError
        old = None if event.kind == "insert" else images[0]
        new = None if event.kind == "delete" else images[-1]
        change = Change(
            *event.address,
            len(event.changes),
            event.time,
            *event.table_map.names,
            event.kind,
            old,
            new,
        )
        event.changes.append(change)


def _parse_row_image(payload, columns, presence_mask):
    null_flags = iter(payload.bits(sum(presence_mask)))
    cells = []
    for (code, metadata, _), present in zip(columns, presence_mask):
        if len(metadata) < METADATA_BYTES.get(code, 0):
            raise EOFError
        code = metadata[0] if code == 254 and metadata[0] in (247, 248) else code
        value = (
            _decode_value(payload, code, *metadata)
            if present and not next(null_flags)
            else None
        )
        cells.append(Cell(code, present, present and value is None, **value or {}))
    return cells


def _decode_value(payload, code, meta0=0, meta1=0):
    fraction_bytes = (meta0 + 1) // 2
    if code in INTEGER_BYTES:
        return {"i": payload.number(INTEGER_BYTES[code], signed=True)}
    if code == 13:
        return {"i": (year := payload.number(1)) and year + 1900}
    if code in FLOATS:
        return {
            "d": struct.unpack(
                "<f" if meta0 == 4 else "<d",
                payload.take(meta0 if meta0 in (4, 8) else -1),
            )[0]
        }
    if code == DECIMAL:
        return {"s": _decode_decimal(payload, meta0, meta1)}
    if code in STRINGS:
        return {
            "s": decode_utf8(
                payload.take(
                    payload.number(1 + (meta0 != 254 if code == 254 else meta1 > 0))
                )
            )
        }
    if code in BLOBS | OPAQUE:
        return {"b": payload.take(payload.number(meta0))}
    if code in (16, 247, 248):
        raw = payload.take((meta1 * 8 + meta0 + 7) // 8 if code == 16 else meta1)
        return {
            "i": struct.unpack(
                "<q", (raw[::-1] if code == 16 else raw).ljust(8, b"\0")
            )[0],
            "b": raw,
        }
    if code in (10, 14):
        packed = payload.number(3)
        return _decode_datetime(packed >> 9, packed >> 5 & 15, packed & 31)
    if code == 12:
        digits = f"{payload.number(8):014}"
        return _decode_datetime(
            int(digits[:-10]), *map(int, re.findall("..", digits[-10:]))
        )
    if code == 18:
        packed = payload.number(5, "big") - 2**39
        fraction = payload.number(fraction_bytes, "big") * 100 ** (3 - fraction_bytes)
        hms = packed >> 12 & 31, packed >> 6 & 63, packed & 63
        return _decode_datetime(
            *divmod(packed >> 22, 13), packed >> 17 & 31, *hms, fraction
        )
    if code in (7, 17):
        micros = payload.number(4, "big" if code == 17 else "little") * 10**6
        micros += payload.number(fraction_bytes, "big") * 100 ** (3 - fraction_bytes)
        return {"i": micros} if micros else None
    if code == 11:
        packed = payload.number(3, signed=True)
        return _decode_duration(
            packed, abs(packed) // 10000, abs(packed) // 100 % 100, abs(packed) % 100, 0
        )
    if code == 19:
        packed = (
            payload.number(3 + fraction_bytes, "big") - 256 ** (3 + fraction_bytes) // 2
        )
        hms, fraction = divmod(abs(packed), 256**fraction_bytes)
        return _decode_duration(
            packed,
            hms >> 12,
            hms >> 6 & 63,
            hms & 63,
            fraction * 100 ** (3 - fraction_bytes),
        )
    return None


def _decode_decimal(payload, precision, scale):
    groups = decimal_groups(precision, scale)
    raw = payload.take(sum(GROUP_BYTES[width] for width in groups))
    negative = raw[0] < 128
    magnitude = PayloadReader(
        bytes(byte ^ 255 * negative for byte in (raw[0] ^ 128, *raw[1:]))
    )
    digits = "".join(
        f"{magnitude.number(GROUP_BYTES[width], 'big'):0{width}}" for width in groups
    )
    return f"{'-' * negative}{int(digits[: precision - scale] or 0)}.{digits[precision - scale :]}".rstrip(
        "."
    )


def _decode_datetime(*fields):
    try:
        return {"i": datetime_to_micros(datetime(*fields))}
    except ValueError:
        return None


def _decode_duration(sign, hours, minutes, seconds, micros):
    return {
        "i": (-1 if sign < 0 else 1)
        * (((hours * 60 + minutes) * 60 + seconds) * 10**6 + micros)
    }
