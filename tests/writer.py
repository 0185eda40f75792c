"""Build binlog events for tests. Column values must be pre-encoded using the helpers in this module."""

import struct
import zlib
from typing import NamedTuple

from tests.model.binlog import GROUP_BYTES, decimal_groups

BASE_EPOCH_SECONDS = 1_740_960_000
ABSENT = object()


class Table(NamedTuple):
    """Table schema. Each entry in ``columns`` is a tuple of (type code, metadata byte, ...)."""

    database: str
    name: str
    columns: list[tuple[int, ...]]
    table_id: int = 100


def encode_integer(value, size=4):
    return (value % 256**size).to_bytes(size, "little")


def encode_length_prefixed(value, prefix_size=1):
    data = value.encode() if isinstance(value, str) else value
    return encode_integer(len(data), prefix_size) + data


def encode_decimal(text, precision, scale):
    integer_part, _, fractional_part = text.lstrip("-").partition(".")
    digits, packed = (
        integer_part.lstrip("0").zfill(precision - scale)
        + fractional_part.ljust(scale, "0"),
        bytearray(),
    )
    for digit_count in decimal_groups(precision, scale):
        packed += int(digits[:digit_count]).to_bytes(GROUP_BYTES[digit_count], "big")
        digits = digits[digit_count:]
    packed[0] |= 128
    return bytes(byte ^ 255 * text.startswith("-") for byte in packed)


def date(year, month, day):
    return encode_integer(year << 9 | month << 5 | day, 3)


def encode_fractional_seconds(micros, precision):
    size = (precision + 1) // 2
    return (micros // 100 ** (3 - size)).to_bytes(size, "big")


def encode_datetime(
    year, month, day, hour=0, minute=0, second=0, micros=0, precision=0
):
    packed = (
        1 << 39
        | (year * 13 + month) << 22
        | day << 17
        | hour << 12
        | minute << 6
        | second
    )
    return packed.to_bytes(5, "big") + encode_fractional_seconds(micros, precision)


def encode_timestamp(seconds, micros=0, precision=0):
    return seconds.to_bytes(4, "big") + encode_fractional_seconds(micros, precision)


def time(sign, hours, minutes, seconds, micros=0, precision=0):
    magnitude = (hours << 12 | minutes << 6 | seconds).to_bytes(
        3, "big"
    ) + encode_fractional_seconds(micros, precision)
    return (
        256 ** len(magnitude) // 2 + sign * int.from_bytes(magnitude, "big")
    ).to_bytes(len(magnitude), "big")


def count(value):
    return bytes([value]) if value < 251 else b"\xfc" + encode_integer(value, 2)


def encode_bitmap(bits, padding=True):
    padded = [*bits, *[padding] * (-len(bits) % 8)]
    return encode_integer(
        sum(bit << index for index, bit in enumerate(padded)), len(padded) // 8
    )


class LogFile:
    """In-memory binlog file builder. Each event method appends an event and returns its start position."""

    def __init__(self, source_id=1, name="bin.000001", second=BASE_EPOCH_SECONDS):
        self.source_id = source_id
        self.name = name
        self.second = second
        self.checksums, self.id_bytes = False, 6
        self.events, self.end = {}, 4

    def event(self, event_type, payload, checksum=None):
        checksum = self.checksums if checksum is None else checksum
        position = self.end
        size = 19 + len(payload) + 4 * checksum
        self.end += size
        data = (
            struct.pack(
                "<IBIIIH",
                self.second,
                event_type,
                2**32 - 1 - self.source_id,
                size,
                self.end,
                0,
            )
            + payload
        )
        self.events[position] = data + encode_integer(zlib.crc32(data)) * checksum
        return position

    def format(
        self, server_version="5.7.14-log", checksum_kind=0, id_bytes=6, created=0
    ):
        """Append a format description event. ``checksum_kind=None`` uses the layout from before MySQL 5.6.1."""
        self.checksums, self.id_bytes = checksum_kind == 1, id_bytes
        payload = struct.pack(
            "<H50sIB", 4, server_version.encode(), created, 19
        ) + bytes([*range(18), id_bytes + 2, 200, 0])
        has_checksum = checksum_kind is not None
        return self.event(
            15,
            payload + (bytes([checksum_kind]) if has_checksum else b""),
            checksum=has_checksum,
        )

    def statement(self, sql, database="", status_vars=b"", error=0):
        sql_bytes = sql.encode() if isinstance(sql, str) else sql
        post_header = struct.pack(
            "<IIBHH", 2**32 - 2, 3, len(database.encode()), error, len(status_vars)
        )
        return self.event(
            2, post_header + status_vars + database.encode() + b"\0" + sql_bytes
        )

    def commit(self):
        return self.event(16, bytes(8))

    def table_map(self, table, padding=False):
        names = b"".join(
            encode_length_prefixed(name) + b"\0"
            for name in (table.database, table.name)
        )
        type_codes = bytes(column[0] for column in table.columns)
        metadata = b"".join(bytes(column[1:]) for column in table.columns)
        nullable_bitmap = encode_bitmap(
            [ordinal % 3 > 0 for ordinal in range(len(type_codes))], padding
        )
        schema_bytes = (
            count(len(type_codes))
            + type_codes
            + count(len(metadata))
            + metadata
            + nullable_bitmap
        )
        return self.event(
            19,
            encode_integer(table.table_id, self.id_bytes)
            + b"\1\0"
            + names
            + schema_bytes,
        )

    def rows(
        self,
        table,
        op,
        images,
        version=2,
        extra=b"",
        corrupt_payload=lambda payload: payload,
    ):
        """Append a rows event.

        Each row image lists encoded values, None for NULL, or ABSENT for an omitted column.
        For updates, ``images`` alternates between before and after images.
        """
        images_per_row = 2 if op == "update" else 1
        payload = encode_integer(table.table_id, self.id_bytes) + b"\1\0"
        payload += encode_integer(len(extra) + 2, 2) + extra if version == 2 else b""
        payload += count(len(table.columns))
        for image in images[:images_per_row] or [table.columns] * images_per_row:
            payload += encode_bitmap([value is not ABSENT for value in image])
        for image in images:
            present_values = [value for value in image if value is not ABSENT]
            payload += encode_bitmap(
                [value is None for value in present_values]
            ) + b"".join(filter(None, present_values))
        return self.event(
            {"insert": 23, "update": 24, "delete": 25}[op] + 7 * (version - 1),
            corrupt_payload(payload),
        )

    def content(self):
        return b"\xfebin" + b"".join(self.events.values())

    def captured(self):
        """Return the file's events as rows matching the ``binlog_events`` schema."""
        return [
            (self.source_id, self.name, position, None, data)
            for position, data in self.events.items()
        ]
