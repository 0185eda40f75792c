"""Executor-side framing of raw log files: split each file into events, reading in chunks of bounded size.

A task reads a file's events in order, so it can also track the active format and table map for each event.
"""

import re
import struct
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rowtide import codes
from rowtide.codes import CHECKSUM_BYTES, HEADER_BYTES, MAGIC, EventType
from rowtide.sources.folders import FileOpener
from rowtide.workspace import register_pickle_by_value

register_pickle_by_value(__name__, codes.__name__)

FILE_COPY_KEY = ("file_id", "source_id", "log_file")
_TABLE_MAP_FIELDS = ("db_name", "table_name", "types", "metadata", "nullable")
CONTEXT_SCHEMA = (
    "format struct<format_pos: bigint, id_bytes: int, has_checksum: boolean>, map_pos bigint, "
    f"layout struct<{', '.join(f'{name}: binary' for name in _TABLE_MAP_FIELDS)}>"
)
_FORMAT_TYPE = pa.struct(
    {"format_pos": pa.int64(), "id_bytes": pa.int32(), "has_checksum": pa.bool_()}
)
_LAYOUT_TYPE = pa.struct(dict.fromkeys(_TABLE_MAP_FIELDS, pa.binary()))
_CONTEXT_TYPES = {"format": _FORMAT_TYPE, "map_pos": pa.int64(), "layout": _LAYOUT_TYPE}
FILE_END_SCHEMA = (
    "file_end struct<file_size: bigint, event_count: bigint, good_bytes: bigint>"
)
_FILE_END_TYPE = pa.struct(
    dict.fromkeys(("file_size", "event_count", "good_bytes"), pa.int64())
)
# Maps the prefix byte of a length-encoded integer to the number of bytes that follow it.
_PACKED_INT_BYTES = {252: 2, 253: 3, 254: 8}


class _Chunk(NamedTuple):
    """File ``data`` starting at ``position``. ``bounds`` holds the boundary offsets of its complete events."""

    position: int
    data: bytes
    bounds: list[int]


class _FileEnd(NamedTuple):
    file_size: int
    event_count: int = 0
    good_bytes: int = 0

    def after(self, chunk: _Chunk) -> "_FileEnd":
        return _FileEnd(
            self.file_size,
            self.event_count + len(chunk.bounds) - 1,
            chunk.position + chunk.bounds[-1],
        )


def measure(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a ``file_end`` summary per file: size, event count and valid bytes (magic bytes plus complete events)."""
    opener = FileOpener()
    for batch in batches:
        summaries = [_FileEnd(size) for size in batch["file_size"].to_pylist()]
        for i in range(len(batch)):
            summaries[i] = reduce(
                _FileEnd.after,
                _read_chunks(batch, i, opener, chunk_bytes),
                summaries[i],
            )
        yield _with_columns(
            batch.select(FILE_COPY_KEY),
            {"file_end": pa.array(summaries, _FILE_END_TYPE)},
        )


def split(
    chunk_bytes: int, with_context: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each event's ``start_pos`` and ``event_bytes``, plus the ``CONTEXT_SCHEMA`` columns if ``with_context``.

    Each file's events are followed by a row containing only its ``file_end`` summary (see ``measure``).
    """
    opener = FileOpener()
    column_types = {"start_pos": pa.int64(), "event_bytes": pa.binary()} | (
        _CONTEXT_TYPES if with_context else {}
    )
    null_columns = {name: pa.nulls(1, dtype) for name, dtype in column_types.items()}
    for batch in batches:
        file_keys = batch.select(FILE_COPY_KEY)
        for i, size in enumerate(batch["file_size"].to_pylist()):
            context = _DecodingContext()
            summary = _FileEnd(size)
            for chunk in _read_chunks(batch, i, opener, chunk_bytes):
                bounds = np.array(chunk.bounds)
                summary = summary.after(chunk)
                buffers = [
                    None,
                    pa.py_buffer(bounds.astype(np.int32)),
                    pa.py_buffer(chunk.data),
                ]
                events = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
                columns = {
                    "start_pos": chunk.position + bounds[:-1],
                    "event_bytes": events,
                }
                columns |= context.columns(chunk) if with_context else {}
                columns["file_end"] = pa.nulls(len(events), _FILE_END_TYPE)
                yield _with_columns(file_keys.take(np.full(len(events), i)), columns)
            yield _with_columns(
                file_keys.take([i]),
                null_columns | {"file_end": pa.array([summary], _FILE_END_TYPE)},
            )


def _with_columns(batch: pa.RecordBatch, columns: dict) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


def _read_chunks(
    files: pa.RecordBatch, row_index: int, opener: FileOpener, chunk_bytes: int
) -> Iterator[_Chunk]:
    """Read one file in chunks, up to its listed size. A chunk exceeds ``chunk_bytes`` by at most one event."""
    if not files["source_id"][row_index].is_valid:
        return
    if "file_bytes" in files.column_names:
        stream = pa.BufferReader(files["file_bytes"][row_index].as_buffer() or b"")
    else:
        stream = opener(
            files["folder"][row_index].as_py(), files["path"][row_index].as_py()
        )
    file_size = files["file_size"][row_index].as_py()
    unpack_size = struct.Struct("<9xI").unpack_from
    with stream:
        if file_size < len(MAGIC) or stream.read(len(MAGIC)) != MAGIC:
            return
        position, data, next_size = len(MAGIC), b"", HEADER_BYTES
        while True:
            new_data = stream.read(
                min(max(chunk_bytes, next_size), file_size - position - len(data))
            )
            data, bounds, offset = data + new_data, [0], 0
            while (
                len(data) - offset >= HEADER_BYTES
                and HEADER_BYTES
                <= (next_size := unpack_size(data, offset)[0])
                <= len(data) - offset
            ):
                bounds.append(offset := offset + next_size)
            yield _Chunk(position, data, bounds)
            position, data = position + offset, data[offset:]
            next_size = next_size if len(data) >= HEADER_BYTES else HEADER_BYTES
            if not (new_data and HEADER_BYTES <= next_size <= file_size - position):
                return


class _DecodingContext:
    """Tracks a file's latest valid format event and the latest valid table map for each table id."""

    def __init__(self):
        self.format: tuple[int, int, bool] | None = None
        self.maps: dict[int, tuple[int, bytes]] = {}

    def columns(self, chunk: _Chunk) -> dict[str, pa.Array]:
        """Return the active format for each event, and the table map for each row event or table map event."""
        formats = [self.format]
        format_indices = []
        table_maps = []
        layouts = {None: None}
        for start, end in pairwise(chunk.bounds):
            event_type = chunk.data[start + 4]
            table_map = (None, None)
            format_indices.append(len(formats) - 1)
            if event_type == EventType.FORMAT and (
                parsed := _parse_format(chunk.data[start + HEADER_BYTES : end])
            ):
                self.format = (chunk.position + start, *parsed)
                formats.append(self.format)
            elif self.format and (
                event_type == EventType.TABLE_MAP or event_type in EventType.ROWS
            ):
                table_id_end = start + HEADER_BYTES + self.format[1]
                end = end - CHECKSUM_BYTES * self.format[2]
                table_id = int.from_bytes(
                    chunk.data[start + HEADER_BYTES : table_id_end], "little"
                )
                if event_type == EventType.TABLE_MAP:
                    table_map = (
                        chunk.position + start,
                        chunk.data[table_id_end + 2 : end],
                    )
                elif table_id_end <= end:
                    table_map = self.maps.get(table_id, table_map)
                if table_map[1] not in layouts:
                    layouts[table_map[1]] = _parse_table_map(table_map[1])
                if layouts[table_map[1]]:
                    self.maps[table_id] = table_map
            table_maps.append(table_map)
        index_by_body = {body: index for index, body in enumerate(layouts)}
        layout_indices = pa.array(
            [index_by_body[body] for _, body in table_maps], pa.int32()
        )
        return {
            "format": pa.array(formats, _FORMAT_TYPE).take(
                pa.array(format_indices, pa.int32())
            ),
            "map_pos": pa.array([position for position, _ in table_maps], pa.int64()),
            "layout": pa.array(list(layouts.values()), _LAYOUT_TYPE).take(
                layout_indices
            ),
        }


def _parse_format(body: bytes) -> tuple[int, bool] | None:
    """Parse the table id width and checksum flag from a format event. Return None if it is truncated."""
    trailer_size = (1 + CHECKSUM_BYTES) * (
        [int(part) for part in re.findall(b"[0-9]+", body[2:52])] >= [5, 6, 1]
    )
    if len(body) < 57 + trailer_size:
        return None
    map_header_length = body[57 : len(body) - trailer_size][EventType.TABLE_MAP - 1 :][
        :1
    ]
    return 4 if map_header_length == b"\6" else 6, trailer_size > 0 and body[
        -trailer_size
    ] == 1


def _parse_table_map(body: bytes) -> tuple[bytes, ...] | None:
    """Parse the table map fields that follow the table id and flags. Return None if the body is truncated."""
    fields, offset = [], 0
    for is_name in (True, True, False, False):
        if offset >= len(body) or not (
            is_name or body[offset] < 251 or body[offset] in _PACKED_INT_BYTES
        ):
            return None
        start = offset + 1 + (0 if is_name else _PACKED_INT_BYTES.get(body[offset], 0))
        size = (
            int.from_bytes(body[offset + 1 : start], "little")
            if start > offset + 1
            else body[offset]
        )
        fields.append(body[start : start + size])
        offset = start + size + is_name
    end = offset + (len(fields[2]) + 7) // 8
    return (*fields, body[offset:end]) if end <= len(body) else None
