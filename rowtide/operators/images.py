"""Decode the row images of row events into column values.

A value's offset depends on the lengths of all preceding values, which Spark expressions cannot compute
efficiently. This step therefore runs on Arrow batches, after Spark has matched each event to its table map. The
loop visits only variable-length values; everything else is vectorized.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rowtide.codes import INTEGER_BYTES
from rowtide.codes import ColumnType as Type
from rowtide.operators.values import StoredValues, decimal_groups, to_cells
from rowtide.schemas import IMAGE_TYPE
from rowtide.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Encoded size of each fixed-size type, excluding fractional seconds.
_FIXED_BYTES = INTEGER_BYTES | {
    Type.NULL: 0,
    Type.YEAR: 1,
    Type.DATE: 3,
    Type.NEW_DATE: 3,
    Type.OLD_TIME: 3,
    Type.OLD_TIMESTAMP: 4,
    Type.OLD_DATETIME: 8,
    Type.TIME: 3,
    Type.TIMESTAMP: 4,
    Type.DATETIME: 5,
}
# A slot describes one cell in one-byte fields: type code, two metadata bytes, present, NULL, prefix size, fixed size.
_SLOT_BYTES = 7
# Decoded cells use far more memory than encoded ones, so a batch is decoded in chunks of about this many cells.
SLICE_CELLS = 2**17
# In a wide table nearly every row may have a distinct null bitmap, so the shape cache is bounded by cell count.
MAX_CACHED_CELLS = 2**18


class _ImageShape(NamedTuple):
    """Byte structure shared by all images with the same table layout, present columns and null bitmap.

    ``hops`` holds, for each variable-length value, the fixed-size bytes before it and the size of its length prefix.
    """

    slots: bytes
    hops: list[tuple[int, int]]
    tail: int


class _ImageScan(NamedTuple):
    """Scan result for one event: each image's slots and start offset, and the sizes of all variable-length values."""

    data: bytes
    slots: list[bytes]
    starts: list[int]
    lengths: list[int]


def change_count() -> Column:
    """Return the number of changes in a row event, or null if its images don't consume the payload exactly."""
    return _apply_image_udf(_count_changes, "int")


def changes() -> Column:
    """Return a row event's changes as ``old_image``/``new_image`` structs, or null if any part is corrupt."""
    return _apply_image_udf(
        _build_changes, f"array<struct<old_image:{IMAGE_TYPE}, new_image:{IMAGE_TYPE}>>"
    )


def _apply_image_udf(
    build_result: Callable[[list[_ImageScan], np.ndarray], pa.Array], result_type: str
) -> Column:
    slice_cells = SLICE_CELLS
    max_cached_cells = MAX_CACHED_CELLS

    def read_images(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        get_shape = _make_shape_cache(max_cached_cells)
        for batch in batches:
            for scans, kinds in _scan_in_chunks(batch, get_shape, slice_cells):
                is_valid = np.array([scan is not None for scan in scans], bool)
                result_indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
                yield build_result(
                    list(filter(None, scans)), np.array(kinds, object)[is_valid]
                ).take(result_indices)

    # Marked nondeterministic so that a filter on the result does not evaluate the UDF a second time.
    image_udf = arrow_udf(read_images, result_type).asNondeterministic()
    return image_udf("row_data.images", "kind", "table_map.types", "table_map.metadata")


def _make_shape_cache(max_cells: int) -> Callable:
    """Return a memoized ``_compute_shape`` whose cache is cleared once more than ``max_cells`` cells were added."""
    cell_count = 0

    @lru_cache(maxsize=2**14)
    def get_shape(types: bytes, *args) -> _ImageShape | None:
        nonlocal cell_count
        if (cell_count := cell_count + len(types)) > max_cells:
            get_shape.cache_clear()
            cell_count = len(types)
        return _compute_shape(types, *args)

    return get_shape


def _scan_in_chunks(
    batch: tuple[pa.Array, ...], get_shape: Callable, chunk_cells: int
) -> Iterator[tuple[list, list]]:
    """Yield the scans and kinds of consecutive events, ending each chunk once it has at least ``chunk_cells`` cells."""
    scans, kinds, cell_count = [], [], 0
    for data, kind, types, metadata in zip(
        *(column.to_numpy(zero_copy_only=False) for column in batch)
    ):
        scans.append(
            scan := (
                None
                if data is None
                else _scan_images(data, kind, types, metadata, get_shape)
            )
        )
        kinds.append(kind)
        if (
            scan
            and (cell_count := cell_count + len(scan.slots) * len(types)) >= chunk_cells
        ):
            yield scans, kinds
            scans, kinds, cell_count = [], [], 0
    if scans:
        yield scans, kinds


def _count_changes(walks: list[_ImageScan], kinds: np.ndarray) -> pa.Array:
    image_counts = np.array([len(scan.slots) for scan in walks], np.int32)
    return pa.array(np.where(kinds == "update", image_counts // 2, image_counts))


def _build_changes(walks: list[_ImageScan], kinds: np.ndarray) -> pa.Array:
    images = _build_images(walks)
    counts = _count_changes(walks, kinds).to_numpy()
    has_old = np.repeat(kinds != "insert", counts)
    has_new = np.repeat(kinds != "delete", counts)
    offsets = _sizes_to_offsets(has_old.astype(int) + has_new)
    old = images.take(pa.array(offsets[:-1], mask=~has_old))
    new = images.take(pa.array(offsets[1:] - 1, mask=~has_new))
    return pa.ListArray.from_arrays(
        _sizes_to_offsets(counts),
        pa.StructArray.from_arrays([old, new], ["old_image", "new_image"]),
    )


def _build_images(walks: list[_ImageScan]) -> pa.ListArray:
    image_slots = list(chain.from_iterable(scan.slots for scan in walks))
    slots = np.frombuffer(b"".join(image_slots), np.uint8).reshape(-1, _SLOT_BYTES)
    type_codes, meta0, meta1, present, is_null, prefix_sizes, sizes = (
        np.ascontiguousarray(slots.T, np.int64)
    )
    sizes[prefix_sizes > 0] = list(chain.from_iterable(scan.lengths for scan in walks))

    event_starts = np.repeat(
        _sizes_to_offsets([len(scan.data) for scan in walks])[:-1],
        [len(scan.starts) for scan in walks],
    )
    image_starts = event_starts + np.fromiter(
        chain.from_iterable(scan.starts for scan in walks), np.int64
    )
    cell_offsets = _sizes_to_offsets(list(map(len, image_slots))) // _SLOT_BYTES
    byte_offsets = _sizes_to_offsets(prefix_sizes + sizes)
    value_starts = (
        byte_offsets[1:]
        - sizes
        + np.repeat(
            image_starts - byte_offsets[cell_offsets[:-1]], np.diff(cell_offsets)
        )
    )

    data = np.frombuffer(b"".join([*(scan.data for scan in walks), bytes(8)]), np.uint8)
    cells = to_cells(
        StoredValues(data, value_starts, sizes, type_codes, meta0, meta1),
        present > 0,
        is_null > 0,
    )
    return pa.ListArray.from_arrays(cell_offsets, cells)


def _sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _scan_images(
    data: bytes, kind: str, types: bytes, metadata: bytes, get_shape: Callable
) -> _ImageScan | None:
    """Scan one event's images. Return None unless they end exactly at the end of the payload."""
    bitmap_size = (len(types) + 7) // 8
    column_mask = (1 << len(types)) - 1
    offset, image_specs = 0, []
    for _ in range(2 if kind == "update" else 1):
        present = (
            int.from_bytes(data[offset : offset + bitmap_size], "little") & column_mask
        )
        image_specs.append((present, (present.bit_count() + 7) // 8))
        offset += bitmap_size
    has_columns = image_specs[0][0] or image_specs[-1][0]

    slots, starts, lengths = [], [], []
    while offset < len(data) and has_columns:
        for present, null_bitmap_size in image_specs:
            shape = get_shape(
                types, metadata, present, data[offset : offset + null_bitmap_size]
            )
            if shape is None:
                return None
            offset += null_bitmap_size
            slots.append(shape.slots)
            starts.append(offset)
            for fixed_size, prefix_size in shape.hops:
                offset += fixed_size + prefix_size
                lengths.append(
                    length := int.from_bytes(
                        data[offset - prefix_size : offset], "little"
                    )
                )
                offset += length
            offset += shape.tail
    return _ImageScan(data, slots, starts, lengths) if offset == len(data) else None


def _compute_shape(
    types: bytes, metadata: bytes, present: int, null_bitmap: bytes
) -> _ImageShape | None:
    null_bits = int.from_bytes(null_bitmap, "little")
    slots = []
    varlen_fields = []
    fixed_size = 0
    metadata_iter = iter(metadata)
    for ordinal, code in enumerate(types):
        meta0 = (
            next(metadata_iter, None)
            if code in Type.ONE_METADATA_BYTE or code in Type.TWO_METADATA_BYTES
            else 0
        )
        meta1 = next(metadata_iter, None) if code in Type.TWO_METADATA_BYTES else 0
        if meta0 is None or meta1 is None:
            return None
        if code in (Type.CHAR, Type.ENUM, Type.SET):
            code = meta0 if meta0 in (Type.ENUM, Type.SET) else Type.CHAR
        is_present = present >> ordinal & 1
        is_null = is_present and (null_bits & 1 or code == Type.NULL)
        null_bits >>= is_present
        value_sizes = (
            _get_value_sizes(code, meta0, meta1)
            if is_present and not is_null
            else (0, 0)
        )
        if value_sizes is None:
            return None
        slots += (code, meta0, meta1, is_present, is_null, *value_sizes)
        fixed_size += value_sizes[1]
        if value_sizes[0]:
            varlen_fields.append((fixed_size, value_sizes[0]))
            fixed_size = 0
    return _ImageShape(bytes(slots), varlen_fields, fixed_size)


def _get_value_sizes(code: int, meta0: int, meta1: int) -> tuple[int, int] | None:
    """Return a value's (length prefix size, fixed size), one of which is 0, or None if the metadata is invalid."""
    if code in _FIXED_BYTES:
        return (0, _FIXED_BYTES[code] + (meta0 + 1) // 2) if meta0 <= 6 else None
    if code in Type.STRINGS:
        is_long = meta0 != Type.CHAR if code == Type.CHAR else meta1 > 0
        return (2 if is_long else 1), 0
    if code == Type.DECIMAL:
        return (
            (
                0,
                sum(
                    size
                    for _, size in decimal_groups(meta0 - meta1) + decimal_groups(meta1)
                ),
            )
            if meta0 >= max(meta1, 1)
            else None
        )
    if code in Type.FLOATS:
        return (0, meta0) if meta0 in (4, 8) else None
    if code in Type.CHOICES:
        size = meta1 + (meta0 + 7) // 8 if code == Type.BIT else meta1
        return (0, size) if size <= 8 else None
    return meta0, 0
