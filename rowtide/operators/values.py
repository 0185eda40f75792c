"""Decode the binary values in a batch of row images into cells, vectorized by column type."""

import re
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide import codes
from rowtide.codes import ColumnType as Type
from rowtide.functions.times import DAY, SECOND
from rowtide.workspace import register_pickle_by_value

register_pickle_by_value(__name__, codes.__name__)


class StoredValues(NamedTuple):
    """Encoded values in ``data``, which ends with eight padding bytes. ``x`` and ``y`` are column metadata bytes."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    type_codes: np.ndarray
    x: np.ndarray
    y: np.ndarray

    def pick(self, indices: np.ndarray) -> Self:
        return type(self)(self.data, *(column[indices] for column in self[1:]))

    def numbers(self, byte_order: str = "<", signed: bool = False) -> np.ndarray:
        """Decode values of up to eight bytes as 64-bit integers."""
        words = (
            np.lib.stride_tricks.sliding_window_view(self.data, 8)[self.starts]
            .view(f"{byte_order}u8")
            .ravel()
        )
        unused_bits = (64 - 8 * self.sizes).astype(np.uint8)
        left_aligned = words << unused_bits if byte_order == "<" else words
        return (
            (left_aligned.astype(np.int64) if signed else left_aligned) >> unused_bits
        ).astype(np.int64)

    def raw(self) -> pa.Array:
        """Return each value's bytes by viewing ``data`` as alternating gaps and values, then dropping the gaps."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.starts + self.sizes]).ravel()]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return segments.take(np.arange(1, len(segments), 2)).cast(pa.binary())


def to_cells(
    values: StoredValues, present: np.ndarray, is_null: np.ndarray
) -> pa.StructArray:
    """Decode each value into a cell. Zero and invalid dates become NULL cells."""
    decoders = {
        ("i", pa.int64()): [
            (Type.INTEGERS, lambda subset: subset.numbers(signed=True)),
            ((Type.ENUM, Type.SET), StoredValues.numbers),
            ((Type.BIT,), lambda subset: subset.numbers(">")),
            ((Type.YEAR,), _years),
            (Type.DATES, _dates),
            ((Type.DATETIME,), _datetimes),
            ((Type.OLD_DATETIME,), _old_datetimes),
            (Type.TIMESTAMPS, _timestamps),
            ((Type.TIME,), _times),
            ((Type.OLD_TIME,), _old_times),
        ],
        ("d", pa.float64()): [(Type.FLOATS, _floats)],
        ("s", pa.string()): [(Type.STRINGS, _texts), ((Type.DECIMAL,), _decimals)],
        ("b", pa.binary()): [
            ((*Type.BLOBS, *Type.OPAQUE, *Type.CHOICES), StoredValues.raw)
        ],
    }
    effective_types = np.where(present & ~is_null, values.type_codes, Type.NULL)
    fields = {}
    for (name, arrow_type), field_decoders in decoders.items():
        selections = [
            (np.flatnonzero(np.isin(effective_types, type_codes)), decode)
            for type_codes, decode in field_decoders
        ]
        chunks = [
            (indices, pa.array(decode(values.pick(indices)), arrow_type))
            for indices, decode in selections
            if len(indices)
        ]
        fields[name] = _scatter(chunks, len(effective_types), arrow_type)
    is_invalid_date = np.isin(effective_types, Type.INSTANTS) & fields[
        "i"
    ].is_null().to_numpy(zero_copy_only=False)
    metadata = {
        "type_code": values.type_codes.astype(np.int32),
        "present": present,
        "is_null": is_null | is_invalid_date,
    }
    return pa.StructArray.from_arrays(
        [*metadata.values(), *fields.values()], [*metadata, *fields]
    )


def decimal_groups(digits: int) -> list[tuple[int, int]]:
    """Return (digit count, byte size) for each group on one side of the decimal point, nearest the point first."""
    return [(9, 4)] * (digits // 9) + [(digits % 9, (digits % 9 + 1) // 2)] * (
        digits % 9 > 0
    )


def _scatter(
    chunks: list[tuple[np.ndarray, pa.Array]], length: int, arrow_type: pa.DataType
) -> pa.Array:
    """Build an array with each chunk's values at its indices, and nulls elsewhere."""
    source_indices = np.zeros(length, np.int64)
    offset = 1
    for indices, _ in chunks:
        source_indices[indices] = np.arange(offset, offset := offset + len(indices))
    return pa.concat_arrays(
        [pa.nulls(1, arrow_type), *(chunk for _, chunk in chunks)]
    ).take(source_indices)


def _floats(values: StoredValues) -> np.ndarray:
    bits = values.numbers()
    float32_values = (
        np.where(values.sizes == 4, bits, 0).astype(np.uint32).view(np.float32)
    )
    return np.where(values.sizes == 4, float32_values, bits.view(np.float64))


def _texts(values: StoredValues) -> pa.Array:
    """Decode UTF-8 strings, replacing each invalid byte with U+FFFD."""
    raw = values.raw()
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        is_non_ascii = pc.invert(pc.string_is_ascii(raw.view(pa.string())))
        escaped = (
            text.decode(errors="surrogateescape")
            for text in raw.filter(is_non_ascii).to_pylist()
        )
        sanitized = [
            re.sub(r"[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", text)
            for text in escaped
        ]
        return pc.replace_with_mask(
            raw.view(pa.string()), is_non_ascii, pa.array(sanitized, pa.string())
        )


def _decimals(values: StoredValues) -> pa.Array:
    """Decode decimals to strings, preserving scale. The high bit is the sign; negatives have all bits inverted."""
    decimal_specs = values.x * 256 + values.y
    chunks = []
    for precision, scale in (
        divmod(spec, 256) for spec in np.unique(decimal_specs).tolist()
    ):
        indices = np.flatnonzero((values.x == precision) & (values.y == scale))
        integer_groups = decimal_groups(precision - scale)[::-1]
        is_negative = values.data[values.starts[indices]] < 0x80
        digit_strings = list(
            _decode_digit_groups(
                values.pick(indices),
                integer_groups + decimal_groups(scale),
                is_negative,
            )
        )
        integer_part = pc.ascii_ltrim(
            pc.binary_join_element_wise("", *digit_strings[: len(integer_groups)], ""),
            "0",
        )
        prefix_parts = (
            pc.if_else(is_negative, "-", ""),
            pc.ascii_lpad(integer_part, 1, "0"),
            "." if scale else "",
        )
        chunks.append(
            (
                indices,
                pc.binary_join_element_wise(
                    *prefix_parts, *digit_strings[len(integer_groups) :], ""
                ),
            )
        )
    return _scatter(chunks, len(decimal_specs), pa.string())


def _decode_digit_groups(
    decimals: StoredValues, groups: list[tuple[int, int]], is_negative: np.ndarray
) -> Iterator[pa.Array]:
    starts = decimals.starts
    for digits, size in groups:
        bits = decimals._replace(starts=starts, sizes=np.int64(size)).numbers(">")
        group_values = np.where(is_negative, ~bits, bits) & (2 ** (8 * size - 1) - 1)
        yield pc.ascii_lpad(pa.array(group_values).cast(pa.string()), digits, "0")
        starts = starts + size


def _years(values: StoredValues) -> np.ndarray:
    years = values.numbers()
    return np.where(years == 0, 0, years + 1900)


def _dates(values: StoredValues) -> np.ma.MaskedArray:
    packed = values.numbers()
    return _to_epoch_micros(packed >> 9, packed >> 5 & 15, packed & 31)


def _datetimes(values: StoredValues) -> np.ma.MaskedArray:
    packed, micros = _split_fraction(values.numbers(">"), values.x)
    year, month = np.divmod((packed >> 22) - 2**17, 13)
    return (
        _to_epoch_micros(
            year,
            month,
            packed >> 17 & 31,
            packed >> 12 & 31,
            packed >> 6 & 63,
            packed & 63,
        )
        + micros
    )


def _old_datetimes(values: StoredValues) -> np.ma.MaskedArray:
    digits = values.numbers()
    return _to_epoch_micros(
        digits // 10**10,
        *(digits // 10**exponent % 100 for exponent in (8, 6, 4, 2, 0)),
    )


def _timestamps(values: StoredValues) -> np.ma.MaskedArray:
    packed = np.where(
        values.type_codes == Type.TIMESTAMP, values.numbers(">"), values.numbers("<")
    )
    seconds, micros = _split_fraction(packed, values.x)
    return np.ma.masked_array(seconds * SECOND + micros, packed == 0)


def _times(values: StoredValues) -> np.ndarray:
    signed = values.numbers(">") - (1 << 8 * values.sizes - 1)
    hms, micros = _split_fraction(np.abs(signed), values.x)
    return np.sign(signed) * (
        _time_to_micros(hms >> 12, hms >> 6 & 63, hms & 63) + micros
    )


def _old_times(values: StoredValues) -> np.ndarray:
    signed = values.numbers(signed=True)
    digits = np.abs(signed)
    return np.sign(signed) * _time_to_micros(
        digits // 10_000, digits // 100 % 100, digits % 100
    )


def _split_fraction(
    packed: np.ndarray, precision: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split packed values into the non-fractional part and microseconds. The fraction uses a byte per two digits."""
    fraction_bytes = (precision + 1) // 2
    integer_part = packed.astype(np.uint64) >> (8 * fraction_bytes).astype(np.uint8)
    return integer_part.astype(np.int64), (
        packed & (1 << 8 * fraction_bytes) - 1
    ) * 100 ** (3 - fraction_bytes)


def _time_to_micros(hours, minutes, seconds):
    return ((hours * 60 + minutes) * 60 + seconds) * SECOND


def _to_epoch_micros(year, month, day, hour=0, minute=0, second=0) -> np.ma.MaskedArray:
    """Convert date and time fields to epoch microseconds, masking invalid values and years outside 1 to 9999."""
    months = ((year - 1970) * 12 + month - 1).astype("datetime64[M]")
    days = months.astype("datetime64[D]") + (day - 1)
    is_valid_date = (
        (year >= 1)
        & (year <= 9999)
        & (month >= 1)
        & (month <= 12)
        & (days.astype("datetime64[M]") == months)
    )
    is_valid = is_valid_date & (hour < 24) & (minute < 60) & (second < 60)
    return np.ma.masked_array(
        days.astype(np.int64) * DAY + _time_to_micros(hour, minute, second), ~is_valid
    )
