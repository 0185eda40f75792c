"""Decode integers, bitmaps and text from binary columns. Offsets are zero-based."""

from rowtide.functions.sql import Sql

# The well-formed UTF-8 byte sequences (The Unicode Standard, table 3-7), with each byte as a Latin-1 character.
_VALID_UTF8_PATTERN = "|".join(
    [
        r"[\x00-\x7F]",
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    ]
)
_UP_TO_INVALID_BYTE = rf"\G((?:{_VALID_UTF8_PATTERN})*+)[\x80-\xFF]"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}".encode().decode("latin-1")


def bytes_at(data: Sql, offset: Sql | int, length: Sql | int | None = None) -> Sql:
    """Slice up to ``length`` bytes of ``data`` from ``offset``, or all remaining bytes if ``length`` is None."""
    start = offset + 1 if isinstance(offset, int) else f"{offset} + 1"
    return (
        f"substring({data}, {start})"
        if length is None
        else f"substring({data}, {start}, {length})"
    )


def big_endian(data: Sql, sql_type: str = "BIGINT") -> Sql:
    """Decode up to eight bytes as a big-endian integer, or null if empty. Only eight-byte values can be negative."""
    return f"CAST(conv(hex({data}), 16, -10) AS {sql_type})"


def byte_at(data: Sql, offset: Sql | int) -> Sql:
    """Read one unsigned byte as an INT, or null if ``offset`` is past the end of ``data``."""
    return big_endian(bytes_at(data, offset, 1), "INT")


def little_endian(data: Sql, offset: int, width: int) -> Sql:
    """Decode a little-endian integer: INT below four bytes, otherwise BIGINT. Missing high bytes count as zero."""
    reversed_bytes = ", ".join(
        bytes_at(data, offset + index, 1) for index in reversed(range(width))
    )
    return big_endian(f"concat({reversed_bytes})", "INT" if width < 4 else "BIGINT")


def bit_is_set(bitmap: Sql, index: Sql) -> Sql:
    """Check whether bit ``index`` is set in an LSB-first bitmap."""
    return f"(getbit({byte_at(bitmap, f'shiftright({index}, 3)')}, {index} & 7) = 1)"


def first_bits(bitmap: Sql, num_bits: Sql) -> Sql:
    """Return the first ``num_bits`` bits of a bitmap, with the trailing padding masked to zero."""
    num_full_bytes = f"shiftright({num_bits}, 3)"
    last_byte = f"coalesce({byte_at(bitmap, num_full_bytes)}, 0) & (shiftleft(1, {num_bits} & 7) - 1)"
    return f"concat({bytes_at(bitmap, 0, num_full_bytes)}, unhex(hex({last_byte})))"


def utf8(data: Sql) -> Sql:
    """Decode ``data`` as UTF-8, replacing each invalid byte with U+FFFD.

    ``make_valid_utf8`` is unsuitable: it emits a single U+FFFD for an entire truncated multi-byte sequence.
    """
    sanitized = f"regexp_replace(decode({data}, 'ISO-8859-1'), r'{_UP_TO_INVALID_BYTE}', '$1{_REPLACEMENT_CHAR}')"
    return f"CAST(if(is_valid_utf8(CAST({data} AS STRING)), {data}, encode({sanitized}, 'ISO-8859-1')) AS STRING)"
