"""Convert cells to string, integer, double, binary and timestamp values.

The conversions are deliberately lenient. A binlog mixes tables and has no schema to validate a rule against,
so every conversion is defined for every cell and no cell can fail a job.
"""

from collections.abc import Mapping

from rowtide.codes import ColumnType as Type
from rowtide.functions import floats, times
from rowtide.functions.binary import little_endian, utf8
from rowtide.functions.sql import Sql, is_in, floor_div

_INTEGER_PATTERN = r"r'\A[+-]?[0-9]++\z'"
_NUMBER_PATTERN = r"r'\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z'"
_NON_FINITE_PATTERN = r"r'(?i)\A(?:nan|[+-]?inf(?:inity)?)\z'"


def make_cell(
    type_code: Sql | int,
    *,
    present: Sql = "true",
    is_null: Sql = "false",
    i: Sql = "bigint(NULL)",
    d: Sql = "double(NULL)",
    s: Sql = "string(NULL)",
    b: Sql = "binary(NULL)",
) -> Sql:
    """Build a cell struct with the given fields."""
    return (
        f"named_struct('type_code', {type_code}, 'present', {present}, 'is_null', {is_null}, "
        f"'i', {i}, 'd', {d}, 's', {s}, 'b', {b})"
    )


ABSENT_CELL = make_cell("int(NULL)", present="false")


def has_type(cell: Sql, *codes: int) -> Sql:
    """Check whether the cell's type is one of ``codes``."""
    return is_in(f"{cell}.type_code", codes)


def is_null_or_absent(cell: Sql) -> Sql:
    """Check whether the cell is NULL or absent."""
    return f"({cell}.is_null OR NOT {cell}.present)"


def cells_differ(left: Sql, right: Sql) -> Sql:
    """Check whether two present cells differ in value. Type codes are ignored, so type widening is not a change."""
    same_value = " AND ".join(f"{left}.{field} <=> {right}.{field}" for field in "idsb")
    return (
        f"({left}.is_null != {right}.is_null OR NOT ({left}.is_null OR {same_value}))"
    )


def dispatch_by_type(
    cell: Sql, branches: Mapping[tuple[int, ...], Sql], known_type: int | None = None
) -> Sql:
    """Select the branch for the cell's type, or null. Passing ``known_type`` prunes the others from the plan."""
    if known_type is not None:
        return next(
            (expr for codes, expr in branches.items() if known_type in codes), "NULL"
        )
    return f"CASE {' '.join(f'WHEN {has_type(cell, *codes)} THEN {expr}' for codes, expr in branches.items())} END"


def as_text(cell: Sql, known_type: int | None = None) -> Sql:
    """Convert a cell to the canonical string used for forwarding. NULL and absent cells become empty strings."""
    text_by_type = {
        (*Type.STRINGS, Type.DECIMAL): f"{cell}.s",
        Type.WHOLE_NUMBERS: f"string({cell}.i)",
        Type.DATETIMES + Type.TIMESTAMPS: times.timestamp_text(f"{cell}.i"),
        Type.FLOATS: floats.format_six_decimals(f"{cell}.d"),
        Type.BLOBS: utf8(f"{cell}.b"),
        Type.DATES: f"string({times.date(f'{cell}.i')})",
        Type.TIMES: times.duration_text(f"{cell}.i"),
        Type.OPAQUE: f"hex({cell}.b)",
    }
    return f"coalesce(if({is_null_or_absent(cell)}, NULL, {dispatch_by_type(cell, text_by_type, known_type)}), '')"


def as_long(cell: Sql) -> Sql:
    """Convert a cell to BIGINT, defaulting to 0 if it cannot be converted.

    Fractions are truncated, temporal types become seconds, strings must be integer literals, and a blob's first
    eight bytes are decoded as little-endian.
    """
    in_range = f"{cell}.d >= -{floats.LONG_RANGE} AND {cell}.d < {floats.LONG_RANGE}"
    return f"""coalesce(CASE
        WHEN {is_null_or_absent(cell)} THEN 0L
        WHEN {has_type(cell, *Type.WHOLE_NUMBERS)} THEN {cell}.i
        WHEN {has_type(cell, Type.DECIMAL)} THEN try_cast(substring_index({cell}.s, '.', 1) AS BIGINT)
        WHEN {has_type(cell, *Type.STRINGS)} THEN if({cell}.s RLIKE {_INTEGER_PATTERN}, try_cast({cell}.s AS BIGINT), 0L)
        WHEN {has_type(cell, *Type.INSTANTS)} THEN {floor_div(f"{cell}.i", times.SECOND)}
        WHEN {has_type(cell, *Type.FLOATS)} THEN if({in_range}, bigint({cell}.d), 0L)
        WHEN {has_type(cell, *Type.TIMES)} THEN {cell}.i DIV {times.SECOND}
        WHEN {has_type(cell, *Type.BLOBS)} THEN {little_endian(f"{cell}.b", 0, 8)} END, 0L)"""


def as_double(cell: Sql) -> Sql:
    """Convert a cell to DOUBLE. Floats, decimals and numeric strings keep their fraction; others use ``as_long``."""
    parsed = f"try_cast({cell}.s AS DOUBLE)"
    return f"""coalesce(CASE
        WHEN {is_null_or_absent(cell)} THEN 0D
        WHEN {has_type(cell, *Type.FLOATS)} THEN {cell}.d
        WHEN {has_type(cell, Type.DECIMAL)} THEN {parsed}
        WHEN NOT {has_type(cell, *Type.STRINGS)} THEN double({as_long(cell)})
        WHEN {cell}.s RLIKE {_NUMBER_PATTERN} THEN if(abs({parsed}) < {floats.INFINITY}, {parsed}, 0D)
        WHEN {cell}.s RLIKE {_NON_FINITE_PATTERN} THEN {parsed} END, 0D)"""


def as_binary(cell: Sql) -> Sql:
    """Convert a cell to BINARY: its raw bytes, UTF-8 text or IEEE 754 double. Other cells yield empty bytes."""
    return f"""coalesce(CASE
        WHEN {is_null_or_absent(cell)} THEN X''
        WHEN {has_type(cell, *Type.STRINGS)} THEN binary({cell}.s)
        WHEN {has_type(cell, *Type.FLOATS)} THEN {floats.to_bytes(f"{cell}.d")}
        WHEN {has_type(cell, *Type.BLOBS, *Type.OPAQUE, *Type.CHOICES)} THEN {cell}.b END, X'')"""


def as_timestamp(cell: Sql) -> Sql:
    """Convert a cell to a UTC ``timestamp_ntz``, or null outside the years 1 to 9999.

    Dates, datetimes and timestamps keep microsecond precision; other cells use ``as_long`` as epoch seconds.
    """
    is_instant = f"{has_type(cell, *Type.INSTANTS)} AND NOT {is_null_or_absent(cell)}"
    micros = f"if({is_instant}, {cell}.i, {as_long(cell)} * {times.SECOND})"
    in_range = f"{as_long(cell)} >= {times.FIRST_SECOND} AND {as_long(cell)} <= {times.LAST_SECOND}"
    return f"if({in_range}, {times.timestamp(micros)}, NULL)"
