"""Compare cells with constants and with other cells.

A comparison has one of four outcomes, and each rule operator accepts a fixed set of them. That makes every
condition true or false, never unknown: ``!=``, ``<`` and ``<=`` are the negations of ``=``, ``>=`` and ``>``,
so they are true for unordered operands such as NULL or NaN.
"""

from rowtide.codes import ColumnType as Type
from rowtide.functions.cells import (
    as_binary,
    as_double,
    as_long,
    as_text,
    dispatch_by_type,
    has_type,
    is_null_or_absent,
)
from rowtide.functions.sql import Sql, bind
from rowtide.functions.times import SECOND

OUTCOMES = LESS, EQUAL, GREATER, UNORDERED = range(4)

# Maps each rule comparison operator to the outcomes for which it is true.
OUTCOMES_BY_OPERATOR = {
    "=": frozenset({EQUAL}),
    "!=": frozenset({LESS, GREATER, UNORDERED}),
    ">": frozenset({GREATER}),
    ">=": frozenset({GREATER, EQUAL}),
    "<": frozenset({LESS, UNORDERED}),
    "<=": frozenset({LESS, EQUAL, UNORDERED}),
}

# The operator in "column <op> constant", keyed by the outcomes of comparing the constant with the column.
_OPERATORS = {
    (EQUAL,): "=",
    (LESS, GREATER): "!=",
    (LESS,): ">",
    (LESS, EQUAL): ">=",
    (GREATER,): "<",
    (EQUAL, GREATER): "<=",
}


def operator_against_constant(outcomes: frozenset[int]) -> str:
    """Return the SQL operator for "column <op> constant", given ``outcomes`` with the constant as left operand."""
    return _OPERATORS[tuple(sorted(outcomes - {UNORDERED}))]


def compare(
    left: Sql,
    right: Sql,
    *,
    left_is_constant: Sql,
    for_equality: Sql,
    left_type: int | None = None,
) -> Sql:
    """Return the outcome of comparing two cells, coercing both to the left cell's type.

    A constant is passed as the left cell; against it, a NULL or absent cell counts as an empty string or zero.
    Between two columns, NULL or absent cells equal only each other and are unordered. Instants are ordered by
    whole seconds, but equality uses microseconds. Passing a known ``left_type`` shortens the expression.
    """

    def compare_as(converter, outcome: Sql = _order("sides[0]", "sides[1]")) -> Sql:
        return bind(
            "sides",
            f"transform(array({left}, {right}), side -> {converter('side')})",
            outcome,
        )

    right_fraction = (
        f"if({has_type(right, *Type.INSTANTS)}, pmod({right}.i, {SECOND}), 0L)"
    )
    fractions_differ = f"{has_type(left, *Type.INSTANTS)} AND pmod({left}.i, {SECOND}) != {right_fraction}"
    both_exact = f"{has_type(left, Type.DECIMAL)} AND {has_type(right, Type.DECIMAL, *Type.WHOLE_NUMBERS)}"
    exact_order = f"""if(sides[0].sign < 0 AND sides[1].sign < 0,
        {_order("sides[1]", "sides[0]")}, {_order("sides[0]", "sides[1]")})"""
    float_order = f"if(isnan(sides[0]) OR isnan(sides[1]), {UNORDERED}, {_order('sides[0]', 'sides[1]')})"
    outcome_by_type = {
        Type.STRINGS: compare_as(as_text),
        Type.WHOLE_NUMBERS
        + Type.TIMES
        + Type.INSTANTS: (
            f"if({for_equality} AND {fractions_differ}, {UNORDERED}, {compare_as(as_long)})"
        ),
        # Rounding is monotonic, so an exact comparison is needed only when the doubles are equal.
        (Type.DECIMAL, *Type.FLOATS): compare_as(
            as_double,
            f"if(sides[0] = sides[1] AND {both_exact}, {compare_as(_decimal_sort_key, exact_order)}, {float_order})",
        ),
        Type.BLOBS: compare_as(as_binary),
    }
    return f"""if(NOT ({left_is_constant}) AND ({is_null_or_absent(left)} OR {is_null_or_absent(right)}),
        if({for_equality} AND {is_null_or_absent(left)} AND {is_null_or_absent(right)}, {EQUAL}, {UNORDERED}),
        coalesce({dispatch_by_type(left, outcome_by_type, left_type)}, {UNORDERED}))"""


def _order(left: Sql, right: Sql) -> Sql:
    return f"CASE WHEN {left} < {right} THEN {LESS} WHEN {left} = {right} THEN {EQUAL} ELSE {GREATER} END"


def _decimal_sort_key(cell: Sql) -> Sql:
    """Build a struct that sorts decimals and integers by sign, then magnitude. Spark's DECIMAL has only 38 digits."""
    integer_part = "trim(LEADING '-0' FROM substring_index(number, '.', 1))"
    return bind(
        "number",
        f"coalesce({cell}.s, string({cell}.i))",
        f"""named_struct(
            'sign', CASE WHEN trim(BOTH '-0.' FROM number) = '' THEN 0 WHEN number LIKE '-%' THEN -1 ELSE 1 END,
            'places', length({integer_part}),
            'whole', {integer_part},
            'fraction', trim(TRAILING '0' FROM split_part(number, '.', 2)))""",
    )
