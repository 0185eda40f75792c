"""Helpers for composing Spark SQL expressions."""

from collections.abc import Iterable

Sql = str


def is_in(value: Sql, codes: Iterable[int]) -> Sql:
    """Check whether ``value`` is one of the integer ``codes``."""
    return f"{value} IN ({', '.join(map(str, codes))})"


def bind(name: str, value: Sql, body: Sql) -> Sql:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated once even inside a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def floor_div(value: Sql, divisor: int) -> Sql:
    """Divide integers, rounding toward negative infinity."""
    return f"(({value} - pmod({value}, {divisor})) DIV {divisor})"


def ordinals(count: Sql) -> Sql:
    """Build the array 0, 1, ..., ``count - 1``. Unlike ``sequence``, it is empty when ``count`` is 0."""
    return f"slice(sequence(0, {count}), 1, {count})"


def binary_literal(value: Iterable[int]) -> Sql:
    """Build a BINARY literal."""
    return f"X'{bytes(value).hex()}'"


def string_literal(value: str) -> Sql:
    """Build a STRING literal that is safe for any characters, regardless of how the session parses escapes."""
    return f"CAST({binary_literal(value.encode())} AS STRING)"


def literal(value: str | int | float) -> Sql:
    """Build a STRING, BIGINT or DOUBLE literal."""
    if isinstance(value, str):
        return string_literal(value)
    return f"{value}L" if isinstance(value, int) else f"double('{value!r}')"


def quoted(name: str) -> Sql:
    """Quote and escape a column name so that it can contain any characters."""
    return f"`{name.replace('`', '``')}`"
