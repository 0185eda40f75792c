"""Apply forwarding rules to a regular table, so that a backfill produces the same records as its binlog would.

Column types are known in advance, so each condition compiles to a plain predicate that Catalyst can
simplify and push down to the data source.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowtide.codes import ColumnType as Type
from rowtide.config import (
    LOGICAL_OPERATORS,
    Comparison,
    ConfigError,
    Rule,
    parse_comparison,
)
from rowtide.functions import times
from rowtide.functions.cells import as_text, make_cell
from rowtide.functions.comparisons import (
    EQUAL,
    GREATER,
    LESS,
    compare,
    operator_against_constant,
)
from rowtide.functions.records import record
from rowtide.functions.sql import Sql, is_in, literal, quoted, string_literal


class _TypedCell(NamedTuple):
    """A cell expression whose type is known."""

    code: int
    sql: Sql


def route_table(
    df: DataFrame, database: str, table: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return each row once per matching rule, with its ``rule_idx`` and JSON ``record``; ``$$N`` is the Nth column.

    Raises ``ConfigError`` before reading any rows if a rule for this table references an out-of-range column.
    """
    fields = df.schema.fields
    name_literals = string_literal(database), string_literal(table)
    conditions, records = {}, {}
    for rule_idx, rule in enumerate(rules or [Rule()]):
        if rule.database not in ("", database) or rule.table not in ("", table):
            continue
        if rule.last_ordinal >= len(fields):
            reason = (
                f"rule {rule_idx}: {database}.{table} has no column {rule.last_ordinal}"
            )
            raise ConfigError("bad_rule", reason)
        cells = (
            _field_to_cell(fields[ordinal])
            for ordinal in rule.columns or range(len(fields))
        )
        columns = ", ".join(as_text(cell.sql, cell.code) for cell in cells)
        conditions[rule_idx] = (
            _compile_condition(rule.where, fields) if rule.where else "true"
        )
        records[rule_idx] = record(f"array({columns})", *name_literals)
    if not conditions:
        return df.limit(0).selectExpr(
            "*", "int(NULL) AS rule_idx", "string(NULL) AS record"
        )

    matched_indices = ", ".join(
        f"if({condition}, {rule_idx}, -1)" for rule_idx, condition in conditions.items()
    )
    when_clauses = " ".join(
        f"WHEN {rule_idx} THEN {value}" for rule_idx, value in records.items()
    )
    return (
        df.where(" OR ".join(conditions.values()))
        .selectExpr(
            "*", f"explode(array_remove(array({matched_indices}), -1)) AS rule_idx"
        )
        .selectExpr("*", f"to_json(CASE rule_idx {when_clauses} END) AS record")
    )


def _compile_condition(expression: dict, fields: list[StructField]) -> Sql:
    if expression["op"] in LOGICAL_OPERATORS:
        left, right = (
            _compile_condition(expression[side], fields) for side in ("left", "right")
        )
        return f"({left} {expression['op']} {right})"
    comparison = parse_comparison(expression)
    if comparison.left is None and comparison.constant is None:
        return str(bool(comparison.outcomes))
    field = fields[comparison.right]
    if isinstance(
        field.dataType,
        {str: StringType, int: IntegralType}.get(type(comparison.constant), ()),
    ):
        return _pushdown_predicate(comparison, quoted(field.name))
    is_constant = comparison.left is None
    left = (
        _constant_to_cell(comparison.constant)
        if is_constant
        else _field_to_cell(fields[comparison.left])
    )
    flags = {
        "left_is_constant": str(is_constant),
        "for_equality": str(comparison.for_equality),
    }
    return f"({is_in(compare(left.sql, _field_to_cell(field).sql, **flags, left_type=left.code), sorted(comparison.outcomes))})"


def _pushdown_predicate(comparison: Comparison, column: Sql) -> Sql:
    """Compare a column with a constant of the same type, in a form that supports Parquet predicate pushdown.

    Nulls compare as an empty string or zero. That result is precomputed because ``coalesce`` would block pushdown.
    """
    constant = comparison.constant
    predicate = (
        f"{column} {operator_against_constant(comparison.outcomes)} {literal(constant)}"
    )
    null_default = type(constant)()
    null_matches = (
        LESS
        if constant < null_default
        else EQUAL if constant == null_default else GREATER
    ) in comparison.outcomes
    return (
        f"({column} IS NULL OR {predicate})"
        if null_matches
        else f"({column} IS NOT NULL AND {predicate})"
    )


def _constant_to_cell(constant: str | int | float) -> _TypedCell:
    if isinstance(constant, str):
        return _TypedCell(Type.VARCHAR, make_cell(Type.VARCHAR, s=literal(constant)))
    if isinstance(constant, int):
        return _TypedCell(Type.BIGINT, make_cell(Type.BIGINT, i=literal(constant)))
    return _TypedCell(Type.DOUBLE, make_cell(Type.DOUBLE, d=literal(constant)))


def _field_to_cell(field: StructField) -> _TypedCell:
    """Convert a column to the cell that MySQL would log for it. Nested types are serialized to JSON."""
    column = quoted(field.name)
    match field.dataType:
        case IntegralType() | BooleanType():
            type_code = Type.BIGINT
            cell_fields = {"i": f"bigint({column})"}
        case DecimalType(scale=scale):
            type_code = Type.DECIMAL
            cell_fields = {"s": f"replace(format_number({column}, {scale}), ',')"}
        case FractionalType():
            type_code = Type.DOUBLE
            cell_fields = {"d": f"double({column})"}
        case DateType():
            type_code = Type.DATE
            cell_fields = {"i": f"unix_date({column}) * {times.DAY}"}
        case TimestampNTZType():
            type_code = Type.DATETIME
            cell_fields = {"i": times.epoch_micros(column)}
        case TimestampType():
            type_code = Type.TIMESTAMP
            cell_fields = {"i": f"unix_micros({column})"}
        case DayTimeIntervalType():
            seconds = (
                f"CAST(CAST({column} AS INTERVAL DAY TO SECOND) AS DECIMAL(19, 6))"
            )
            type_code = Type.TIME
            cell_fields = {"i": f"bigint({seconds} * {times.SECOND})"}
        case BinaryType():
            type_code, cell_fields = Type.BLOB, {"b": column}
        case ArrayType() | MapType() | StructType():
            type_code = Type.VARCHAR
            cell_fields = {"s": f"to_json({column})"}
        case _:
            type_code = Type.VARCHAR
            cell_fields = {"s": f"string({column})"}
    return _TypedCell(
        type_code, make_cell(type_code, is_null=f"{column} IS NULL", **cell_fields)
    )
