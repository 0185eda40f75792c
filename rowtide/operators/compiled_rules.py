"""Compile rules known before the job starts into SQL predicates over the cells they reference.

Rules are evaluated before deduplication, so the shuffle includes only changes that a rule matches or reports as
skipped, and only the text values needed downstream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from rowtide.config import LOGICAL_OPERATORS, Rule, parse_comparison
from rowtide.functions.cells import as_double, as_long, as_text
from rowtide.functions.comparisons import UNORDERED, compare, operator_against_constant
from rowtide.functions.records import texts
from rowtide.functions.sql import Sql, is_in, literal, string_literal
from rowtide.operators.changes import current_image_expr
from rowtide.schemas import CHANGE_KEY, TABLE_KEY

# Above these limits, query plan overhead outweighs the savings, so the rules are evaluated as data instead.
MAX_RULES, MAX_COMPARISONS = 48, 96

_CELL_CONVERSIONS = {
    str: ("text", as_text),
    int: ("long", as_long),
    float: ("double", as_double),
}


def can_compile(rules: Sequence[Rule]) -> bool:
    """Return whether the rules are within the size limits of ``route_compiled``."""
    return (
        len(rules) <= MAX_RULES
        and sum(len(rule.steps) for rule in rules) <= MAX_COMPARISONS
    )


def route_compiled(
    changes: DataFrame, rules: Sequence[Rule], prefer_old: bool = False
) -> DataFrame:
    """Route changes like ``rules.route``, using compiled predicates and omitting the receiver columns."""
    inputs = _ConditionInputs()
    bitmask_terms = [
        f"if({_scope_predicate(rule)} AND (width <= {rule.last_ordinal} OR {inputs.condition(rule.where)}), {1 << index}L, 0L)"
        for index, rule in enumerate(rules)
    ]
    text_by_ordinal = {
        ordinal: f"text_{ordinal}" for rule in rules for ordinal in rule.tested
    }
    payload_exprs = [
        name for name in text_by_ordinal.values() if name in inputs.readings
    ]
    if missing_ordinals := [
        ordinal
        for ordinal, name in text_by_ordinal.items()
        if name not in payload_exprs
    ]:
        payload_exprs.append(
            f"{texts(_cell_array_expr(missing_ordinals))} AS other_texts"
        )
        text_by_ordinal |= {
            ordinal: f"other_texts[{index}]"
            for index, ordinal in enumerate(missing_ordinals)
        }
    projections = {rule.columns: f"columns_{index}" for index, rule in enumerate(rules)}
    payload_exprs += [
        f"{texts(_cell_array_expr(columns) if columns else 'image')} AS {name}"
        for columns, name in projections.items()
    ]

    def build_rule_case(values: Sequence[Sql | int]) -> Sql:
        return f"CASE rule_idx {' '.join(f'WHEN {index} THEN {value}' for index, value in enumerate(values))} END"

    dedup_key = [*CHANGE_KEY, *TABLE_KEY, "op", "width", "reached"]
    tested_text_exprs = [
        f"array({', '.join(map(text_by_ordinal.get, rule.tested))})" for rule in rules
    ]
    return (
        changes.selectExpr(
            *CHANGE_KEY,
            *TABLE_KEY,
            "op",
            f"{current_image_expr(prefer_old=prefer_old)} AS image",
        )
        .selectExpr("*", "size(image) AS width", *inputs.columns())
        # Exploding a single-element array blocks predicate pushdown, which would evaluate the rules twice.
        .selectExpr("*", f"explode(array({' + '.join(bitmask_terms)})) AS reached")
        .where("reached != 0")
        .selectExpr(*dedup_key, *payload_exprs)
        .dropDuplicates(dedup_key)
        .withColumn("rule_idx", explode(lit(list(range(len(rules))))))
        .where("getbit(reached, rule_idx) = 1")
        .withColumn(
            "skipped",
            expr(f"width <= {build_rule_case([rule.last_ordinal for rule in rules])}"),
        )
        .selectExpr(
            *(*CHANGE_KEY, *TABLE_KEY, "op", "rule_idx", "skipped"),
            f"if(skipped, NULL, {build_rule_case([projections[rule.columns] for rule in rules])}) AS columns",
            f"if(skipped, NULL, CAST({build_rule_case(tested_text_exprs)} AS array<string>)) AS tested_texts",
        )
    )


class _ConditionInputs:
    """Collects the cell conversions and cell-to-cell comparisons used by conditions, so each is computed once."""

    def __init__(self):
        self.readings: dict[str, Sql] = {}
        self.pairs: dict[Sql, int] = {}

    def condition(self, expression: dict | None) -> Sql:
        """Compile a rule's ``where`` expression into a SQL predicate over ``columns``."""
        if expression is None:
            return "true"
        if expression["op"] in LOGICAL_OPERATORS:
            return f"({self.condition(expression['left'])} {expression['op']} {self.condition(expression['right'])})"
        comparison = parse_comparison(expression)
        if comparison.left is not None:
            pair = f"struct({_cell_array_expr([comparison.left, comparison.right])} AS cells, {comparison.for_equality} AS exact)"
            return f"({is_in(f'outcomes[{self.pairs.setdefault(pair, len(self.pairs))}]', comparison.outcomes)})"
        if comparison.constant is None:
            return str(bool(comparison.outcomes))
        type_name, convert = _CELL_CONVERSIONS[type(comparison.constant)]
        self.readings[name := f"{type_name}_{comparison.right}"] = convert(
            _cell_expr(comparison.right)
        )
        predicate = f"({name} {operator_against_constant(comparison.outcomes)} {literal(comparison.constant)})"
        return (
            f"if(isnan({name}), {UNORDERED in comparison.outcomes}, {predicate})"
            if type_name == "double"
            else predicate
        )

    def columns(self) -> list[Sql]:
        """Return the column expressions required by the conditions compiled so far."""
        columns = [f"{value} AS {name}" for name, value in self.readings.items()]
        outcome_expr = compare(
            "pair.cells[0]",
            "pair.cells[1]",
            left_is_constant="false",
            for_equality="pair.exact",
        )
        if self.pairs:
            columns.append(
                f"transform(array({', '.join(self.pairs)}), pair -> {outcome_expr}) AS outcomes"
            )
        return columns


def _scope_predicate(rule: Rule) -> Sql:
    scope = zip(TABLE_KEY, (rule.database, rule.table))
    return (
        " AND ".join(
            f"{column} = {string_literal(name)}" for column, name in scope if name
        )
        or "true"
    )


def _cell_expr(ordinal: int) -> Sql:
    return f"get(image, {ordinal})"


def _cell_array_expr(ordinals: Sequence[int]) -> Sql:
    return f"array({', '.join(map(_cell_expr, ordinals))})"
