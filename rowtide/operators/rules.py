"""Apply forwarding rules to row changes.

Rules are represented as data: each change or event gets an array of its in-scope ``rules``, which a single
fixed expression evaluates. The input is scanned once, nothing is shuffled by rule, and the query plan is the same
size for one rule as for thousands across a fleet. A short fixed list is compiled instead (see ``compiled_rules``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from rowtide.config import MATCH
from rowtide.functions.comparisons import compare
from rowtide.functions.records import record, texts
from rowtide.functions.sql import Sql, bind
from rowtide.operators import changes as change_ops
from rowtide.operators.compiled_rules import can_compile, route_compiled
from rowtide.operators.rule_sets import FixedRules, FleetRules, RuleSet
from rowtide.schemas import CHANGE_KEY, TABLE_KEY


def route(changes: DataFrame, rules: RuleSet, prefer_old: bool = False) -> DataFrame:
    """Return one row per distinct change and rule that matches or skips it; a change may match multiple rules.

    A rule skips a change if it references an ordinal beyond the end of the row image. These rows have ``skipped``
    set; the others hold the rule's projected ``columns`` as text and its condition columns in ``tested_texts``.
    """
    if isinstance(rules, FixedRules) and can_compile(rules.rules):
        return route_compiled(
            rules.in_scope(changes), rules.rules, prefer_old
        ).withColumn("dest", lit(rules.dest))
    scoped_changes = rules.attach(
        change_ops.with_current_image(rules.in_scope(changes), prefer_old)
    )
    matched_or_skipped = f"filter(rules, rule -> if({_skip_predicate('image')}, true, {_condition_predicate('image')}))"
    return scoped_changes.selectExpr(
        "* EXCEPT (rules)", f"explode({matched_or_skipped}) AS rule"
    ).selectExpr(
        *(*CHANGE_KEY, *TABLE_KEY, "op", "rule.rule_idx"),
        f"{_skip_predicate('image')} AS skipped",
        f"if({_skip_predicate('image')}, NULL, {_projection_expr('image')}) AS columns",
        f"if({_skip_predicate('image')}, NULL, {texts('transform(rule.tested, ordinal -> image[ordinal])')}) AS tested_texts",
        *rules.receiver,
    )


def with_request_bodies(events: DataFrame, with_op: bool = False) -> DataFrame:
    """Build each event's JSON request ``body`` from its ``bundle`` and ``rules``.

    The body contains ``record_count`` records, ordered by rule and then by row, and is null if there are none.
    ``skips`` lists the ``rule_idx`` and ``row_idx`` of each change that a rule skipped. Records do not distinguish
    inserts, updates and deletes unless ``with_op`` is set, which adds an ``op`` key.
    """
    matches = f"filter(bundle, change -> {_match_predicate('change.image')})"
    records = f"transform({matches}, change -> {record(_projection_expr('change.image'), op='op' if with_op else None)})"
    skipped_changes = f"filter(bundle, change -> {_skip_predicate('change.image')})"
    skips = (
        f"transform({skipped_changes}, change -> struct(rule.rule_idx, change.row_idx))"
    )
    return _with_json_body(
        events.selectExpr(
            "* EXCEPT (rules, bundle)",
            f"flatten(transform(rules, rule -> {records})) AS records",
            f"flatten(transform(rules, rule -> {skips})) AS skips",
        )
    )


def with_unfiltered_bodies(events: DataFrame) -> DataFrame:
    """Build bodies like ``with_request_bodies``, but without rules: include every change with all its columns."""
    records = f"transform(bundle, change -> {record(texts('change.image'))})"
    return _with_json_body(
        events.selectExpr("* EXCEPT (bundle)", f"{records} AS records")
    )


def build_event_bodies(
    changes: DataFrame, rules: RuleSet, prefer_old: bool = False, with_op: bool = False
) -> DataFrame:
    """Build one body per receiver and event from parsed changes, dropping empty ones. See ``with_request_bodies``."""
    events = rules.attach(
        change_ops.bundle_changes(rules.in_scope(changes), prefer_old)
    )
    return with_request_bodies(events, with_op).where("record_count > 0")


def dry_run(changes: DataFrame, rules: FleetRules) -> DataFrame:
    """Count each rule's in-scope, skipped and matched changes, and matches shared with other rules in its config."""
    rule_result = f"struct(rule.rule_idx, {_skip_predicate('image')} AS skipped, {_match_predicate('image')} AS matched)"
    metrics = {
        "in_scope": "true",
        "skipped": "skipped",
        "matched": "matched",
        "shared": "matched AND matches > 1",
    }
    rule_counts = (
        rules.attach(change_ops.with_current_image(rules.in_scope(changes)))
        .selectExpr(
            "config_id",
            f"explode(array(transform(rules, rule -> {rule_result}))) AS verdicts",
        )
        .selectExpr(
            "config_id",
            "size(array_remove(verdicts.matched, false)) AS matches",
            "verdicts",
        )
        .selectExpr("config_id", "matches", "inline(verdicts)")
        .groupBy("config_id", "rule_idx")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in metrics.items()
            )
        )
    )
    configured_rules = rules.configs.where("rule_count > 0").selectExpr(
        "config_id", "explode(rules.rule_idx) AS rule_idx"
    )
    return configured_rules.join(rule_counts, ["config_id", "rule_idx"], "left").fillna(
        0, list(metrics)
    )


def compute_rule_coverage(changes: DataFrame, rules: FleetRules) -> DataFrame:
    """Count the total changes, unrouted changes and output records for each source and table."""
    match_count = f"array_size(filter(rules, rule -> {_match_predicate('image')}))"
    return (
        rules.attach_pooled(change_ops.with_current_image(changes))
        .selectExpr("source_id", *TABLE_KEY, f"coalesce({match_count}, 0) AS records")
        .groupBy("source_id", *TABLE_KEY)
        .agg(
            count("*").alias("change_count"),
            expr("count_if(records = 0) AS unrouted"),
            F.sum("records").alias("record_count"),
        )
    )


def find_filter_transitions(changes: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the updates that make a row ``enter`` or ``leave`` a rule's filter, one row per update and rule.

    An update is evaluated only if both row images contain every cell that the condition references.
    """
    updates = changes.where(
        "op = 'update' AND array_size(old_image) = array_size(new_image)"
    )
    has_tested_cells = "forall(rule.tested, ordinal -> old_image[ordinal].present AND new_image[ordinal].present)"
    evaluable_rules = f"filter(rules, rule -> if({_skip_predicate('new_image')}, false, size(rule.steps) > 0 AND {has_tested_cells}))"
    rule_result = f"struct(rule.rule_idx, transform(array(old_image, new_image), image -> {_condition_predicate('image')}) AS holds)"
    return (
        rules.attach(change_ops.distinct(rules.in_scope(updates)))
        .selectExpr("*", f"{change_ops.ROW_ID} AS row_id")
        .selectExpr(
            *rules.receiver,
            *CHANGE_KEY,
            *TABLE_KEY,
            "row_id",
            f"inline(transform({evaluable_rules}, rule -> {rule_result}))",
        )
        .where("holds[0] != holds[1]")
        .withColumn("direction", expr("if(holds[1], 'enter', 'leave')"))
        .select(
            *rules.receiver, *CHANGE_KEY, "rule_idx", *TABLE_KEY, "row_id", "direction"
        )
    )


def find_rules_affected_by_drift(drifts: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each ``layouts.detect_schema_drift`` row once per rule that filters on or forwards its column."""
    return (
        rules.attach(drifts)
        .selectExpr("* EXCEPT (rules)", "explode(rules) AS rule")
        .selectExpr(
            *(*rules.receiver, "rule.rule_idx", *drifts.columns),
            "array_contains(rule.tested, col_idx) AS is_tested",
            "size(rule.columns) = 0 OR array_contains(rule.columns, col_idx) AS is_sent",
        )
        .where("is_tested OR is_sent")
    )


def _with_json_body(events: DataFrame) -> DataFrame:
    # The single-row generator blocks pushdown of a later filter on the count, which would build the records twice.
    body = "struct(array_size(records) AS record_count, if(array_size(records) > 0, to_json(records), NULL) AS body)"
    return events.selectExpr("* EXCEPT (records)", f"inline(array({body}))")


def _skip_predicate(image: Sql) -> Sql:
    return f"size({image}) <= rule.last_ordinal"


def _condition_predicate(image: Sql) -> Sql:
    """Build a predicate for the condition of ``rule``. The image must contain every referenced ordinal."""
    operands = (
        f"array(coalesce(step.constant, {image}[step.left]), {image}[step.right])"
    )
    outcome = compare(
        "pair[0]",
        "pair[1]",
        left_is_constant="step.left IS NULL",
        for_equality="step.for_equality",
    )
    next_step = f"step.next[{bind('pair', operands, outcome)}]"
    return f"aggregate(rule.steps, size(rule.steps) - 1, (due, step) -> if(step.number = due, {next_step}, due)) = {MATCH}"


def _match_predicate(image: Sql) -> Sql:
    return f"if({_skip_predicate(image)}, false, {_condition_predicate(image)})"


def _projection_expr(image: Sql) -> Sql:
    return texts(
        f"if(size(rule.columns) = 0, {image}, transform(rule.columns, ordinal -> {image}[ordinal]))"
    )
