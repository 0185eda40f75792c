"""Reconcile rows replayed from a change log against a dump of the same table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rowtide.functions.cells import as_text
from rowtide.functions.positions import log_position
from rowtide.functions.sql import Sql, quoted, string_literal
from rowtide.operators import replay
from rowtide.operators.lookups import Lookup
from rowtide.operators.typed import TypedColumn
from rowtide.workspace import materialize

_JOIN_KEY = ["source_id", "row_id"]
_ZERO_DATE_PATTERN = r"r'\A0000-00-00( 00:00:00(\.0+)?)?\z'"


def audit_against_dump(
    changes: DataFrame, dump: DataFrame, columns: Sequence[TypedColumn]
) -> DataFrame:
    """Return a ``verdict`` for each ``row_id`` in the text ``dump`` or live after replaying one table's ``changes``.

    A dumped row is compared with its replayed state before its own ``log_file`` and ``log_pos``; other rows are
    replayed up to their source's latest dump position. The verdict is the first match among ``not_dumped``,
    ``never_logged``, ``removed``, ``differs`` (with the column names in ``diff_columns``) and ``equal``. Cells that
    were never logged are not compared, and a missing image contributes no cells. ``columns[0]`` is the primary key.
    """
    dump_rows = dump.selectExpr(
        "source_id",
        f"bigint({quoted(columns[0].name)}) AS row_id",
        f"{log_position(position='log_pos', row_idx='-1')} AS dumped_at",
        f"array({', '.join(map(_dump_value_expr, columns))}) AS dumped",
    ).distinct()
    dump_end_lookup = Lookup(
        materialize(
            dump_rows.groupBy("source_id").agg(F.max("dumped_at").alias("dump_end"))
        ),
        ["source_id"],
    )
    normalized_changes = changes.withColumn(
        "new_image", expr("coalesce(new_image, array())")
    )
    states = dump_end_lookup.join(
        replay.to_row_states(normalized_changes), "left_semi", "place < dump_end"
    )
    pre_dump_states = states.join(dump_rows.drop("dumped"), _JOIN_KEY, "left").where(
        "dumped_at IS NULL OR place < dumped_at"
    )
    cell_matches = f"if(cell.is_null, value.is_null, {as_text('cell')} <=> value.text)"
    diff_columns_expr = f"zip_with(image, dumped, (cell, value) -> if(cell.present AND NOT {cell_matches}, value.name, NULL))"
    verdict_expr = """CASE
        WHEN dumped IS NULL THEN 'not_dumped'
        WHEN place IS NULL THEN 'never_logged'
        WHEN image IS NULL THEN 'removed'
        WHEN diff_columns IS NULL THEN 'equal'
        ELSE 'differs' END"""
    return (
        replay.merge_row_states(pre_dump_states, _JOIN_KEY)
        .join(dump_rows, _JOIN_KEY, "full")
        .where("dumped IS NOT NULL OR image IS NOT NULL")
        .withColumn("diff_columns", expr(f"array_join({diff_columns_expr}, ',')"))
        .withColumn("diff_columns", expr("nullif(diff_columns, '')"))
        .selectExpr(*_JOIN_KEY, f"{verdict_expr} AS verdict", "diff_columns")
    )


def _dump_value_expr(column: TypedColumn) -> Sql:
    """Build a struct of a dump column's name, text and null flag. Zero dates count as NULL, as they do in the log."""
    column_ref = quoted(column.name)
    is_zero_date = (
        f"{column_ref} RLIKE {_ZERO_DATE_PATTERN}"
        if column.spark_type.startswith(("date", "timestamp"))
        else "false"
    )
    return f"struct({string_literal(column.name)} AS name, {column_ref} AS text, {column_ref} IS NULL OR {is_zero_date} AS is_null)"
