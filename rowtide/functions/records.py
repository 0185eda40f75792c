"""JSON serialization of change records."""

from rowtide.functions.cells import as_text
from rowtide.functions.sql import Sql, bind

ABSENT_JSON = "'false'"


def texts(image: Sql) -> Sql:
    """Convert a row image to an array of strings, one per cell."""
    return f"transform({image}, cell -> {as_text('cell')})"


def record(
    columns: Sql,
    database: Sql = "db_name",
    table: Sql = "table_name",
    op: Sql | None = None,
) -> Sql:
    """Build one row's payload struct for ``to_json``: database, table, columns and optionally op."""
    fields = f"'database', {database}, 'table', {table}, 'columns', {columns}"
    return (
        f"named_struct({fields})"
        if op is None
        else f"named_struct({fields}, 'op', {op})"
    )


def json_string(text: Sql) -> Sql:
    """Serialize text as a quoted and escaped JSON string."""
    return f"trim(BOTH '[]' FROM to_json(array({text})))"


def json_array(elements: Sql) -> Sql:
    """Join an array of serialized JSON values into one JSON array."""
    return f"concat('[', array_join({elements}, ','), ']')"


def cell_json(cell: Sql) -> Sql:
    """Serialize a cell as JSON, preserving its state: a string for a value, ``null`` for NULL, ``false`` if absent."""
    return _state_or_string_json(cell, as_text(cell))


def image_text(image: Sql) -> Sql:
    """Serialize a row image as a JSON array of cells (see ``cell_json``), or return null if the image is null."""
    values = f"transform({image}, cell -> if(cell.is_null, NULL, {as_text('cell')}))"
    # A single to_json call serializes the whole image, unless absent cells require a mixed-type array.
    per_cell_json = json_array(
        f"zip_with({image}, strings, (cell, text) -> {_state_or_string_json('cell', 'text')})"
    )
    return bind(
        "strings",
        values,
        f"if(array_contains({image}.present, false), {per_cell_json}, to_json(strings))",
    )


def _state_or_string_json(cell: Sql, text: Sql) -> Sql:
    return f"""CASE
        WHEN NOT {cell}.present THEN {ABSENT_JSON}
        WHEN {cell}.is_null THEN 'null'
        ELSE {json_string(text)} END"""
