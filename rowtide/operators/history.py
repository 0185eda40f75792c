"""Row-level history derived from the log: row versions, changed columns and key changes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from rowtide.codes import EventType
from rowtide.functions.cells import (
    ABSENT_CELL,
    as_text,
    cells_differ,
    is_null_or_absent,
)
from rowtide.functions.positions import CHANGE_POSITION, LOG_BUCKETS, file_number
from rowtide.functions.records import ABSENT_JSON, cell_json, image_text, json_array
from rowtide.functions.sql import Sql
from rowtide.operators import changes as change_ops
from rowtide.operators.changes import ROW_ID
from rowtide.operators.events import EventLog
from rowtide.operators.graphs import resolve_paths
from rowtide.operators.lookups import Lookup
from rowtide.operators.ordered import OrderedGroups, group_by_source
from rowtide.operators.replay import (
    IS_PARTIAL_UPDATE,
    IS_REMOVAL,
    WRITTEN_IMAGE,
    to_row_actions,
)
from rowtide.schemas import EVENT_KEY, CHANGE_KEY, ROW_KEY, TABLE_KEY

_IS_MOVE = "action IN ('move_out', 'move_in')"


def versions(changes: DataFrame) -> DataFrame:
    """Return every version of each row (SCD Type 2) with its ``cells``, validity interval and closing action.

    A partial update inherits cells from earlier versions, which requires a forward fill per column. Only those
    updates and the versions directly before them are exploded into cells; other versions stay a single fragment.
    """
    writes = to_row_actions(changes).selectExpr(
        *ROW_KEY, "place", "event_time", "action", f"{WRITTEN_IMAGE} AS image"
    )
    versioned = _group_by_row_key(writes).scan(
        before={"earlier_width": "coalesce(array_size(image), 0)"},
        after={
            "valid_to": "event_time",
            "closed_by": f"if({_IS_MOVE}, 'move', action)",
            "bequeaths": IS_PARTIAL_UPDATE,
        },
        totals={"version_no": f"int(NOT {IS_REMOVAL})"},
    )
    fragments = versioned.transform(_explode_json_fragments).scan(
        before={"inherited": "own"}, within=["col_idx"]
    )
    sorted_fragments = "sort_array(collect_list(struct(col_idx, coalesce(own, inherited) AS piece))).piece"
    return (
        fragments.rows.groupBy(
            *ROW_KEY, "version_no", "event_time", "valid_to", "closed_by"
        )
        .agg(expr(f"{json_array(sorted_fragments)} AS cells"))
        .selectExpr(
            *ROW_KEY,
            "version_no",
            "cells",
            "event_time AS valid_from",
            "valid_to",
            "closed_by",
        )
    )


def find_discontinuities(changes: DataFrame) -> DataFrame:
    """Return changes that are inconsistent with the previous change to the same row, which indicates lost events."""
    is_stale = f"""array_contains(zip_with(previous.image, old_image, (written, found) ->
        written.present AND found.present AND {cells_differ("written", "found")}), true)"""
    problem = f"""CASE
        WHEN previous IS NULL OR action = 'move_in' THEN NULL
        WHEN action = 'insert' THEN if(previous.removed, NULL, 'insert_on_live')
        WHEN previous.removed THEN 'change_on_gone'
        WHEN {is_stale} THEN 'stale_image' END"""
    row_state = f"struct(log_file, place.start_pos, {IS_REMOVAL} AS removed, new_image AS image)"
    groups = _group_by_row_key(
        to_row_actions(changes).select(
            *ROW_KEY, "place", "log_file", "action", "old_image", "new_image"
        )
    )
    return (
        groups.scan(before={"previous": row_state})
        .rows.selectExpr(
            *(
                "source_id",
                "log_file",
                "place.start_pos",
                "place.row_idx",
                *TABLE_KEY,
                "row_id",
            ),
            f"{problem} AS problem",
            "previous.log_file AS prev_file",
            "previous.start_pos AS prev_pos",
        )
        .where("problem IS NOT NULL")
    )


def join_inserts_to_parent_asof(
    changes: DataFrame,
    child: tuple[str, str],
    key_ordinal: int,
    parent: tuple[str, str],
    ordinals: Sequence[int],
) -> DataFrame:
    """Join each ``child`` insert to the ``parent`` row it references, as of the insert's log position.

    Tables are given as (database, table), and the child's cell at ``key_ordinal`` is the foreign key ``parent_id``.
    The result includes a ``parent_found`` flag and the parent's cells at ``ordinals`` as ``parent_cells``, with
    null for any cell that is NULL or absent.
    """
    parent_cols = [f"parent_{i}" for i in range(len(ordinals))]
    cell_exprs = [
        f"{_written_cell_expr(ordinal)} AS {name}"
        for name, ordinal in zip(parent_cols, ordinals)
    ]
    parents = (
        to_row_actions(change_ops.filter_by_table(changes, *parent))
        .selectExpr("*", f"{WRITTEN_IMAGE} AS image")
        .selectExpr(
            "source_id",
            "row_id AS key",
            "place",
            "true AS is_parent",
            f"NOT {IS_REMOVAL} AS alive",
            *cell_exprs,
        )
    )
    key_cell = f"get(new_image, {key_ordinal})"
    children = change_ops.filter_by_table(changes, *child).where("op = 'insert'")
    children = children.selectExpr(
        *CHANGE_KEY,
        f"{CHANGE_POSITION} AS place",
        "false AS is_parent",
        f"{ROW_ID} AS row_id",
        f"if({is_null_or_absent(key_cell)}, NULL, {key_cell}.i) AS parent_id",
        # Distribute rows with a null parent_id by position to avoid skew; any accidental match is ignored.
        "coalesce(parent_id, start_pos) AS key",
    )
    combined = children.unionByName(parents, allowMissingColumns=True)
    groups = OrderedGroups.split_if_hot(
        combined, ["source_id", "key"], ["place", "is_parent"], LOG_BUCKETS
    )
    parent_values = ", ".join(
        f"if(parent_found AND NOT {is_null_or_absent(name)}, {name}, NULL)"
        for name in parent_cols
    )
    return (
        groups.scan(before={name: name for name in ["alive", *parent_cols]})
        .rows.where("NOT is_parent")
        .selectExpr(
            *(*CHANGE_KEY, "row_id", "parent_id"),
            "parent_id IS NOT NULL AND alive IS TRUE AS parent_found",
            f"array({parent_values}) AS parent_cells",
        )
    )


def build_key_lineage(changes: DataFrame) -> DataFrame:
    """Return each move (key change) with the first and last id of its chain and its ``hop`` number in that chain.

    A move is chained to the latest move into its old id, unless anything other than a plain update affected that
    id in between. Each move is traced in both directions: backward from its old id and forward from its new id.
    """
    key_actions = (
        to_row_actions(changes)
        .where("action != 'update'")
        .select(*ROW_KEY, "place", "log_file", "action")
    )
    action_struct = "struct(action, place)"
    neighbour = """CASE
        WHEN action = 'move_out' AND previous.action = 'move_in' THEN previous.place
        WHEN action = 'move_in' AND following.action = 'move_out' THEN following.place END"""
    links = (
        _group_by_row_key(key_actions)
        .scan(before={"previous": action_struct}, after={"following": action_struct})
        .rows.where(_IS_MOVE)
        .selectExpr("*", f"{neighbour} AS neighbour")
        .selectExpr(
            *(*TABLE_KEY, "log_file", "row_id AS value"),
            "struct(source_id, action, place) AS node",
            "if(neighbour IS NULL, NULL, struct(source_id, action, neighbour AS place)) AS next",
        )
    )
    return (
        resolve_paths(links)
        .groupBy(
            "node.source_id",
            "log_file",
            "node.place.start_pos",
            "node.place.row_idx",
            *TABLE_KEY,
        )
        .agg(
            expr("max(value) FILTER (WHERE node.action = 'move_out') AS old_id"),
            expr("max(value) FILTER (WHERE node.action = 'move_in') AS new_id"),
            expr("max(end_value) FILTER (WHERE node.action = 'move_out') AS origin_id"),
            expr("max(end_value) FILTER (WHERE node.action = 'move_in') AS final_id"),
            expr("max(distance + 1) FILTER (WHERE node.action = 'move_out') AS hop"),
        )
    )


def find_changed_columns(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per update and assigned column whose value changed or whose old value wasn't logged."""
    updates = changes.where("op = 'update'").select(
        *CHANGE_KEY, *TABLE_KEY, "op", "old_image", "new_image"
    )
    old_cell = f"coalesce(get(old_image, col_idx), {ABSENT_CELL})"
    cell_pairs = f"transform(new_image, (new, col_idx) -> struct(col_idx, {old_cell} AS old, new))"
    is_changed = f"pair -> pair.new.present AND (NOT pair.old.present OR {cells_differ('pair.old', 'pair.new')})"
    changed_cells = (
        change_ops.distinct(updates)
        .selectExpr("*", f"{ROW_ID} AS row_id")
        .selectExpr(
            *CHANGE_KEY,
            *TABLE_KEY,
            "row_id",
            f"inline(filter({cell_pairs}, {is_changed}))",
        )
    )
    name_lookup = Lookup(
        catalog.select(*TABLE_KEY, "col_idx", "col_name"), [*TABLE_KEY, "col_idx"]
    )
    return name_lookup.join(changed_cells, "left").selectExpr(
        *(
            *CHANGE_KEY,
            "col_idx",
            *TABLE_KEY,
            "row_id",
            "col_name",
            "old.present AS old_known",
        ),
        *(
            f"if({is_null_or_absent(side)}, NULL, {as_text(side)}) AS {side}_text"
            for side in ("old", "new")
        ),
    )


def get_deleted_rows(archive: EventLog, capture: EventLog) -> DataFrame:
    """Return the last logged image of each deleted row and its ``origin``, preferring the archive over the capture."""

    def get_delete_events(log: EventLog, origin: str) -> DataFrame:
        columns = (*EVENT_KEY, *TABLE_KEY, "event_time", "kind", "changes")
        return log.row_events(*EventType.DELETES).select(
            *columns, lit(origin).alias("origin")
        )

    is_complete = "NOT array_contains(old_image.present, false) AS is_complete"
    deleted_row = f"struct(origin, event_time, db_name, table_name, {image_text('old_image')} AS old_cells, {is_complete})"
    return (
        change_ops.explode_changes(
            get_delete_events(archive, "archive").union(
                get_delete_events(capture, "capture")
            ),
            "origin",
            "event_time",
        )
        .selectExpr(*CHANGE_KEY, f"{deleted_row} AS found")
        .groupBy(*CHANGE_KEY)
        .agg(expr("max_by(found, found.origin = 'archive') AS found"))
        .select(*CHANGE_KEY, "found.*")
    )


def build_undo_steps(changes: DataFrame, database: str, day: date) -> DataFrame:
    """Return the inverse of each change to ``database`` on one UTC day, numbered per source in reverse log order.

    A step matches the row on ``find_cells`` and writes ``put_cells``. It is incomplete if the old image lacks cells.
    """
    day_changes = changes.where(
        (col("db_name") == database) & (col("event_time").cast("date") == day)
    )
    steps = change_ops.distinct(
        day_changes.select(*CHANGE_KEY, "table_name", "op", "old_image", "new_image")
    )
    reverse_position = f"struct(-{file_number()} AS file_no, -start_pos AS start_pos, -row_idx AS row_idx)"
    groups = group_by_source(steps.selectExpr("*", f"{reverse_position} AS place"))
    return groups.scan(totals={"step_no": "1"}).rows.selectExpr(
        *("source_id", "step_no", "log_file", "start_pos", "row_idx", "table_name"),
        "CASE op WHEN 'insert' THEN 'delete' WHEN 'delete' THEN 'insert' ELSE op END AS undo_op",
        f"{image_text('new_image')} AS find_cells",
        f"{image_text('old_image')} AS put_cells",
        "array_contains(old_image.present, false) IS NOT TRUE AS is_complete",
    )


def _explode_json_fragments(writes: DataFrame) -> DataFrame:
    """Explode each version into JSON fragments by ``col_idx``. ``own`` is null if it must be forward-filled."""
    cell_fragments = f"transform(image, cell -> if(cell.present OR action != 'update', {cell_json('cell')}, NULL))"
    fragments = f"if({IS_PARTIAL_UPDATE} OR bequeaths, by_cell, array(array_join(by_cell, ',')))"
    return (
        writes.where("image IS NOT NULL")
        .selectExpr("*", f"{cell_fragments} AS by_cell")
        .selectExpr("*", f"posexplode({fragments}) AS (col_idx, piece)")
        .selectExpr(
            "*",
            f"if(col_idx < earlier_width, piece, coalesce(piece, {ABSENT_JSON})) AS own",
        )
    )


def _written_cell_expr(ordinal: int) -> Sql:
    """Return SQL for the cell a row action writes at ``ordinal``, or null if it keeps the previous value."""
    cell = f"get(image, {ordinal})"
    return f"if(action = 'update' AND NOT {cell}.present, NULL, coalesce({cell}, {ABSENT_CELL}))"


def _group_by_row_key(row_actions: DataFrame) -> OrderedGroups:
    return OrderedGroups.split_if_hot(row_actions, ROW_KEY, ["place"], LOG_BUCKETS)
