"""Replay changes to reconstruct the state of every logged row.

The result is equivalent to applying changes one by one in log order: an insert replaces the row, a delete
removes it, and an update takes each cell from its new image, falling back to its old image and then to the
existing row. An update of the primary key is a *move*: it removes one row and replaces another.

No global sort is needed, though. Each cell is resolved by last-write-wins, so rows are reduced with ``max``.
Partial aggregation runs before the shuffle, so a hot row costs no more than any other. Duplicates, late
arrivals and repeated merges do not affect the result.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, max_by, min_by

from rowtide.functions import times
from rowtide.functions.cells import ABSENT_CELL
from rowtide.functions.positions import CHANGE_POSITION, POSITION_TYPE
from rowtide.functions.records import image_text
from rowtide.functions.sql import Sql, bind, ordinals
from rowtide.operators.changes import ROW_ID
from rowtide.operators.lookups import Lookup
from rowtide.schemas import IMAGE_TYPE, ROW_KEY
from rowtide.workspace import materialize

# A row's state is its last change and its image, which is null once the row is removed. After a partial update,
# cell_places holds the log position of each cell's last write, or null if no known change wrote it.
STATE_SCHEMA = (
    f"source_id bigint, db_name string, table_name string, row_id bigint, place {POSITION_TYPE}, "
    f"log_file string, changed_at timestamp_ntz, image {IMAGE_TYPE}, cell_places array<{POSITION_TYPE}>"
)

IS_REMOVAL = "action IN ('delete', 'move_out')"
# The row image that an action writes; null for a removal.
WRITTEN_IMAGE = f"""CASE
    WHEN {IS_REMOVAL} THEN NULL
    WHEN new_image IS NULL THEN old_image
    WHEN old_image IS NULL OR NOT array_contains(new_image.present, false) THEN new_image
    ELSE transform(new_image, (cell, ordinal) -> if(cell.present, cell, coalesce(get(old_image, ordinal), cell))) END"""
# Whether an action's written image omits some cells, which then keep their existing values.
IS_PARTIAL_UPDATE = "(action = 'update' AND array_contains(image.present, false))"

# Cell writes use their ordinal as the slot; row-length writes use the negative slots below this one.
_WHOLE_ROW_SLOT = -1


def to_row_actions(changes: DataFrame) -> DataFrame:
    """Add the affected ``row_id``, the log position (``place``) and the ``action`` to each change.

    The action is the change's op, except that a move produces two rows: ``move_out`` and ``move_in``. Changes
    with missing images affect no row and are dropped.
    """
    new_id = "if(get(new_image.present, 0) AND NOT get(new_image.is_null, 0), get(new_image.i, 0), NULL)"
    actions = """if(op = 'update' AND new_id != old_id,
        array(struct(old_id AS row_id, 'move_out' AS action), struct(new_id AS row_id, 'move_in' AS action)),
        array(struct(old_id AS row_id, op AS action)))"""
    keyed_changes = changes.selectExpr(
        "*", f"{CHANGE_POSITION} AS place", f"{ROW_ID} AS old_id", f"{new_id} AS new_id"
    )
    return keyed_changes.where("old_id IS NOT NULL").selectExpr(
        "* EXCEPT (old_id, new_id)", f"inline({actions})"
    )


def to_row_states(changes: DataFrame) -> DataFrame:
    """Convert each change to the row state it would produce on its own, to be reduced by ``merge_row_states``."""
    return to_row_actions(changes).selectExpr(
        *ROW_KEY,
        "place",
        "log_file",
        "event_time AS changed_at",
        f"{WRITTEN_IMAGE} AS image",
        f"if({IS_PARTIAL_UPDATE}, transform(image, cell -> if(cell.present, place, NULL)), NULL) AS cell_places",
    )


def merge_row_states(
    row_states: DataFrame, key_cols: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Merge row states into one state per key. The input may be unordered and contain duplicates.

    A state is split into writes, each for one slot, and only the latest write per slot is kept. There are slots
    for the whole row, each cell, and each row length set by a partial update, since that drops any cells past
    the length. A row therefore retains at most twice as many writes as it has columns.
    """
    latest_writes = (
        row_states.selectExpr(*key_cols, f"explode({_state_writes_expr()}) AS write")
        .groupBy(*key_cols, "write.slot")
        .agg(max_by("write", "write.place").alias("write"))
        .groupBy(*key_cols)
        .agg(expr("sort_array(collect_list(write), false) AS writes"))
    )
    cell_expr = f"coalesce(get(decider.cells, if(decider.is_for_row, ordinal, 0)), {ABSENT_CELL})"
    return latest_writes.selectExpr(
        *key_cols, "writes[0] AS last", f"{_last_write_per_cell_expr()} AS deciders"
    ).selectExpr(
        *key_cols,
        *("last.place", "last.log_file", "last.changed_at"),
        f"coalesce(transform(deciders, (decider, ordinal) -> {cell_expr}), last.cells) AS image",
        "deciders.place AS cell_places",
    )


def get_live_rows(row_states: DataFrame) -> DataFrame:
    """Return non-deleted rows, with their ``cells`` as JSON and the log position and time of their last change."""
    return row_states.where("image IS NOT NULL").selectExpr(
        *ROW_KEY,
        f"{image_text('image')} AS cells",
        "log_file",
        "place.start_pos",
        "changed_at",
    )


def split_at_timestamp(
    changes: DataFrame, timestamp: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split each source's log in two, starting the second part at its first change at or after ``timestamp`` (UTC).

    Event times need not follow log order, so filtering by time would not give two contiguous log ranges.
    """
    later_changes = changes.where(f"event_time >= {times.literal(timestamp)}")
    cutoffs = Lookup(
        materialize(
            later_changes.groupBy("source_id").agg(
                expr(f"min({CHANGE_POSITION}) AS cut")
            )
        ),
        ["source_id"],
    )
    at_or_after_cutoff = f"{CHANGE_POSITION} >= cut"
    return cutoffs.join(changes, "left_anti", at_or_after_cutoff), cutoffs.join(
        changes, "left_semi", at_or_after_cutoff
    )


def get_snapshot_as_of(changes: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the rows live at ``timestamp``, as in ``get_live_rows``. This is a state each source actually reached."""
    earlier_changes, _ = split_at_timestamp(changes, timestamp)
    return get_live_rows(merge_row_states(to_row_states(earlier_changes)))


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Collapse each row's changes per UTC day into one ``net_op``, with ``cells`` built from those changes only."""
    key_cols = [*ROW_KEY, "change_day"]
    daily_states = merge_row_states(
        to_row_states(changes).selectExpr("*", "date(changed_at) AS change_day"),
        key_cols,
    )
    daily_stats = (
        to_row_actions(changes)
        .selectExpr(
            *ROW_KEY,
            "date(event_time) AS change_day",
            "place",
            "action NOT IN ('insert', 'move_in') AS existed",
        )
        .distinct()
        .groupBy(*key_cols)
        .agg(
            count("*").alias("change_count"),
            min_by("existed", "place").alias("existed"),
        )
    )
    return daily_states.join(daily_stats, key_cols).selectExpr(
        *key_cols,
        "if(image IS NULL, if(existed, 'delete', 'none'), if(existed, 'update', 'insert')) AS net_op",
        "change_count",
        f"{image_text('image')} AS cells",
    )


def _state_writes_expr() -> Sql:
    """Split a state into one whole-row write, or into a row-length write plus one write per known cell."""
    row_write = _write(_WHOLE_ROW_SLOT, "place", "image")
    length_write = _write(
        f"{_WHOLE_ROW_SLOT} - 1 - size(image)", "place", "slice(image, 1, 0)"
    )
    cell_writes = f"transform(cell_places, (at, ordinal) -> {_write('ordinal', 'at', 'array(image[ordinal])')})"
    partial_writes = f"concat(array({length_write}), filter({cell_writes}, write -> write.place IS NOT NULL))"
    return f"if(cell_places IS NULL, array({row_write}), {partial_writes})"


def _write(slot: Sql | int, position: Sql, cells: Sql) -> Sql:
    """Build a write struct that sorts by log position and ranks a change's row slot above its cell slots."""
    return f"""named_struct('place', {position}, 'is_for_row', {slot} < 0, 'slot', {slot}, 'length', array_size(image),
        'log_file', log_file, 'changed_at', changed_at, 'cells', {cells})"""


def _last_write_per_cell_expr() -> Sql:
    """Select each cell's last write from ``writes`` (latest first); null if the latest is a whole-row write."""
    cell_write = "get(writes, int(array_position(slots, ordinal)) - 1)"
    row_write = f"get(filter(row_writes, write -> write.slot = {_WHOLE_ROW_SLOT} OR write.length <= ordinal), 0)"
    last_writes = f"transform({ordinals('writes[0].length')}, ordinal -> greatest({cell_write}, {row_write}))"
    bound_expr = bind(
        "slots",
        "writes.slot",
        bind("row_writes", "filter(writes, write -> write.is_for_row)", last_writes),
    )
    return f"if(writes[0].slot = {_WHOLE_ROW_SLOT}, NULL, {bound_expr})"
