"""Expected results for the change replay queries, computed by applying changes sequentially."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import repeat, takewhile

from tests.model.binlog import file_no
from tests.model.capture import group_by
from tests.model.cells import Cell, cells_differ, image_text, micros_to_datetime, text
from tests.model.decoding import as_decimal, as_int, as_moment, cast_row_image


def filter_changes_with_row_id(changes):
    return [change for change in changes if change.row_id is not None]


def expand_row_actions(changes):
    """Yield (row key, action, change) in log order, splitting a key change into move_out and move_in."""
    for change in filter_changes_with_row_id(changes):
        row_key = (change.source_id, *change.names, change.row_id)
        if change.new_id == change.row_id:
            yield row_key, change.op, change
        else:
            yield row_key, "move_out", change
            yield (*row_key[:3], change.new_id), "move_in", change


def after(stored_image, action, change):
    """Return the row image after applying the action, or None if it removes the row."""
    if action in ("delete", "move_out"):
        return None
    images = [
        change.new_image or [],
        change.old_image or [],
        (action == "update" and stored_image) or [],
    ]
    return [
        next(
            (image[n] for image in images if n < len(image) and image[n].present), cell
        )
        for n, cell in enumerate(change.new_image or change.old_image)
    ]


def build_replica(changes):
    rows, latest = {}, {}
    for key, action, change in expand_row_actions(changes):
        rows[key], latest[key] = after(rows.get(key), action, change), change
    for key, image in rows.items():
        if image:
            yield *key, image_text(image), latest[key].log_file, latest[
                key
            ].start_pos, latest[key].event_time


def replica_upsert(data):
    return build_replica(data.changes)


def replica_audit(data):
    snapshot = {
        (row.source_id, int(row.account_id)): row for row in data.table("account_dump")
    }
    positions = {
        key: (file_no(row.log_file), row.log_pos) for key, row in snapshot.items()
    }
    max_positions = {
        source: max(map(positions.get, keys))
        for source, keys in group_by(positions, lambda key: key[0]).items()
    }
    replica = {}
    for (source, _, _, account_id), action, change in expand_row_actions(
        c for c in data.changes if c.names == ("shop", "accounts")
    ):
        if source in max_positions and change.place < positions.get(
            (source, account_id), max_positions[source]
        ):
            image = after(replica.get((source, account_id)), action, change)
            replica[source, account_id] = (
                image if change.new_image or image is None else []
            )
    for key in {
        *snapshot,
        *(key for key, image in replica.items() if image is not None),
    }:
        mismatched_columns = (
            ",".join(_find_mismatched_columns(replica.get(key) or [], snapshot[key]))
            if key in snapshot
            else ""
        )
        statuses = {
            "not_dumped": key not in snapshot,
            "never_logged": key not in replica,
            "removed": replica.get(key) is None,
        }
        statuses |= {"differs": mismatched_columns, "equal": True}
        yield *key, next(filter(statuses.get, statuses)), mismatched_columns or None


def _find_mismatched_columns(image, snapshot_row):
    for cell, (name, value) in zip(image, list(vars(snapshot_row).items())[3:]):
        null_values = (
            [None, "0000-00-00", "0000-00-00 00:00:00"]
            if name in ("birth_date", "updated_at")
            else [None]
        )
        if cell.present and value not in (
            null_values if cell.is_null else [text(cell)]
        ):
            yield name


def table_as_of(data):
    for changes in group_by(data.changes, lambda change: change.source_id).values():
        yield from build_replica(
            takewhile(lambda change: change.event_time < datetime(2025, 3, 10), changes)
        )


def snapshot_merge(data):
    def parse_or_none(parse, value):
        return None if value is None or value.startswith("0000") else parse(value)

    rows, snapshot_positions = {}, {}
    for row in data.table("account_dump"):
        key = row.source_id, int(row.account_id)
        times = parse_or_none(date.fromisoformat, row.birth_date), parse_or_none(
            datetime.fromisoformat, row.updated_at
        )
        rows[key] = [
            key[1],
            row.email,
            row.nickname,
            int(row.tier),
            Decimal(row.balance),
            *times,
            row.locale,
            "dump",
        ]
        snapshot_positions[key] = file_no(row.log_file), row.log_pos
    converters = [
        as_int,
        text,
        text,
        as_int,
        as_decimal,
        lambda cell: micros_to_datetime(cell.i).date(),
        as_moment,
        text,
    ]
    for row, action, change in expand_row_actions(
        c for c in data.changes if c.names == ("shop", "accounts")
    ):
        key = row[0], row[3]
        if change.place >= snapshot_positions.get(key, (0, 0)):
            stored, image = rows.pop(key, None), after(None, action, change)
            if image:
                absent_ordinals = (
                    [n for n, cell in enumerate(image) if not cell.present]
                    if stored and action == "update"
                    else []
                )
                values = [
                    stored[n] if n in absent_ordinals else value
                    for n, value in enumerate(cast_row_image(image, converters))
                ]
                rows[key] = [*values, "log"]
    return [(source, *values) for (source, _), values in rows.items()]


def row_history(data):
    for row_key, row_actions in group_by(
        expand_row_actions(data.changes), lambda item: item[0]
    ).items():
        image, version = None, 0
        for (_, action, change), next_action in zip(
            row_actions, [*row_actions[1:], None]
        ):
            if image := after(image, action, change):
                version += 1
                version_end = (
                    (next_action[2].event_time, next_action[1].partition("_")[0])
                    if next_action
                    else (None, None)
                )
                yield *row_key, version, image_text(
                    image
                ), change.event_time, *version_end


def net_changes(data):
    for key, row_actions in group_by(
        expand_row_actions(data.changes),
        lambda item: (*item[0], item[2].event_time.date()),
    ).items():
        image = None
        existed = row_actions[0][1] not in ("insert", "move_in")
        for _, action, change in row_actions:
            image = after(image, action, change)
        net_op = ["insert", "update"][existed] if image else ["none", "delete"][existed]
        yield *key, net_op, len(row_actions), image_text(image)


def changed_columns(data):
    for c in (change for change in data.changes if change.op == "update"):
        for ordinal, (old, new) in enumerate(
            zip(c.old_image or repeat(Cell(0, present=False)), c.new_image or [])
        ):
            if new.present and (not old.present or cells_differ(old, new)):
                catalog_entry = data.catalog.get((*c.names, ordinal))
                texts = (None if cell.blank else text(cell) for cell in (old, new))
                yield *c.key, ordinal, *c.names, c.row_id, catalog_entry and catalog_entry.col_name, old.present, *texts


def undo_changes(data):
    changes_to_undo = [
        c
        for c in data.changes
        if c.db_name == "shop" and c.event_time.date() == date(2025, 3, 12)
    ]
    for source, changes in group_by(
        reversed(changes_to_undo), lambda change: change.source_id
    ).items():
        for sequence_no, c in enumerate(changes, start=1):
            undo_op = {"insert": "delete", "delete": "insert", "update": "update"}[c.op]
            is_complete = all(cell.present for cell in c.old_image or [])
            images = image_text(c.new_image), image_text(c.old_image)
            yield source, sequence_no, *c.key[
                1:
            ], c.table_name, undo_op, *images, is_complete


def image_continuity(data):
    previous = {}
    for row_key, action, change in expand_row_actions(data.changes):
        if row_key in previous and action != "move_in":
            was_deleted, prev_change = previous[row_key]
            cell_pairs = zip(prev_change.new_image or [], change.old_image or [])
            is_stale = any(
                expected.present and actual.present and cells_differ(expected, actual)
                for expected, actual in cell_pairs
            )
            if action == "insert":
                violation = None if was_deleted else "insert_on_live"
            else:
                violation = (
                    "change_on_gone"
                    if was_deleted
                    else "stale_image" if is_stale else None
                )
            if violation:
                yield *change.key, *change.names, change.row_id, violation, prev_change.log_file, prev_change.start_pos
        previous[row_key] = action in ("delete", "move_out"), change


def purchases_with_account(data):
    rows = {}
    for change in data.changes:
        for row_key, action, _ in expand_row_actions([change]):
            rows[row_key] = after(rows.get(row_key), action, change)
        if change.op == "insert" and change.names == ("shop", "purchases"):
            account_id = cast_row_image(change.image, [as_int, as_int])[1]
            account = rows.get((change.source_id, "shop", "accounts", account_id))
            _, email, _, tier = cast_row_image(
                account or [], [as_int, text, text, as_int]
            )
            yield *change.key, change.row_id, account_id, account is not None, email, tier


def row_lineage(data):
    chains, chain_by_key = [], {}
    for row_key, action, change in expand_row_actions(data.changes):
        if action == "move_out":
            if row_key not in chain_by_key:
                chains.append(chain_by_key.setdefault(row_key, []))
            chain = chain_by_key[*row_key[:3], change.new_id] = chain_by_key.pop(
                row_key
            )
            chain.append(change)
        elif action in ("insert", "delete"):
            chain_by_key.pop(row_key, None)
    for chain in chains:
        for hop, move in enumerate(chain, start=1):
            yield *move.key, *move.names, move.row_id, move.new_id, chain[
                0
            ].row_id, chain[-1].new_id, hop


def hot_rows(data):
    for table_key, changes in group_by(
        filter_changes_with_row_id(data.changes), lambda change: change.names
    ).items():
        by_row = group_by(changes, lambda change: (change.source_id, change.row_id))
        for rank, row_key in enumerate(
            sorted(by_row, key=lambda key: (-len(by_row[key]), key))[:10], start=1
        ):
            yield *table_key, rank, *row_key, len(by_row[row_key]), max(
                change.event_time for change in by_row[row_key]
            )


def stream_change_rates(data):
    by_table_hour = group_by(
        data.changes,
        lambda c: (*c.names, c.event_time.replace(minute=0, second=0, microsecond=0)),
    )
    for key, changes in by_table_hour.items():
        op_counts = Counter(c.op for c in changes)
        late_count = sum(
            c.received_at - c.event_time > timedelta(seconds=600) for c in changes
        )
        yield *key, op_counts["insert"], op_counts["update"], op_counts[
            "delete"
        ], late_count
