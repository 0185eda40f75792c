"""Expected results for the cell conversion, named record and column profiling queries."""

from tests.model import cells
from tests.model.capture import group_by


def cell_texts(data):
    return _convert_cells(data, cells.text)


def cell_longs(data):
    return _convert_cells(data, cells.long)


def cell_doubles(data):
    return _convert_cells(data, cells.double)


def cell_bytes(data):
    return _convert_cells(data, lambda cell: cells.binary(cell).hex().upper())


def cell_times(data):
    return _convert_cells(
        data,
        lambda cell: (ts := cells.timestamp(cell))
        and ts.isoformat(" ", "microseconds"),
    )


def json_payload(data):
    return [
        (*change.key, change.op, cells.dumps(cells.record(change)))
        for change in data.changes
    ]


def named_records(data):
    for change in data.changes:
        fields, unnamed_count = {}, 0
        for ordinal, cell in enumerate(change.image):
            if cell.present:
                column = data.catalog.get((*change.names, ordinal))
                fields[column.col_name if column else f"c{ordinal}"] = (
                    None if cell.is_null else cells.text(cell)
                )
                unnamed_count += column is None
        yield *change.key, *change.names, change.op, cells.dumps(fields), unnamed_count


def column_profile(data):
    keyed = [
        ((*c.names, ordinal, cell.type_code), cell)
        for c in data.changes
        for ordinal, cell in enumerate(c.image)
    ]
    for column, entries in group_by(keyed, lambda entry: entry[0]).items():
        values = [cells.text(cell).encode() for _, cell in entries if not cell.blank]
        absent_count = sum(not cell.present for _, cell in entries)
        counts = len(values), len(entries) - len(values) - absent_count, absent_count
        yield *column, *counts, len(set(values)), values.count(b""), max(
            map(len, values), default=None
        )


def _convert_cells(data, convert):
    for change in data.changes:
        for ordinal, cell in enumerate(change.image):
            yield *change.key, ordinal, cell.type_code, convert(cell)
