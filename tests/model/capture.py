"""Load a directory of capture tables into memory for the reference model."""

from collections import defaultdict
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model import binlog, cells
from tests.model.binlog import Change, Event
from tests.model.cells import Cell

DEFAULT_DEST = "http://localhost:8888/feed.data"


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


@cache
def load(data_dir):
    return Capture(data_dir)


class Capture:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def events(self):
        """Captured events, deduplicated, decoded and sorted in log order."""
        return binlog.decode(Event(**vars(row)) for row in self.table("binlog_events"))

    def sound(self, *kinds):
        return [
            event for event in self.events if not event.fault and event.kind in kinds
        ]

    @cached_property
    def latest_ids(self):
        copies = group_by(
            self.table("binlog_files"), lambda file: (file.source_id, file.log_file)
        )
        return {max(file.file_id for file in files) for files in copies.values()}

    @cached_property
    def landed_events(self):
        """Decoded events from every archived copy of each binlog file."""
        return binlog.decode(
            Event(
                file.source_id,
                file.log_file,
                position,
                event_bytes,
                file_id=file.file_id,
            )
            for file in self.table("binlog_files")
            for position, event_bytes in binlog.split_file(file.file_bytes)
        )

    @property
    def archived_events(self):
        return [
            event for event in self.landed_events if event.file_id in self.latest_ids
        ]

    @cached_property
    def changes(self):
        """Parsed row changes, deduplicated and sorted in log order."""
        changes = {}
        for row in map(vars, self.table("row_changes")):
            images = {
                side: row[side] and [Cell(**cell) for cell in row[side]]
                for side in ("old_image", "new_image")
            }
            change = Change(**row | images)
            changes[change.source_id, change.place, change.row_idx] = change
        return [changes[key] for key in sorted(changes)]

    @cached_property
    def forwarders(self):
        """Valid forwarding configs, grouped by source ID."""
        valid_configs = []
        for row in self.table("forward_configs"):
            status, config = cells.validate_config(row.config_text)
            if status == "ok":
                row.rules = cells.get_rules(config)
                row.dest = (
                    DEFAULT_DEST if config.get("dest") is None else config["dest"]
                )
                valid_configs.append(row)
        return group_by(valid_configs, lambda row: row.source_id)

    @cached_property
    def attempts(self):
        """All delivery attempts in the order they were posted."""
        rows = sorted(
            self.table("post_attempts"), key=lambda row: (row.posted_at, row.attempt_id)
        )
        for row in rows:
            row.address, row.failed = (
                row.source_id,
                row.log_file,
                row.start_pos,
            ), row.http_status != 200
        return rows

    @cached_property
    def catalog(self):
        return {
            (row.db_name, row.table_name, row.col_idx): row
            for row in self.table("column_catalog")
        }
