"""The forwarder: decode log events, apply rules, and post one JSON array per matching row event."""

from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.positions import EVENT_POSITION, file_number, log_position
from rowtide.jobs.configs import load_fleet_rules
from rowtide.operators.changes import bundle_events
from rowtide.operators.events import QUARANTINE_SCHEMA, EventLog, with_received_at
from rowtide.operators.lookups import FileSet, Lookup, unseen
from rowtide.operators.rule_sets import RuleSet
from rowtide.operators.rules import with_request_bodies
from rowtide.schemas import EVENT_KEY, EVENT_KEY_SCHEMA, TABLE_KEY
from rowtide.sinks.delivery import DeliverySink
from rowtide.sinks.posting import RetryPolicy
from rowtide.sinks.tables import MergedTable, StoredTable
from rowtide.sinks.transports import Transport
from rowtide.sources import log_files
from rowtide.workspace import materialize, run_concurrently, scratch_scope

STARTS_SCHEMA = "source_id bigint, log_file string, tail_pos bigint"


class Forwarder:
    """Post the matching records of each valid row event to every receiver whose rules match, in log order.

    A problem with one event, rule or receiver does not block the others. It is recorded in a table under
    ``folder``: ``quarantine`` holds invalid events, ``skipped`` the changes with too few columns for a rule,
    ``files`` the status of each log file read, and ``delivery`` the receipts and dead letters.

    If receivers can reorder requests themselves, ``in_order=False`` is much faster because all executors send in
    parallel. Rules are evaluated on an update's after image, or its before image with ``prefer_old``. ``with_op``
    adds the operation type to each record. A run with a non-empty ``label`` can be retried after a failure and
    sends only the unfinished part.
    """

    def __init__(
        self,
        spark: SparkSession,
        rules: RuleSet,
        transport: Transport,
        folder: str,
        *,
        retry: RetryPolicy = RetryPolicy(),
        in_order: bool = True,
        prefer_old: bool = False,
        with_op: bool = False,
    ):
        self.spark = spark
        self.rules = rules
        self.folder = folder
        self.in_order = in_order
        self.prefer_old = prefer_old
        self.with_op = with_op
        key_schema = ", ".join(
            [*map(" ".join, rules.receiver.items()), EVENT_KEY_SCHEMA]
        )
        request_schema = f"{key_schema}, file_id bigint, record_count int, body string"
        skipped_schema = f"{key_schema}, db_name string, table_name string, rule_idx int, row_idx int"
        self.delivery = DeliverySink(
            spark, f"{folder}/delivery", transport, retry, request_schema=request_schema
        )
        self.quarantine = StoredTable(
            spark,
            f"{folder}/quarantine",
            f"{QUARANTINE_SCHEMA}, received_at timestamp_ntz",
        )
        self.skipped = StoredTable(spark, f"{folder}/skipped", skipped_schema)
        self.files = StoredTable(
            spark, f"{folder}/files", log_files.FILE_VALIDATION_SCHEMA
        )
        self.starts = StoredTable(spark, f"{folder}/starts", STARTS_SCHEMA)
        self.unstarted = MergedTable(
            spark, f"{folder}/unstarted", "source_id bigint", lambda df: df.distinct()
        )
        self._from_files = StoredTable(
            spark, f"{folder}/from_files", EVENT_KEY_SCHEMA, cluster_by=["log_file"]
        )

    @classmethod
    def for_configs(
        cls, configs: DataFrame, transport: Transport, folder: str, **options
    ) -> Self:
        """Create a forwarder from a table of configurations, validating them before any log is read."""
        return cls(
            configs.sparkSession,
            load_fleet_rules(configs, folder),
            transport,
            folder,
            **options,
        )

    def start_at(self, tail_positions: DataFrame) -> None:
        """Start forwarding each source at ``tail_pos`` in ``log_file``; earlier events only provide context.

        Start positions are persisted and later calls are no-ops, so a restart keeps the original positions. A
        source missing from ``tail_positions`` sends nothing and is listed in the ``unstarted`` table.
        """
        self.starts.replace(tail_positions, label="first-start")

    def forward_events(self, events: DataFrame, label: str = "") -> None:
        """Forward a table of captured events."""
        self.forward(EventLog.of(events), label)

    def forward_from(
        self, events: DataFrame, tail_positions: DataFrame, label: str = ""
    ) -> None:
        """Set the start positions with ``start_at``, then forward a table of captured events."""
        self.start_at(tail_positions)
        self.forward_events(events, label)

    @scratch_scope()
    def forward_folder(self, log_folder: str, label: str = "") -> None:
        """Forward the latest copy of each raw log file in a folder."""
        self.forward_files(
            log_files.read_latest_log_files(self.spark, log_folder), label
        )

    @scratch_scope()
    def forward_files(
        self, files: DataFrame, label: str = "", may_hold: bool = False
    ) -> None:
        """Forward whole log files. Truncated files are forwarded up to the truncation point.

        Each event is sent from the lowest ``file_id`` in which it is valid, unless an earlier call processed it.
        """
        subscribed_files = self.rules.followed(files.where("source_id IS NOT NULL"))
        outbox = self._outbox(
            log_files.build_event_log(subscribed_files, with_ends=True),
            label,
            "file_end",
        )

        def dispatch_new_events() -> None:
            valid_events = outbox.where("fault IS NULL")
            if (duplicate_files := log_files.find_duplicate_files(files)).size:
                valid_events = log_files.deduplicate_across_copies(
                    valid_events, duplicate_files, EVENT_KEY, *self.rules.receiver
                )
            if self._from_files.exists():
                processed_keys = FileSet(files).restrict(
                    self._from_files.read(without=label)
                )
                valid_events = materialize(
                    unseen(valid_events, processed_keys, EVENT_KEY)
                )
            self._dispatch(
                valid_events, outbox.where("file_end IS NULL"), label, may_hold
            )
            self._from_files.append(valid_events, label)

        def record_file_status() -> None:
            decoded_files = log_files.validate_from_file_ends(outbox)
            skipped_files = Lookup(
                decoded_files.select(*log_files.FILE_COPY_KEY), log_files.FILE_COPY_KEY
            ).join(files, "left_anti")
            self.files.append(
                decoded_files.union(log_files.validate_files(skipped_files)), label
            )

        run_concurrently(self.spark, [dispatch_new_events, record_file_status])

    @scratch_scope()
    def forward(self, log: EventLog, label: str = "", may_hold: bool = False) -> None:
        """Forward a log's ``wanted`` events. For ``may_hold``, see ``DeliverySink.send_in_log_order``."""
        outbox = self._outbox(log.with_events(self.rules.followed(log.events)), label)
        self._dispatch(outbox, outbox, label, may_hold)

    def _outbox(self, log: EventLog, label: str, *extra_cols: str) -> DataFrame:
        """Materialize invalid events and each row event's request bodies and skips per receiver, in one pass."""
        events = (
            self._after_starts(log, label) if self.starts.exists() else log
        ).changes_and_faults(keep_empty=True)
        bundles = bundle_events(
            self.rules.attach(with_received_at(events), when="fault IS NULL"),
            self.prefer_old,
        )
        passthrough_cols = (
            *self.rules.receiver,
            *EVENT_KEY,
            *TABLE_KEY,
            "file_id",
            "fault",
            "event_bytes",
            "received_at",
            *extra_cols,
        )
        return materialize(
            with_request_bodies(
                bundles.select(*passthrough_cols, "op", "rules", "bundle"), self.with_op
            )
        )

    def _after_starts(self, log: EventLog, label: str) -> EventLog:
        start_positions = self.starts.read().selectExpr(
            "source_id", f"{log_position(position='tail_pos')} AS first_place"
        )
        start_lookup = Lookup(start_positions, ["source_id"])
        self.unstarted.merge(
            start_lookup.join(
                self.rules.followed(log.files.select("source_id")), "left_anti"
            ),
            label,
        )
        recent_events = start_lookup.join(
            log.events, condition=f"{file_number()} >= first_place.file_no"
        )
        return log.with_events(recent_events, wanted=f"{EVENT_POSITION} >= first_place")

    def _dispatch(
        self, valid_events: DataFrame, outbox: DataFrame, label: str, may_hold: bool
    ) -> None:
        key_cols = (*self.rules.receiver, *EVENT_KEY)
        requests = valid_events.where("record_count > 0").select(
            *key_cols, "file_id", "record_count", "body"
        )
        send_in_order = partial(
            self.delivery.send_in_log_order, lane=self.rules.lane, may_hold=may_hold
        )
        actions = [
            partial(
                send_in_order if self.in_order else self.delivery.send,
                requests,
                label=label,
            ),
            partial(self.quarantine.append, outbox.where("fault IS NOT NULL"), label),
            partial(
                self.skipped.append,
                valid_events.selectExpr(*key_cols, *TABLE_KEY, "inline(skips)"),
                label,
            ),
        ]
        run_concurrently(self.spark, actions)
