"""Redeliver events that were missed because of failures or restarts."""

from pyspark.sql import DataFrame

from rowtide.operators.attempts import build_pending_requests
from rowtide.schemas import EVENT_KEY
from rowtide.sinks.delivery import DeliverySink
from rowtide.workspace import materialize, scratch_scope


@scratch_scope()
def redeliver(changes: DataFrame, attempts: DataFrame, delivery: DeliverySink) -> None:
    """Post every event in ``changes`` that never received HTTP 200, in log order per source.

    The sink's own receipts also count as attempts, so a rerun sends only the events that are still undelivered.
    """
    if delivery.receipts.exists():
        sink_attempts = delivery.receipts.read().selectExpr(
            "*", "explode(sequence(1, tries)) AS try_no"
        )
        sink_attempts = sink_attempts.selectExpr(
            *EVENT_KEY,
            "dest",
            "posted_at",
            "if(try_no = tries, last_status, NULL) AS http_status"
        )
        attempts = attempts.unionByName(sink_attempts, allowMissingColumns=True)
    delivery.send_in_log_order(
        materialize(build_pending_requests(changes, attempts)), lane=["source_id"]
    )
