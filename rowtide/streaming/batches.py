"""Run batch code on each micro-batch of a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.workspace import scratch_scope

# Called with a micro-batch and its label. The label is stable across retries of a failed batch.
BatchHandler = Callable[[DataFrame, str], None]


def start_foreach_batch(
    stream: DataFrame, handler: BatchHandler, folder: str, name: str, **trigger
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch. ``name`` namespaces streams sharing a ``folder``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, f"{name}-{batch_id}")

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = writer.trigger(**trigger) if trigger else writer
    return writer.start(checkpointLocation=f"{folder}/progress/{name}")
