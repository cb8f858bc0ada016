"""Apply streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendwright.sources.store import Transaction, Store


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job, named after its target table.

    ``prepare`` projects and filters the stream before ``foreachBatch``, since Spark cannot prune
    a micro-batch's columns afterwards. ``update`` merges one prepared batch into the tables.
    """

    name: str
    prepare: Callable[[DataFrame], DataFrame]
    update: Callable[[Transaction, DataFrame], None]

    @property
    def progress_note(self) -> str:
        return f"last_batch/{self.name}"


def apply_batch_idempotently(
    store: Store, job: StreamingJob, batch_df: DataFrame, batch_id: int
) -> None:
    """Commit a batch's table updates atomically with its batch ID, skipping replayed batches."""
    if batch_id > store.notes.get(job.progress_note, -1):
        with store.change() as change:
            job.update(change, batch_df)
            change.note(job.progress_note, batch_id)


def start(
    store: Store,
    job: StreamingJob,
    stream_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a job, or resume it from its checkpoint in the store.

    With a ``trigger_interval`` such as ``"10 minutes"``, the query runs until stopped. Without
    one, it processes all available data and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        job.prepare(stream_df)
        .writeStream.option(
            "checkpointLocation", store.files.absolute(f"_streams/{job.name}")
        )
        .foreachBatch(
            lambda batch_df, batch_id: apply_batch_idempotently(
                store, job, batch_df, batch_id
            )
        )
        .trigger(**trigger)
        .start()
    )


def run_available_now(store: Store, job: StreamingJob, stream_df: DataFrame) -> None:
    """Process all available data, creating the job's tables even if the stream is empty."""
    start(store, job, stream_df).awaitTermination()
    if job.name not in store:
        with store.change() as change:
            job.update(
                change, job.prepare(store.spark.createDataFrame([], stream_df.schema))
            )
