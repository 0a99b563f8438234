"""Run a streaming query with exactly-once semantics for each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.sources.files import join_path, exists
from tallyhouse.sources.incremental import AppendTable, KeyedTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    Without an ``interval``, the query processes all available files and terminates. With one, such as ``"1 hour"``, it
    polls for new files until it is stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    target: AppendTable | KeyedTable,
    trigger_config: TriggerConfig,
    reads_once: bool = False,
) -> DataFrame:
    """Call ``apply_batch`` with each micro-batch and its id, then return the ``target`` table that it maintains.

    On restart, Spark replays the last micro-batch with the same id and files, and the tables skip batch ids they have
    already committed. The checkpoint is stored in the target's folder to keep the two in sync. Each micro-batch is
    cached so that its files are read and parsed only once; set ``reads_once`` to skip caching when ``apply_batch``
    makes a single pass over its input.
    """

    def apply_cached(batch_df: DataFrame, batch_id: int) -> None:
        try:
            apply_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    checkpoint_dir = join_path(target.path, "_checkpoint")
    if target.last_batch() is not None and not exists(
        stream_df.sparkSession, join_path(checkpoint_dir, "offsets")
    ):
        raise RuntimeError(
            f"{target.path} holds batches but no stream checkpoint; start again in a new output folder"
        )
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(
        apply_batch if reads_once else apply_cached
    ).trigger(**trigger)
    query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return target.read()
