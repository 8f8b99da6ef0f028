"""Runner for streaming queries that write their micro-batches to a workspace."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coverbook.sinks.workspace import Workspace


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger settings for a file stream.

    ``files_per_batch`` caps each micro-batch, so a large backlog is committed incrementally.
    ``poll_every`` sets a trigger interval, such as ``"5 minutes"``, and keeps the job running. If
    unset, the job stops after processing all available files, which suits scheduled runs.
    """

    files_per_batch: int | None = None
    poll_every: str | None = None


def run_stream(
    stream_df: DataFrame,
    out: Workspace,
    name: str,
    write_batch: Callable[[Workspace, DataFrame], object],
    options: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` on each micro-batch and block until the query terminates.

    On restart, Spark replays the in-flight batch. Appends must be idempotent, so in append mode the
    workspace is tagged with the batch ID and skips writes it has already committed. Other output
    modes emit current totals, which are simply rewritten. Those writes cannot be skipped, because
    Spark updates streaming state only while a batch is being consumed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            out.tagged(f"{name} batch {batch_id}") if output_mode == "append" else out,
            batch_df,
        )

    trigger = (
        {"processingTime": options.poll_every}
        if options.poll_every
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{out.root}/progress/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
