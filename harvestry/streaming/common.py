"""Shared plumbing of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def run_available(stream: DataFrame, handle, checkpoint: str, query_name: str | None = None,
                  every: str | None = None) -> None:
    """Process the stream with ``handle(batch_df, batch_id)``.

    Takes everything available now and stops, or, with ``every`` (such as
    ``"30 seconds"``), goes on with a batch at that interval until stopped.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    query = (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
