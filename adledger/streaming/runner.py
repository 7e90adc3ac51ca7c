"""Start checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``process_batch``, resuming from ``checkpoint_path``.

    ``every`` is a trigger interval such as ``"5 minutes"``. By default, the query stops once caught up.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).start()
