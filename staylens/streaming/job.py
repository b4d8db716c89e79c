"""Shared utilities for running streaming jobs and maintaining running totals.

No job sets a watermark, because scrapes can arrive weeks late and must still be counted. Job state
is therefore either bounded by the number of calendar days or persisted in the job's output table.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staylens.session import cached
from staylens.sources.merge_table import MergeTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes tables under ``folder``; ``result`` reads its current output.

    The checkpoint is stored in the same folder, so a job recreated on it resumes where it stopped.
    """

    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        return self._checkpointed().trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self._checkpointed().trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def _checkpointed(self) -> DataStreamWriter:
        return self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")


def accumulate_batch_totals(
    stream: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    table: MergeTable,
) -> DataStreamWriter:
    """Add each micro-batch's totals to the table's running totals, exactly once.

    Totals are computed with a batch query. Unlike a streaming aggregation, it can pre-aggregate a
    hot listing key before a join and use adaptive query execution. A batch replayed after a restart
    has the same batch ID, so the table skips it.
    """
    return stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: merge_batch_totals(
            table, aggregate_batch(batch_df), batch_id
        )
    )


def merge_batch_totals(table: MergeTable, totals: DataFrame, batch_id: int) -> None:
    """Add one batch's totals to the table, unless that batch has already been merged."""
    sum_exprs = [
        F.sum(name).alias(name) for name in table.schema if name not in table.keys
    ]

    def sum_by_key(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return existing_df.unionByName(incoming_df).groupBy(*table.keys).agg(*sum_exprs)

    with cached(totals):
        table.merge(totals, sum_by_key, delivery=f"batch-{batch_id}")
