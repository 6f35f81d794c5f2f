"""Checkpoint and trigger configuration for starting streaming queries."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopquay.sources.merged import MergedTable
from shopquay.sources.storage import StoragePath


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query checkpointed at ``progress_path``, which no other query may share.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one,
    it processes the available data and terminates.
    """

    progress_path: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a writer whose sink is already configured."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.progress_path)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_fn`` with each micro-batch and its id, using the given ``output_mode``.

        The last batch may be replayed after a restart, so ``batch_fn`` must be idempotent.
        """
        return self.start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(batch_fn)
        )

    def upsert_once(self, stream_df: DataFrame, table: MergedTable) -> StreamingQuery:
        """Upsert each batch exactly once, for a table whose merge is not idempotent.

        Each commit records its query id and batch id. A replayed batch is skipped, and a checkpoint
        that does not match the table fails the query.
        """

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            metadata_path = StoragePath(table.spark, self.progress_path) / "metadata"
            query_id = json.loads(metadata_path.read_text())["id"]
            last_commit = {"stream": query_id, "batch": -1, **table.notes()}
            if last_commit["stream"] != query_id or last_commit["batch"] > batch_id:
                raise RuntimeError(
                    f"{self.progress_path} does not match {table}; was it reset?"
                )
            if last_commit["batch"] < batch_id:
                table.upsert(batch, stream=query_id, batch=batch_id)

        return self.for_each_batch(stream_df, upsert_batch)
