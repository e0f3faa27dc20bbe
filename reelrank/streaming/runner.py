"""Run Structured Streaming queries with checkpoints so they can be stopped and resumed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelrank.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with its checkpoint and output under ``folder``. Reuse the folder to resume.

    By default, a run processes the available data and returns, which suits scheduled jobs. With a
    trigger ``interval`` such as ``"1 minute"``, it keeps processing new data until it is stopped.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def table(
        self, schema: StructType, key_columns: Sequence[str], name: str = "table"
    ) -> KeyedTable:
        """Return a keyed table stored under this job's folder."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key_columns)

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append the stream's rows to Parquet exactly once, and return all rows stored so far."""
        path = f"{self.folder}/rows"
        self._run(stream_df.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(stream_df.schema).parquet(path)

    def upsert(self, aggregated_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Upsert the aggregates updated by each micro-batch, and return the stored table.

        Running totals are kept in Spark's state store, so replaying a batch after a crash is
        idempotent: it only rewrites the same rows.
        """
        table = self.table(aggregated_df.schema, key_columns)
        self.for_each_batch(aggregated_df, lambda batch_df, _: table.upsert(batch_df))
        return table.read()

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent."""
        self._run(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
