"""Streaming and batch readers for the raw lines of the rating feed."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelrank.sources.lines import read_lines
from reelrank.sources.schemas import SCHEMAS
from reelrank.sources.tables import is_parquet

# Process backlogs in micro-batches of this size, so an interruption loses at most one batch of work.
MAX_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class RatingFeed:
    """A source that reads ``line_id`` and ``line`` from a file or a growing directory of files.

    A ``path`` ending in ``.parquet`` is read with the ``rating_lines`` schema. Any other path is
    read as plain text, with a null ``line_id``.
    """

    spark: SparkSession
    path: str

    def stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        parent_dir, name = posixpath.split(self.path.rstrip("/"))
        # The streaming file source accepts a single file only if its path is a glob pattern.
        glob_pattern = posixpath.join(parent_dir, f"{{{name}}}")
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
        return self._lines(reader, glob_pattern)

    def so_far(self) -> DataFrame:
        """Read all lines received so far as a batch DataFrame."""
        return self._lines(self.spark.read, self.path)

    def _lines(
        self, reader: DataFrameReader | DataStreamReader, input_path: str
    ) -> DataFrame:
        if is_parquet(self.path):
            lines_df = reader.schema(SCHEMAS["rating_lines"]).parquet(input_path)
        else:
            lines_df = read_lines(reader, input_path).withColumn(
                "line_id", F.lit(None).cast("long")
            )
        return lines_df.select("line_id", "line")
