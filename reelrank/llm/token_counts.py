"""Token totals by source, language and tokenizer version, updated incrementally from deltas.

Totals are additive, so a corpus update only needs the counts of the affected documents:
an insert adds them, a delete subtracts them, and an update does both.
"""

import hashlib
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.batches import split_batches
from reelrank.llm.tokenizer import ENCODING_BATCH_BYTES, TOKEN_ID_DTYPE, Tokenizer
from reelrank.operators.skew import repartition_small_scan
from reelrank.session import broadcast_with_code
from reelrank.sources import filesystem
from reelrank.sources.tables import constant_table

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return doc_id, source, lang, n_bytes, n_tokens and the tokenizer version for each row.

    Null text is treated as empty, rows are not deduplicated, and other columns are ignored.
    """
    broadcast_tokenizer = broadcast_with_code(docs.sparkSession, tokenizer)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", ENCODING_BATCH_BYTES):
            byte_lengths = pc.binary_length(
                broadcast_tokenizer.value.encode(batch["text"])
            ).cast(pa.int64())
            counts = pc.divide(byte_lengths, TOKEN_ID_DTYPE.itemsize)
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    texts = repartition_small_scan(
        docs.select("doc_id", "source", "lang", n_bytes, "text")
    )
    counts = texts.mapInArrow(
        count_batch_tokens, f"{texts.drop('text').schema.toDDL()}, n_tokens long"
    )
    return counts.withColumn("tokenizer", F.lit(tokenizer.version))


def inserted(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents."""
    return _to_signed_counts(counts, 1)


def deleted(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_counts(counts, -1)


def compute_count_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for updated documents, reassigning counts if source or language changed."""
    return deleted(before).unionByName(inserted(after))


@dataclass(frozen=True)
class TokenRollup:
    """Persisted totals that apply each batch of deltas exactly once. Assumes a single writer.

    A commit adds its deltas to the latest totals and publishes the result with a batch marker by
    renaming a staging directory to the next version. A crash before the rename leaves the totals
    unchanged; after it, the batch is committed. Commit cost does not grow with the history.
    """

    spark: SparkSession
    path: str

    def totals(self) -> DataFrame:
        """Return current totals, omitting all-zero rows. Null is a valid source or language."""
        return self._totals_after(self._versions())

    def has(self, batch_id: str | int) -> bool:
        """Return whether the batch has been committed."""
        attempts = filesystem.glob_paths(self.spark, f"{self._attempts(batch_id)}/*")
        version_dirs = (
            self._folder(int(posixpath.basename(attempt))) for attempt in attempts
        )
        return any(
            filesystem.exists(self.spark, f"{path}/{_batch_marker_name(batch_id)}")
            for path in version_dirs
        )

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply deltas idempotently, returning False if ``batch_id`` was already committed.

        Batches may arrive in any order. The signature is compatible with ``foreachBatch``.
        """
        if self.has(batch_id):
            return False
        version = self._versions()
        combined = self._totals_after(version).unionByName(
            deltas.select(*KEYS, *MEASURES)
        )
        totals = combined.groupBy(*KEYS).agg(
            *(F.sum(name).alias(name) for name in MEASURES)
        )
        staging_dir = (
            f"{self.path}/_staged/{filesystem.make_timestamped_name('totals')}"
        )
        totals.where(F.greatest(*map(F.abs, MEASURES)) > 0).write.parquet(staging_dir)
        filesystem.touch(self.spark, f"{staging_dir}/{_batch_marker_name(batch_id)}")
        filesystem.touch(self.spark, f"{self._attempts(batch_id)}/{version}")
        filesystem.move(self.spark, staging_dir, self._folder(version))
        return True

    def _versions(self) -> int:
        return filesystem.count_sequential_paths(self.spark, self._folder)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version:010d}"

    def _attempts(self, batch_id: str | int) -> str:
        """Return the directory that records every version the batch attempted to commit."""
        return f"{self.path}/_attempts/{_batch_marker_name(batch_id)}"

    def _totals_after(self, num_versions: int) -> DataFrame:
        if num_versions == 0:
            return constant_table(self.spark, [], TOTALS_SCHEMA)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            self._folder(num_versions - 1)
        )


def _batch_marker_name(batch_id: str | int) -> str:
    """Return a marker file name that is safe for any batch id and ignored by Spark readers."""
    return f"_batch-{hashlib.sha256(str(batch_id).encode()).hexdigest()}"


def _to_signed_counts(counts: DataFrame, sign: int) -> DataFrame:
    counts = counts.withColumn("n_docs", F.lit(1))
    signed = (
        (sign * F.coalesce(name, F.lit(0))).cast("long").alias(name)
        for name in MEASURES
    )
    return counts.select(*KEYS, *signed)
