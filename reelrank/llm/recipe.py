"""Configuration and helpers shared by the corpus jobs and the pipeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.mixing import SourceMix, solve_mix, allocate_budget, word_count
from reelrank.llm.tables import read_corpus_table
from reelrank.llm.toxicity import ToxicityModel, TrainingSettings, fit_toxicity
from reelrank.llm.urls import ALLOW, BLOCK, Rule
from reelrank.operators.ranking import number_rows
from reelrank.sources.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"

TOXICITY_THRESHOLD = 0.3
FOLDS, HELD_OUT_FOLD = 4, 2

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Makes runs reproducible. This key is not secret.
PUBLIC_SURROGATE_KEY = "reelrank"

# Weights are assigned to sources round-robin. The mix has EPOCHS times the corpus word count.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
EPOCHS = 1.5
MAX_COPIES = 2


def is_held_out() -> Column:
    """Return whether a row's doc_id is in the fold that is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD


def train_toxicity_model(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train the toxicity classifier on the data in ``data_dir``, excluding held-out labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.where(~is_held_out()), settings)


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize a table of doc_id, source and size in words."""
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )


def solve_weighted_mix(
    sizes: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    epochs: float = EPOCHS,
    max_copies: int = MAX_COPIES,
) -> SourceMix:
    """Solve the mix, assigning ``weights`` round-robin to sources by code point, nulls last."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "place")
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    weighted = numbered.withColumn("weight", F.get(F.lit(list(weights)), weight_index))
    return solve_mix(sizes, allocate_budget(weighted, epochs, max_copies), max_copies)
