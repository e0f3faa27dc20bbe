"""Corpus pipeline from raw documents to token ids: filter, deduplicate, pseudonymise, mix, encode.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns, including any extra ones. Null and empty texts pass through the first
three stages unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import bpe, recipe
from reelrank.llm.mixing import word_count
from reelrank.llm.near_duplicates import drop_near_duplicates
from reelrank.llm.pii import replace_personal_data
from reelrank.llm.tables import read_corpus_table
from reelrank.llm.tokenizer import Tokenizer, tokenizer_path
from reelrank.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``."""
    model = recipe.train_toxicity_model(spark, sf_dir)
    return docs.where(model.score("text") < recipe.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one per group."""
    return drop_near_duplicates(docs)


def pseudonymise(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    key: str = recipe.PUBLIC_SURROGATE_KEY,
) -> DataFrame:
    """Replace PII with surrogates and recompute n_chars for modified texts."""
    # Make the temporary column name longer than any existing one to avoid a collision.
    count_col = "_" * (1 + max(map(len, docs.columns)))
    replaced = replace_personal_data(docs, key, count_as=count_col)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col(count_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        replaced = replaced.withColumn("n_chars", n_chars)
    return replaced.drop(count_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep their doc_id."""
    return recipe.solve_weighted_mix(recipe.document_sizes(docs)).apply(
        docs, word_count("text")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into doc_id, n_tokens, token_ids and a SHA-256 of the decoded text."""
    tokenizer = Tokenizer(tokenizer_path(recipe.TOKENIZER_FILE))
    encoded = bpe.encode(docs, tokenizer, decode_again=True)
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("pii", pseudonymise),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
