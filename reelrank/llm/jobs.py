"""Corpus processing jobs. Each reads tables from a data directory and returns its full result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import bpe, chat, fingerprints, recipe, token_counts
from reelrank.llm.embedding_duplicates import IndexSettings, find_near_duplicate_vectors
from reelrank.llm.near_duplicates import SimilaritySettings, find_near_duplicate_groups
from reelrank.llm.pii import replace_personal_data
from reelrank.llm.tables import read_corpus_table
from reelrank.llm.tokenizer import Tokenizer, tokenizer_path
from reelrank.llm.toxicity import TrainingSettings
from reelrank.llm.urls import TreeSettings, classify_urls


def chat_examples(
    spark: SparkSession, data_dir: str, keep_unanswered: bool = False
) -> DataFrame:
    """Build a training example from each assistant reply, with the preceding turns as context."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return chat.build_prefix_examples(turns, keep_unanswered=keep_unanswered)


def update_token_totals(
    spark: SparkSession,
    data_dir: str,
    rollup_dir: str,
    batch: str,
    withdraw: bool = False,
    tokenizer_file: str = recipe.TOKENIZER_FILE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Add or retract a document batch in the stored token totals. Idempotent per batch name."""
    tokenizer = Tokenizer(tokenizer_path(tokenizer_file, tokenizer_dir))
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    to_deltas = token_counts.deleted if withdraw else token_counts.inserted
    rollup = token_counts.TokenRollup(spark, rollup_dir)
    rollup.commit(to_deltas(counts), batch)
    return rollup.totals()


def near_duplicate_documents(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilaritySettings = SimilaritySettings(shingle_words=4),
) -> DataFrame:
    """Cluster documents by word shingle overlap, and flag one per cluster to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, similarity).drop("n_rows")


def document_fingerprints(
    spark: SparkSession, data_dir: str, cells: int = fingerprints.DEFAULT_CELLS
) -> DataFrame:
    """Compute a fingerprint for each document, for diffing against later versions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", fingerprints.fingerprint("text", cells).alias("fingerprint")
    )


def near_duplicate_embeddings(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.98,
    index: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Cluster same-label embeddings by cosine similarity, and flag one per cluster to keep."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(vectors, threshold, index)


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = recipe.TOXICITY_THRESHOLD,
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for evaluation."""
    model = recipe.train_toxicity_model(spark, data_dir, training)
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        model.score("text").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def url_verdicts(
    spark: SparkSession, data_dir: str, tree: TreeSettings = TreeSettings()
) -> DataFrame:
    """Allow or block each page's URL, using the rules or the path templates inferred from them."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), recipe.URL_RULES, settings=tree
    )


def bpe_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = recipe.TOKENIZER_FILE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode and decode every document, and return checksums for validating other tools."""
    tokenizer = Tokenizer(tokenizer_path(tokenizer_file, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode(docs, tokenizer, decode_again=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, key: str = recipe.PUBLIC_SURROGATE_KEY
) -> DataFrame:
    """Replace PII in every document with realistic surrogates. Pass your own secret key."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key, count_as="n_replaced")


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = recipe.SOURCE_WEIGHTS,
    epochs: float = recipe.EPOCHS,
    max_copies: int = recipe.MAX_COPIES,
) -> DataFrame:
    """Compute how many times to sample each document so each source gets its target word share."""
    sizes = recipe.document_sizes(read_corpus_table(spark, data_dir, "documents"))
    assigned = recipe.solve_weighted_mix(sizes, weights, epochs, max_copies).assign(
        sizes
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return assigned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
