"""A toxicity classifier: logistic regression on character n-grams that are scaled by their naive
Bayes log-count ratios (Wang and Manning, 2012).

N-grams are extracted from lowercased words padded with a space on each side. They are identified
by 64-bit hashes, so even very long clean texts avoid hash collisions with toxic n-grams.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.arrow import flatten
from reelrank.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    to_bytes_and_offsets,
    run_start_mask,
    slice_bounds,
    split_batches,
)
from reelrank.llm.sampling import hash_sample
from reelrank.operators.skew import repartition_small_scan, union_all
from reelrank.session import broadcast_with_code
from reelrank.sources.scratch import materialize

PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"

# Counting holds all of a batch's n-grams in memory, so it uses smaller batches than scoring.
COUNTING_BATCH_BYTES = 2**18
ROWS_PER_BLOCK = 2048

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 22


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters for the classifier.

    Training uses up to ``rows_per_class`` untruncated documents per class, sampled by id hash. It
    selects up to ``max_features`` n-grams whose document frequency differs between classes by a
    factor of at least ``min_ratio``, with a G statistic of at least ``min_evidence``. N-grams
    with a smaller ratio would contribute little after scaling anyway.
    """

    rows_per_class: int = 8000
    ngram_sizes: Sequence[int] = (3, 4, 5, 6, 7)
    max_features: int = 4000
    # G-test critical value at p = 0.001.
    min_evidence: float = 10.8
    min_ratio: float = 1.5
    smoothing: float = 1.0
    penalty: float = 4.0
    iterations: int = 400


@dataclass(frozen=True)
class Vocabulary:
    """A model's n-gram features, stored as hashes in ascending order."""

    ngram_sizes: Sequence[int]
    hashes: np.ndarray

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, feature index) pairs for in-vocabulary n-grams."""
        words = _Words.of(texts)
        word_ids, hashes = words.ngrams(self.ngram_sizes)
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[self.hashes >> (64 - _PREFILTER_BITS)] = True
        is_candidate = prefilter[hashes >> (64 - _PREFILTER_BITS)]
        word_ids = word_ids[is_candidate]
        hashes = hashes[is_candidate]
        features = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        in_vocabulary = self.hashes[features] == hashes
        return words.per_text(word_ids[in_vocabulary], features[in_vocabulary])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with n-gram weights, pre-scaled by log-count ratio, and a log-length weight.

    The length feature compensates for incidental toxic n-gram matches in long texts.
    """

    vocabulary: Vocabulary
    weights: np.ndarray
    length_weight: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text scores 0."""
        broadcast_model = broadcast_with_code(SparkSession.active(), self)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = [
                broadcast_model.value.probabilities(texts[bounds])
                for bounds in slice_bounds(texts)
            ]
            return pa.array(np.concatenate(scores))

        return toxicity(text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Compute the same probabilities as ``score`` for an in-memory array of texts."""
        rows, features = self.vocabulary.find(texts)
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        margins = np.bincount(rows, self.weights[features], len(texts))
        margins = (
            margins + self.length_weight * _length_feature(lengths) + self.intercept
        )
        return np.where(lengths > 0, _sigmoid(margins), 0.0)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a model to ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic as 0 or 1).

    Invalid, null and orphaned labels are ignored. A document is toxic if any of its labels is,
    and duplicate ids resolve to the lexicographically greatest text. Every text scores about 0
    if there are no toxic examples, and about 1 if there are only toxic examples.
    """
    sample, class_sizes = _sample_labelled_docs(docs, labels, settings.rows_per_class)
    sample_sizes = np.minimum(class_sizes, settings.rows_per_class)
    if not class_sizes.all():
        empty_vocab = Vocabulary(settings.ngram_sizes, np.empty(0, np.int64))
        return ToxicityModel(
            empty_vocab, np.empty(0), 0.0, 20.0 if class_sizes[1] else -20.0
        )

    selected = (
        _select_discriminative_ngrams(sample, sample_sizes, settings)
        .toArrow()
        .sort_by("hash")
    )
    vocabulary = Vocabulary(settings.ngram_sizes, selected["hash"].to_numpy())
    ratios = selected["ratio"].to_numpy()
    examples = _extract_features(sample, vocabulary).toArrow().sort_by("doc_id")
    *weights, length_weight, intercept = _fit_logistic_regression(
        examples, ratios, settings
    )
    # Sampling the classes at different rates only shifts the log odds.
    clean_rate, toxic_rate = sample_sizes / class_sizes
    intercept += math.log(clean_rate / toxic_rate)
    return ToxicityModel(vocabulary, weights * ratios, length_weight, intercept)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a materialized stratified sample and the (clean, toxic) counts before sampling."""
    toxic = F.col("toxic")
    valid_labels = (
        labels.select("doc_id", toxic.cast("int"))
        .where(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    valid_labels = materialize(valid_labels, "labels")
    class_sizes = np.array(
        valid_labels.agg(*(F.count_if(toxic == label) for label in (0, 1))).first()
    )
    class_samples = (
        hash_sample(
            valid_labels.where(toxic == label), ["doc_id"], rows_per_class, class_size
        )
        for label, class_size in enumerate(class_sizes.tolist())
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(union_all(class_samples)), "doc_id"
    )
    sample = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return repartition_small_scan(materialize(sample, "examples")), class_sizes


def _select_discriminative_ngrams(
    sample: DataFrame, sample_sizes: np.ndarray, settings: TrainingSettings
) -> DataFrame:
    """Return the hash and log-count ratio of the top n-grams, ranked by G statistic."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", COUNTING_BATCH_BYTES):
            words = _Words.of(batch["text"])
            word_ids, hashes = words.ngrams(settings.ngram_sizes)
            ngrams = pa.array(hashes).dictionary_encode()
            rows, features = words.per_text(word_ids, ngrams.indices.to_numpy())
            bins = features * 2 + batch["toxic"].to_numpy()[rows]
            clean, toxic = (
                np.bincount(bins, minlength=2 * len(ngrams.dictionary)).reshape(-1, 2).T
            )
            yield pa.record_batch(
                {"hash": ngrams.dictionary, "clean": clean, "toxic": toxic}
            )

    partial_counts = sample.mapInArrow(
        count_ngrams, "hash long, clean long, toxic long"
    )
    counts = partial_counts.groupBy("hash").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    n_clean, n_toxic = sample_sizes.tolist()
    n_total = n_clean + n_toxic
    g_statistic = 2 * (
        _log_likelihood(clean, n_clean)
        + _log_likelihood(toxic, n_toxic)
        - _log_likelihood(clean + toxic, n_total)
    )
    prior = 2 * settings.smoothing / n_total
    ratio = F.log((toxic / n_toxic + prior) / (clean / n_clean + prior))
    scored = counts.select("hash", ratio.alias("ratio"), g_statistic.alias("evidence"))
    meets_min_ratio = F.abs("ratio") >= math.log(settings.min_ratio)
    significant = scored.where(
        meets_min_ratio & (F.col("evidence") >= settings.min_evidence)
    )
    return significant.orderBy(F.desc("evidence"), "hash").limit(settings.max_features)


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Compute the Bernoulli log-likelihood at the maximum-likelihood success rate."""
    return sum(
        n * F.log(F.greatest(n, F.lit(1)) / trials)
        for n in (successes, trials - successes)
    )


def _extract_features(sample: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each text with its length and the indices of its in-vocabulary n-grams."""

    @F.arrow_udf("array<int>")
    def find_features(texts: pa.Array) -> pa.Array:
        parts = []
        for chunk in (texts[bounds] for bounds in slice_bounds(texts)):
            rows, features = vocabulary.find(chunk)
            offsets = lengths_to_offsets(
                np.bincount(rows, minlength=len(chunk))
            ).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(offsets, features.astype(np.int32)))
        return pa.concat_arrays(parts)

    length = F.coalesce(F.length("text"), F.lit(0)).alias("length")
    return sample.select(
        "doc_id", "toxic", length, find_features("text").alias("features")
    )


def _fit_logistic_regression(
    examples: pa.Table, ratios: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Fit the n-gram weights, length weight and intercept by accelerated gradient descent."""
    blocks = [
        _Examples.of(batch)
        for batch in examples.combine_chunks().to_batches(ROWS_PER_BLOCK)
    ]
    scales = np.concatenate([ratios, [1.0, 1.0]])
    penalties = np.concatenate([np.full(len(ratios), settings.penalty), [1.0, 1e-3]])

    # Per-weight step sizes use a diagonal bound on the Hessian, so joint updates cannot overshoot.
    curvature = sum(
        block.column_sums(block.row_sums(np.abs(scales)), len(ratios))
        for block in blocks
    )
    step_sizes = 1 / (np.abs(scales) * curvature / 4 + penalties)
    weights = lookahead = np.zeros(len(scales))
    for iteration in range(settings.iterations):
        gradient = penalties * lookahead
        for block in blocks:
            errors = _sigmoid(block.row_sums(scales * lookahead)) - block.toxic
            gradient += scales * block.column_sums(errors, len(ratios))
        prev_weights = weights
        weights = lookahead - step_sizes * gradient
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights


@dataclass(frozen=True)
class _Examples:
    """A row block of the sparse design matrix: binary n-gram features, length and intercept."""

    features: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    toxic: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Examples":
        features, rows = flatten(batch["features"])
        lengths = _length_feature(batch["length"].to_numpy())
        return cls(features, rows.astype(np.int16), lengths, batch["toxic"].to_numpy())

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        ngram_sums = np.bincount(self.rows, weights[self.features], len(self.toxic))
        return ngram_sums + weights[-2] * self.lengths + weights[-1]

    def column_sums(self, weights: np.ndarray, num_ngrams: int) -> np.ndarray:
        ngram_sums = np.bincount(self.features, weights[self.rows], num_ngrams)
        return np.concatenate([ngram_sums, [weights @ self.lengths, weights.sum()]])


def _length_feature(lengths: np.ndarray) -> np.ndarray:
    return np.log1p(lengths / 1000)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class _Words:
    """Distinct words and a text-to-word mapping, so n-grams are extracted once per word."""

    distinct: pa.Array
    rows: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        word_lists = pc.utf8_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        rows = pc.list_parent_indices(word_lists).to_numpy()
        return cls(
            encoded.dictionary, *_distinct_pairs(rows, encoded.indices.to_numpy())
        )

    def ngrams(self, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of every n-gram in every distinct word.

        Surrounding punctuation is stripped. Inner punctuation, as in obfuscated insults, is kept.
        """
        trimmed = pc.utf8_trim(pc.utf8_lower(self.distinct), PUNCTUATION)
        padded = pc.binary_join_element_wise("", trimmed.cast(pa.string()), "", " ")
        word_ids = np.repeat(
            np.arange(len(padded), dtype=np.int32), pc.utf8_length(padded)
        )
        text = to_bytes_and_offsets(padded)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(word_ids) + 1, np.uint64)
        parts = []
        for size in range(1, max(sizes) + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 32) ^ code_points[size - 1 :]
            ) * _HASH_MULTIPLIER
            if size in sizes:
                starts = np.flatnonzero(word_ids[: len(hashes)] == word_ids[size - 1 :])
                parts.append((word_ids[starts], hashes[starts].view(np.int64)))
        return tuple(np.concatenate(column) for column in zip(*parts))

    def per_text(
        self, word_ids: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (word, feature) pairs to distinct (text, feature) pairs."""
        word_ids, features = _distinct_pairs(word_ids, features)
        counts = np.bincount(word_ids, minlength=len(self.distinct))
        indices = concat_ranges(
            lengths_to_offsets(counts)[self.words], counts[self.words]
        )
        return _distinct_pairs(
            np.repeat(self.rows, counts[self.words]), features[indices]
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate integer pairs. Values must be below 2**31."""
    keys = np.sort(first.astype(np.int64) << 32 | second)
    keys = keys[run_start_mask(keys)]
    return keys >> 32, keys & 0xFFFFFFFF
