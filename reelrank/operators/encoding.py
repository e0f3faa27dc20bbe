"""Sentence embeddings for movie metadata."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.arrow import from_matrix
from reelrank.functions.catalogue import LIST_SEPARATOR, split_list
from reelrank.functions.text import json_string_array, null_if_empty, strip
from reelrank.sources.schemas import require_columns

MAX_LEAD_ACTORS = 5

# Template strings for the encoder's input text.
ACTORS_PREFIX = "\n\nStarring: "
NO_DESCRIPTION = "No description available."

MAX_MODEL_FILE_BYTES = 2**30


def parse_actor_names(actors: Column) -> Column:
    """Parse names from a JSON string array, falling back to a pipe- then comma-delimited list."""
    text = F.coalesce(actors, F.lit(""))
    parts = F.when(text.contains(LIST_SEPARATOR), split_list(text)).otherwise(
        F.split(text, ",")
    )
    return F.coalesce(
        json_string_array(text), F.array_remove(F.transform(parts, strip), "")
    )


def build_movie_texts(
    metadata: DataFrame, max_lead_actors: int = MAX_LEAD_ACTORS
) -> DataFrame:
    """Return each movie's ``lead_actors`` and input ``text`` (overview, then lead actors)."""
    require_columns(metadata.columns, ["movie_id", "overview"], "the movie metadata")
    actors = F.col("actors") if "actors" in metadata.columns else F.lit("")
    lead_actors = F.slice(parse_actor_names(actors), 1, max_lead_actors)
    starring = F.concat(F.lit(ACTORS_PREFIX), F.array_join("lead_actors", ", "))
    text = F.concat_ws(
        "", strip(F.col("overview")), F.when(F.size("lead_actors") > 0, starring)
    )
    return (
        metadata.withColumn("lead_actors", lead_actors)
        .select("movie_id", "lead_actors", text.alias("text"))
        .withColumn(
            "text", F.coalesce(null_if_empty(F.col("text")), F.lit(NO_DESCRIPTION))
        )
    )


@dataclass(frozen=True)
class SentenceModel:
    """A pretrained sentence encoder with mean pooling, exported to ONNX.

    ``folder`` must be readable by Spark and contain ``model.onnx`` and ``tokenizer.json``. The
    model must accept sequences of up to ``max_tokens`` and return token embeddings as its first
    output. Executors need the ``onnxruntime`` and ``tokenizers`` packages.
    """

    folder: str
    max_tokens: int = 384
    batch_size: int = 64

    def encode(self, texts: DataFrame) -> DataFrame:
        """Encode ``text``, returning ``movie_id`` and an L2-normalised ``embedding``.

        Texts longer than ``max_tokens`` are split into windows and pooled over all tokens
        rather than truncated. Each task loads the model once.
        """
        spark = texts.sparkSession
        max_tokens = self.max_tokens
        batch_size = self.batch_size
        files = [
            self._read(spark, filename) for filename in ("model.onnx", "tokenizer.json")
        ]
        broadcast_files = spark.sparkContext.broadcast(files)

        @F.arrow_udf("array<float>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(*broadcast_files.value, max_tokens, batch_size)
            for batch in batches:
                yield from_matrix(encoder.encode(batch.to_pylist()))

        return texts.select("movie_id", encode_texts("text").alias("embedding"))

    def _read(self, spark: SparkSession, filename: str) -> bytes:
        path = f"{self.folder.rstrip('/')}/{filename}"
        file_df = spark.read.format("binaryFile").load(path)
        row = (
            file_df.where(F.col("length") <= MAX_MODEL_FILE_BYTES)
            .select("content")
            .first()
        )
        if row is None:
            raise ValueError(
                f"{path} is empty or has more than {MAX_MODEL_FILE_BYTES} bytes"
            )
        return bytes(row.content)


class _Encoder:
    """A task-local ONNX inference session and tokenizer."""

    def __init__(
        self, model: bytes, tokenizer: bytes, max_tokens: int, batch_size: int
    ):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(model, options)
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.pad_id = (self.tokenizer.padding or {}).get("pad_id", 0)
        self.tokenizer.no_padding()
        self.tokenizer.enable_truncation(max_tokens)
        self.batch_size = batch_size

    def encode(self, texts: list[str]) -> np.ndarray:
        """Return one unit vector per text. Windows are batched by length to reduce padding."""
        windows = []
        for index, text in enumerate(texts):
            encoding = self.tokenizer.encode(text)
            windows += [
                (index, window.ids) for window in (encoding, *encoding.overflowing)
            ]
        windows.sort(key=lambda window: len(window[1]))

        sums = [0.0] * len(texts)
        for batch in itertools.batched(windows, self.batch_size):
            text_indices, token_ids = zip(*batch)
            for text_index, vector in zip(text_indices, self._token_sums(token_ids)):
                sums[text_index] += vector
        return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)

    def _token_sums(self, windows: tuple[list[int], ...]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        attention_mask = np.arange(lengths.max()) < lengths[:, None]
        token_ids = np.full(attention_mask.shape, self.pad_id, dtype=np.int64)
        token_ids[attention_mask] = np.concatenate(windows)
        inputs = {
            "input_ids": token_ids,
            "attention_mask": attention_mask.astype(np.int64),
            "token_type_ids": np.zeros_like(token_ids),
        }
        input_feed = {
            spec.name: inputs[spec.name] for spec in self.session.get_inputs()
        }
        token_vectors = self.session.run(None, input_feed)[0]
        return (attention_mask[:, None, :].astype(token_vectors.dtype) @ token_vectors)[
            :, 0
        ]
