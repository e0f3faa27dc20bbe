import csv
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from reelrank.operators.encoding import SentenceModel
from reelrank.operators.pca import PrincipalComponents
from reelrank.plans import embedding, exchange
from reelrank.sources.tables import constant_table
from tests.support import run_sql, collect_tuples, write_tables

VOCABULARY = ["[UNK]", "a", "b", "c"]


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode a protobuf message. Tags and integers must fit in one varint byte, lengths in two."""
    parts = []
    for field_number, value in fields:
        data = value.encode() if isinstance(value, str) else value
        if isinstance(data, int):
            parts.append(bytes([field_number << 3, data]))
        else:
            parts.append(
                bytes([field_number << 3 | 2, len(data) & 127 | 128, len(data) >> 7])
                + data
            )
    return b"".join(parts)


@pytest.fixture(scope="module")
def one_hot_model(tmp_path_factory) -> str:
    """Write a stub ONNX model that one-hot encodes ``VOCABULARY`` and return its folder."""
    folder = tmp_path_factory.mktemp("one-hot-model")
    vocab_size = len(VOCABULARY)
    tokenizer = Tokenizer(
        models.WordLevel({word: i for i, word in enumerate(VOCABULARY)}, "[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(folder / "tokenizer.json"))
    embedding_table = np.eye(vocab_size, dtype=np.float32).tobytes()
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, "table"), (1, "input_ids"), (2, "tokens"), (4, "Gather")
            ),
        ),
        (2, "one-hot"),
        (
            5,
            encode_protobuf(
                (1, vocab_size),
                (1, vocab_size),
                (2, 1),
                (8, "table"),
                (9, embedding_table),
            ),
        ),
        (
            11,
            encode_protobuf(
                (1, "input_ids"), (2, encode_protobuf((1, encode_protobuf((1, 7)))))
            ),
        ),
        (
            12,
            encode_protobuf(
                (1, "tokens"), (2, encode_protobuf((1, encode_protobuf((1, 1)))))
            ),
        ),
    )
    (folder / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    return str(folder)


def compute_reference_pca(data_dir: str) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return valid movie IDs, L2-normalized projections and explained variance ratios via SVD."""
    rows = collect_tuples(run_sql(data_dir, "FROM encoder_vectors"))
    id_counts = Counter(movie_id for movie_id, _ in rows)
    vectors = {
        movie_id: np.array(vector, float)
        for movie_id, vector in rows
        if id_counts[movie_id] == 1
    }
    valid_vectors = {
        movie_id: v
        for movie_id, v in vectors.items()
        if v.shape == (768,) and np.isfinite(v).all()
    }
    matrix = np.stack(list(valid_vectors.values()))
    left_vectors, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    reduced = (left_vectors * singular_values)[:, :64]
    variance_ratios = np.pad(
        singular_values**2 / (singular_values**2).sum(), (0, 64)
    )[:64]
    return (
        list(valid_vectors),
        reduced / np.linalg.norm(reduced, axis=1, keepdims=True),
        variance_ratios,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_pca_matches_reference_svd(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    movie_ids, expected, variance_ratios = compute_reference_pca(data_dir)
    actual_ids, vectors = zip(
        *collect_tuples(embedding.reduce_embeddings(spark, data_dir, str(tmp_path)))
    )
    vectors = np.array(vectors)
    assert list(actual_ids) == movie_ids and vectors.shape == (len(movie_ids), 64)
    np.testing.assert_allclose(vectors @ vectors.T, expected @ expected.T, atol=1e-5)
    assert not vectors[:, len(movie_ids) - 1 :].any()

    part_files = (tmp_path / "overview_embeddings.csv").glob("part-*")
    exported = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert sorted(int(row["movie_id"]) for row in exported) == movie_ids
    assert list(exported[0]) == [
        "movie_id",
        *(f"emb_{position}" for position in range(64)),
    ]
    rejected = pq.read_table(tmp_path / "encoder_vectors_rejected.parquet")
    assert len(rejected) + len(movie_ids) == len(
        run_sql(data_dir, "FROM encoder_vectors")
    )

    explained_variance = np.array(
        collect_tuples(embedding.embedding_explained_variance(spark, data_dir))
    )
    np.testing.assert_allclose(
        explained_variance.T,
        [range(1, 65), variance_ratios, variance_ratios.cumsum()],
        atol=1e-9,
    )


@pytest.mark.parametrize("count", [0, 1, 7])
def test_zero_variance_vectors_reduce_to_zero(spark, tmp_path, count):
    identical_vectors = [(movie_id, [0.1] * 768) for movie_id in range(count)]
    data_dir = write_tables(tmp_path, encoder_vectors=identical_vectors)
    reduced = collect_tuples(embedding.reduce_embeddings(spark, data_dir))
    assert reduced == [(movie_id, [0.0] * 64) for movie_id in range(count)]
    explained_variance = collect_tuples(
        embedding.embedding_explained_variance(spark, data_dir)
    )
    assert explained_variance == [(component, 0.0, 0.0) for component in range(1, 65)]


def test_pca_is_numerically_stable_with_large_mean(spark):
    points = np.random.default_rng(8).normal(size=(500, 3)) * [3, 2, 1]
    df = spark.createDataFrame(pa.table({"vector": list(points + 1e9)})).repartition(7)
    variances = np.linalg.eigvalsh(np.cov(points.T))[::-1]
    pca = PrincipalComponents.fit(df, "vector", width=3, count=2)
    np.testing.assert_allclose(
        pca.variance_shares, variances[:2] / variances.sum(), rtol=1e-6
    )


def test_encodes_long_texts_without_truncation(spark, one_hot_model):
    texts = [(1, "a"), (2, "a " * 30 + "c " * 40), (3, "b b b c c c c")]
    model = SentenceModel(one_hot_model, max_tokens=8, batch_size=3)
    single_partition_df = constant_table(
        spark, texts, "movie_id long, text string"
    ).coalesce(1)
    assert collect_tuples(model.encode(single_partition_df)) == [
        (1, [0, 1, 0, 0]),
        (2, pytest.approx([0, 0.6, 0, 0.8])),
        (3, pytest.approx([0, 0, 0.6, 0.8])),
    ]


def test_encoding_validates_output_shape(spark, awkward_dir, one_hot_model):
    vectors = embedding.encode_overviews(
        spark, awkward_dir, one_hot_model, width=len(VOCABULARY)
    )
    movies = run_sql(awkward_dir, "SELECT movie_id FROM enriched_movies")
    assert collect_tuples(vectors.select("movie_id")) == collect_tuples(movies)
    with pytest.raises(ValueError, match="768 values"):
        embedding.encode_overviews(spark, awkward_dir, one_hot_model)


@pytest.mark.parametrize(
    ("job", "table", "missing"),
    [
        (embedding.embedding_texts, "enriched_movies", "overview"),
        (exchange.enriched_csv_exchange, "enriched_movies", "overview"),
        (embedding.reduce_embeddings, "encoder_vectors", "embedding"),
    ],
)
def test_job_fails_on_missing_required_column(spark, tmp_path, job, table, missing):
    pq.write_table(pa.table({"movie_id": [1]}), tmp_path / f"{table}.parquet")
    with pytest.raises(ValueError, match=f"required columns: {missing}"):
        job(spark, str(tmp_path))
