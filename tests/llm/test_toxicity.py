import random
import zlib

import pytest

from reelrank.llm import jobs
from reelrank.llm.tables import read_corpus_table
from reelrank.llm.toxicity import TrainingSettings, fit_toxicity
from reelrank.sources.tables import constant_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic insults used as test data.
INSULTS = ["blorphead", "zwackface", "gufflewhip"]


def score_texts(spark, model, texts) -> list[float]:
    scored = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in collect_tuples(scored)]


def test_predicts_holdout_labels_without_leakage(spark, sample_dir, tmp_path):
    data_dir = sample_dir.removesuffix("0.01") + "0.1"
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = collect_tuples(jobs.toxicity_scores(spark, data_dir))
    assert all(
        is_holdout == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, is_holdout, *_ in scored
    )
    true_labels = dict(collect_tuples(labels.select("doc_id", "toxic")))
    label_pairs = [
        (true_labels[doc_id], prediction)
        for doc_id, is_holdout, _, prediction in scored
        if is_holdout and doc_id in true_labels
    ]
    true_pos, false_neg, false_pos = map(label_pairs.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos >= 0.85 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )

    flip_holdout_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels.selectExpr("doc_id", "quality", flip_holdout_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert collect_tuples(jobs.toxicity_scores(spark, str(tmp_path))) == scored


def test_detects_insults_case_insensitively_and_at_end_of_long_text(spark):
    rng = random.Random(4)
    texts = [
        " ".join(random_words(rng, 40) + INSULTS[n % 9 : n % 9 + 1]) for n in range(900)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, "no id")]
    labels = [(n, int(n % 9 < 3 and n < 900)) for n in range(1000)]
    labels += [(0, 0), (5, None), (5, 7), (None, 1)]
    model = fit_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows)),
        with_conflicting_columns(constant_table(spark, labels, LABELS_SCHEMA)),
        TrainingSettings(rows_per_class=400),
    )
    long_text = " ".join(random_words(rng, 200_000))
    toxic_texts = [
        "you BLORPHEAD!",
        "(zwackfaces)",
        f"{long_text} gufflewhip blorphead",
    ]
    assert min(score_texts(spark, model, toxic_texts)) > 0.5
    assert (
        max(
            score_texts(
                spark, model, [*EDGE_CASE_TEXTS, " ".join(random_words(rng, 40))]
            )
        )
        < 0.3
    )
    assert score_texts(spark, model, [None, ""]) == [0, 0]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0), ([(1, 0)], 0), ([(1, 1)], 1), ([(1, 1), (2, 0)], 0.5)],
)
def test_insufficient_labels_yield_constant_score(spark, labels, expected):
    docs = make_documents_df(spark, [(1, "same"), (2, "same")])
    model = fit_toxicity(docs, constant_table(spark, labels, LABELS_SCHEMA))
    assert score_texts(spark, model, ["text"]) == [pytest.approx(expected, abs=1e-6)]
    assert score_texts(spark, model, []) == []
