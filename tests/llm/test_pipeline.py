import random
from collections import Counter

import corpus_pipeline
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import constant_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def write_corpus(spark, folder, rows, labels) -> str:
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    schema = "doc_id long, quality int, toxic int"
    constant_table(spark, labels, schema).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_stage_is_applied_and_preserves_schema(spark, tmp_path):
    # The insult and the email address are synthetic test data.
    rng = random.Random(8)
    clean = [" ".join(random_words(rng, 60)) for _ in range(100)]
    texts = dict(
        enumerate([*clean, *EDGE_CASE_TEXTS, "long " * 50_000, "mail jo@example.com"])
    )
    toxic = {
        200 + n: " ".join([*random_words(rng, 60), "blorphead"]) for n in range(40)
    }
    duplicates = {300: clean[0].upper(), 301: clean[1] + " more"}
    corpus = texts | toxic | duplicates
    rows = [
        (doc_id, text, None, [None, "a"][doc_id % 2]) for doc_id, text in corpus.items()
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(80)] + [
        (doc_id, 1, 1) for doc_id in range(200, 230)
    ]
    folder = write_corpus(spark, tmp_path, rows + rows[5:6], labels)

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder), name)
        results[name] = collect_tuples(docs)

    assert {row[0] for row in results["toxicity"]} == {*texts, *duplicates}
    assert [row[:2] for row in results["near_duplicates"]] == list(texts.items())
    assert results["pii"][:-1] == results["near_duplicates"][:-1]
    assert "@" in results["pii"][-1][1] and "jo@example" not in results["pii"][-1][1]
    mixed_counts = Counter(results["mixing"])
    assert (
        mixed_counts.keys() <= set(results["pii"]) and max(mixed_counts.values()) == 2
    )
    assert [row[0] for row in results["bpe"]] == [row[0] for row in results["mixing"]]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    encoded = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert encoded.isEmpty() and encoded.columns[:3] == [
        "doc_id",
        "n_tokens",
        "token_ids",
    ]
