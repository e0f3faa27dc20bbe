import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import components, hyperminhash, jobs, jobs_sql
from reelrank.llm.components import EDGE_SCHEMA, connected_components
from reelrank.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from reelrank.llm.tables import read_corpus_table
from reelrank.sources.tables import constant_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import run_sql, session_settings, collect_tuples


def make_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = {doc_id: make_shingles(text, shingle_size) for doc_id, text in rows}
    pairs = itertools.combinations(shingle_sets.items(), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    roots = find_connected_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], doc_id == roots[doc_id], 1)
        for doc_id in shingle_sets
    )


def compute_sketches(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    hashes, sizes = hyperminhash.shingle_sets(pa.array(texts), 1)
    return hyperminhash.sketch(hashes, sizes), sizes


@pytest.mark.parametrize(
    "block_bytes", [2**23, 2**15], ids=["whole groups", "split groups"]
)
def test_duplicate_groups_match_brute_force(spark, block_bytes):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "a b c", "A  b\nc", "a b c d"]
    texts += ["1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8", "x " * 900, "x " * 4]
    base_words = random_words(rng, 120)
    for _ in range(120):
        edited_words = list(base_words)
        for position in rng.sample(range(120), rng.randint(0, 5)):
            edited_words[position] = rng.choice("xyz")
        texts.append(" ".join(edited_words))
    chain_words = random_words(rng, 400)
    long_doc_words = random_words(rng, 60_000)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[9000:]),
        " ".join(long_doc_words[:30_000]),
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert collect_tuples(
        find_near_duplicate_groups(docs_df, SimilaritySettings(4), block_bytes)
    ) == brute_force_duplicates(rows, 4)


def test_job_matches_reference_sql(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents").toArrow()
    expected = run_sql(sample_dir, jobs_sql.NEAR_DUPLICATE_DOCUMENTS, documents=docs)
    assert collect_tuples(
        jobs.near_duplicate_documents(spark, sample_dir)
    ) == collect_tuples(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "same"),
        (1, "Same"),
        (1, "Same"),
        (None, "same"),
        (3, None),
        (4, None),
        (5, "own"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert collect_tuples(deduplicated_df) == collect_tuples(
        with_conflicting_columns(make_documents_df(spark, rows[2:]))
    )


@pytest.mark.parametrize("size", [9, 90, 900, 90_000])
def test_jaccard_estimates_are_unbiased_and_lsh_bands_collide(size):
    estimates = []
    for trial in range(10):
        words = [f"{trial}-{n}" for n in range(size + size // 9)]
        registers, sizes = compute_sketches(
            [" ".join(words[:size]), " ".join(words[-size:])]
        )
        estimate, _ = hyperminhash.estimate_jaccard(
            registers[0], size, registers[1:], sizes[1:]
        )
        estimates.append(estimate)
        assert np.equal(*hyperminhash.band_keys(registers, 6)).any()
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.025)


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers, sizes = compute_sketches(
        [" ".join(f"{doc_id}-{n}" for n in range(2000)) for doc_id in range(300)]
    )
    collision_counts = [
        (left == right).sum() for left, right in itertools.combinations(registers, 2)
    ]
    assert np.mean(collision_counts) == pytest.approx(
        hyperminhash.expected_collisions(2000, sizes)[0], rel=0.1
    )


def test_connected_components_handles_path_and_star_graphs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 200)
    nodes = random.Random(2).sample(range(10_000), 900)
    edges = [
        *itertools.pairwise(nodes[:500]),
        *((nodes[500], node) for node in nodes[500:]),
    ] * 2
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = dict(
            collect_tuples(
                connected_components(constant_table(spark, edges, EDGE_SCHEMA))
            )
        )
    roots = find_connected_components(nodes, edges)
    assert actual == {node: root for node, root in roots.items() if node != root}
