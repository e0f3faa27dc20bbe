import itertools
import random
from collections import Counter

import pytest
import regex

from reelrank.operators.minhash import MISS_RATE, MinHasher
from reelrank.operators.set_similarity import find_similar_pairs
from reelrank.plans import features
from reelrank.sources.tables import constant_table
from tests.support import run_sql, collect_tuples


def terms_by_movie(data_dir: str) -> dict[int, list[str]]:
    overviews = collect_tuples(
        run_sql(data_dir, "SELECT movie_id, overview FROM enriched_movies")
    )
    return {
        movie_id: regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
        for movie_id, text in overviews
    }


def compute_expected_pairs(terms: dict[int, list[str]]) -> set[tuple]:
    term_sets = sorted((key, set(words)) for key, words in terms.items() if words)
    pairs = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(term_sets, 2)
    )
    return {pair for pair in pairs if pair[2] >= 0.5}


def find_pairs(spark, terms: dict[int, list[str]], **options) -> list[tuple]:
    terms_df = constant_table(spark, terms.items(), "id long, terms array<string>")
    return collect_tuples(find_similar_pairs(terms_df, **options))


def test_hashed_terms_preserve_term_counts(spark, data_dir):
    terms = terms_by_movie(data_dir)
    rows = collect_tuples(features.overview_hashed_terms(spark, data_dir))
    assert [row[0] for row in rows] == sorted(terms)
    for movie_id, total_terms, buckets, counts in rows:
        assert total_terms == sum(counts) == len(terms[movie_id])
        assert buckets == sorted(set(buckets)) and all(
            0 <= bucket < 2**18 for bucket in buckets
        )
        if len(buckets) == len(set(terms[movie_id])):
            assert sorted(counts) == sorted(Counter(terms[movie_id]).values())
    distinct_terms = sum(len(set(words)) for words in terms.values())
    assert sum(len(buckets) for _, _, buckets, _ in rows) >= 0.99 * distinct_terms


@pytest.mark.parametrize("job", [features.similar_overviews])
def test_similar_overviews_have_high_recall_and_no_false_positives(
    result_of, data_dir, job
):
    expected = compute_expected_pairs(terms_by_movie(data_dir))
    actual = collect_tuples(result_of(job))
    assert len(actual) == len(set(actual)) >= 0.9 * len(expected)
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected


def test_finds_all_pairs_in_large_groups_of_duplicates_and_near_duplicates(spark):
    base_terms = [f"w{n}" for n in range(30)]
    terms = dict.fromkeys(range(40), base_terms) | dict.fromkeys(
        range(40, 60), base_terms[1:]
    )
    terms |= {key: [*base_terms, f"own{key}"] for key in range(60, 90)} | {
        90: [],
        91: [],
        92: ["alone"],
    }
    assert find_pairs(spark, terms, block_size=4) == sorted(
        compute_expected_pairs(terms)
    )


def test_recall_at_threshold_is_high_and_unaffected_by_unrelated_rows(spark):
    rng, terms = random.Random(6), {}
    for pair_index in range(500):
        words = [str(rng.random()) for _ in range(20)]
        terms |= {2 * pair_index: words[:15], 2 * pair_index + 1: words[5:]}
    pairs = find_pairs(spark, terms)
    assert len(pairs) >= 0.95 * 500
    assert (
        find_pairs(spark, terms | {key: [str(key)] for key in range(1000, 20_000)})
        == pairs
    )


@pytest.mark.parametrize("band_length", [1, 4, 7])
@pytest.mark.parametrize("jaccard", [0.2, 0.5, 0.9])
def test_banding_bounds_miss_rate_for_any_band_length(band_length, jaccard):
    assert (1 - jaccard**band_length) ** MinHasher(
        jaccard, band_length
    ).bands <= MISS_RATE
