import itertools

from pyspark.sql import functions as F

from reelrank.llm.linking import MIN_MEMBER_BYTES, components_within_groups
from reelrank.llm.near_duplicates import SimilaritySettings, find_near_duplicate_groups
from reelrank.sources.tables import constant_table
from tests.llm.support import make_documents_df, find_connected_components
from tests.support import collect_tuples


def test_isolated_members_are_compared_only_with_non_isolated_members(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def build_matcher(tile):
        ids = tile["id"].to_numpy()

        def find_matches(row_index, candidate_indices):
            comparison_count.add(len(candidate_indices))
            distances = abs(ids[candidate_indices] - ids[row_index])
            return candidate_indices[
                (distances == 1000) & (ids[row_index] % 1000 < 10) | (distances == 5000)
            ]

        return find_matches

    def prefilter(ids_df):
        return ids_df.where("id >= 10").withColumn("is_isolated", F.col("id") >= 1500)

    # The second group is too small to be prefiltered, and links IDs that are isolated in the first.
    second_group_edges = [(5000 + n, n) for n in range(1900, 1930)]
    rows = [(1, n, 0) for n in range(2000)] + [
        (2, n, 0) for edge in second_group_edges for n in edge
    ]
    members_df = constant_table(spark, rows, "group long, id long, bytes long")
    components_df = components_within_groups(
        members_df,
        members_df.select("id"),
        build_matcher,
        prefilter,
        block_bytes=20 * MIN_MEMBER_BYTES,
    )
    assert (
        collect_tuples(components_df)
        == [(1000 + n, n) for n in range(10)] + second_group_edges
    )
    assert 0 < comparison_count.value < 30 * 2000


def test_finds_all_near_duplicates_in_large_groups_of_templated_documents(spark):
    def make_templated_doc(
        template: str, doc_id: int, num_unique_words: int
    ) -> tuple[int, list[str]]:
        unique_words = [f"{doc_id}:{n}" for n in range(num_unique_words)]
        return doc_id, [f"{template}{n}" for n in range(80)] + unique_words

    # A pair is exactly at the Jaccard threshold with 10 unique words each, or with 20 and 0.
    rows = [make_templated_doc("a", n, 11 + n % 4) for n in range(120)]
    rows += [
        make_templated_doc("a", 120, 10),
        make_templated_doc("a", 121, 10),
        make_templated_doc("a", 122, 10),
    ]
    rows += [make_templated_doc("b", n, 20 + n % 40) for n in range(200, 320)] + [
        make_templated_doc("b", 320, 0)
    ]
    rows += [
        (400, rows[3][1][:-1]),
        (401, rows[150][1][:-1]),
        (7, rows[160][1][:-2]),
        rows[9],
    ]
    pairs = itertools.combinations([(doc_id, set(words)) for doc_id, words in rows], 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]
    assert {(120, 121), (200, 320)} <= set(edges)

    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in rows]
    )
    groups_df = find_near_duplicate_groups(
        docs_df, SimilaritySettings(shingle_words=1), 3 * MIN_MEMBER_BYTES
    )
    expected = find_connected_components(sorted({doc_id for doc_id, _ in rows}), edges)
    assert dict(collect_tuples(groups_df.select("doc_id", "component_id"))) == expected
