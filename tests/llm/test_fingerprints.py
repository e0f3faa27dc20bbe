import itertools
import random
from collections import Counter

import pytest

from reelrank.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_fingerprints,
    compare_texts,
    fingerprint,
    paragraph_digests,
)
from reelrank.sources.tables import constant_table
from tests.llm.support import EDGE_CASE_TEXTS, random_words, with_conflicting_columns


def make_versions_df(spark, pairs):
    return with_conflicting_columns(
        constant_table(spark, pairs, "old string, new string")
    )


def make_numbered_paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {n}" for n in range(start, stop))


def test_compare_texts_matches_exact_paragraph_diff(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\nb",
        "b\n a",
        make_numbered_paragraphs(0, 9),
        make_numbered_paragraphs(3, 40),
        make_numbered_paragraphs(20, 30_000),
    ]
    versions_df = make_versions_df(spark, itertools.product(texts, texts))
    for old, new, diff in versions_df.select(
        "old", "new", compare_texts("old", "new")
    ).collect():
        encoded = [(text or "").encode() for text in (old, new)]
        old_digests, new_digests = (set(paragraph_digests(text)) for text in encoded)
        assert sorted(digest % 2**64 for digest in diff.removed) == sorted(
            old_digests - new_digests
        )
        assert sorted(digest % 2**64 for digest in diff.added) == sorted(
            new_digests - old_digests
        )
        old_counts, new_counts = (
            Counter(filter(None, map(bytes.strip, text.split(b"\n"))))
            for text in encoded
        )
        assert diff.likeness == pytest.approx(
            (old_counts & new_counts).total() / (old_counts | new_counts).total()
            if old_counts | new_counts
            else 1
        )
        assert diff.likeness <= diff.resemblance <= 1


def test_stored_fingerprints_decode_small_diff_and_return_null_for_large_diff(spark):
    old = make_numbered_paragraphs(0, 5000)
    versions_df = make_versions_df(
        spark,
        [
            (old, make_numbered_paragraphs(2, 5001)),
            (old, make_numbered_paragraphs(100, 5000)),
            (old, old),
        ],
    )
    fingerprint_diff = compare_fingerprints(fingerprint("old"), fingerprint("new"))
    small_edit, large_edit, unchanged = versions_df.select(
        fingerprint_diff, compare_texts("old", "new")
    ).collect()
    assert small_edit[0] == small_edit[1] and (
        len(small_edit[0].removed),
        len(small_edit[0].added),
    ) == (2, 1)
    assert (
        large_edit[0] is None
        and len(large_edit[1].removed) == 100
        and large_edit[1].cells > DEFAULT_CELLS
    )
    assert unchanged[0] == ([], [], 1.0, 1.0, DEFAULT_CELLS)


def test_resemblance_tracks_word_overlap_of_edited_paragraph(spark):
    rng = random.Random(2)
    mean_similarities = []
    for num_shared_words in (0, 100, 150, 190):
        old_versions = [random_words(rng, 200) for _ in range(200)]
        new_versions = [
            old[:num_shared_words] + random_words(rng, 200 - num_shared_words)
            for old in old_versions
        ]
        versions_df = make_versions_df(
            spark, zip(map(" ".join, old_versions), map(" ".join, new_versions))
        )
        fingerprint_diff = compare_fingerprints(fingerprint("old"), fingerprint("new"))
        diffs = [
            row[0] for row in versions_df.select(compare_texts("old", "new")).collect()
        ]
        assert all(
            row[0] in (diff, None)
            for row, diff in zip(versions_df.select(fingerprint_diff).collect(), diffs)
        )
        assert {
            (len(diff.removed), len(diff.added), diff.likeness) for diff in diffs
        } == {(1, 1, 0)}
        assert (
            num_shared_words < 150 or sum(diff.resemblance > 0 for diff in diffs) >= 198
        )
        mean_similarities.append(
            sum(2 * diff.resemblance / (1 + diff.resemblance) for diff in diffs) / 200
        )
    assert mean_similarities == pytest.approx(
        [0, 100 / 300, 150 / 250, 190 / 210], abs=0.05
    )


def test_null_fingerprint_returns_null_and_empty_input_returns_no_rows(spark):
    null_fingerprint_df = constant_table(spark, [(None, "a")], "old binary, new string")
    assert null_fingerprint_df.select(
        compare_fingerprints("old", fingerprint("new"))
    ).first() == (None,)
    assert (
        make_versions_df(spark, [])
        .select(fingerprint("old"), compare_texts("old", "new"))
        .isEmpty()
    )
