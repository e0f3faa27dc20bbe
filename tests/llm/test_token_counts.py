from collections import Counter
from itertools import cycle

import pytest

from reelrank.llm.token_counts import (
    TokenRollup,
    count_tokens,
    deleted,
    inserted,
    compute_count_deltas,
)
from reelrank.llm.tokenizer import Tokenizer, tokenizer_path
from reelrank.sources import filesystem
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(tokenizer_path("word_bpe_49k.json"))


def compute_expected_counts(rows, tokenizer) -> set[tuple]:
    totals = {}
    for _, text, lang, source in rows:
        doc_counts = Counter(
            d=1, t=len(tokenizer.ids_of(text or "")), b=len((text or "").encode())
        )
        totals.setdefault((source, lang, tokenizer.version), Counter()).update(
            doc_counts
        )
    return {(*key, sums["d"], sums["t"], sums["b"]) for key, sums in totals.items()}


def test_incremental_totals_match_full_recount(spark, tmp_path, tokenizer):
    def compute_counts(rows, active_tokenizer=tokenizer):
        return count_tokens(
            with_conflicting_columns(make_documents_df(spark, rows)), active_tokenizer
        )

    texts = [*EDGE_CASE_TEXTS, "long " * 300_000]
    unchanged_rows = list(
        zip(range(len(texts)), texts, cycle([None, "en"]), cycle([None, "a", "b"]))
    )
    unchanged_rows += [unchanged_rows[3], (None, "no id", "en", "a")]
    deleted_rows = [(50, "gone", "de", "c")]
    before_update = [(51, "short", "en", "a")]
    after_update = [(51, "a little longer now", "fr", "b")]
    byte_tokenizer = Tokenizer(tokenizer_path("byte_bpe_50k.json"))

    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.commit(
        deleted(compute_counts(deleted_rows)), "a delete that overtook its insert"
    )
    assert rollup.commit(
        inserted(compute_counts(unchanged_rows + deleted_rows + before_update)), 0
    )
    assert rollup.commit(
        compute_count_deltas(
            compute_counts(before_update), compute_counts(after_update)
        ),
        "a/b*?",
    )
    assert rollup.commit(
        inserted(compute_counts(after_update, byte_tokenizer)), "new vocabulary"
    )
    assert rollup.commit(inserted(compute_counts([])), "nothing")
    assert not TokenRollup(spark, str(tmp_path)).commit(
        inserted(compute_counts(unchanged_rows)), 0
    )
    expected = compute_expected_counts(
        unchanged_rows + after_update, tokenizer
    ) | compute_expected_counts(after_update, byte_tokenizer)
    assert set(collect_tuples(rollup.totals())) == expected


def test_commit_retried_after_crash_is_applied_exactly_once(
    spark, tmp_path, tokenizer, monkeypatch
):
    def crash(*_):
        raise OSError("made-up crash")

    rollup = TokenRollup(spark, str(tmp_path))
    changes = inserted(
        count_tokens(make_documents_df(spark, [(1, "two words")]), tokenizer)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "move", crash)
        rollup.commit(changes, "first")
    assert collect_tuples(rollup.totals()) == []

    committed = [
        rollup.commit(changes, batch_id)
        for batch_id in ("second", "first", "first", "second")
    ]
    assert committed == [True, True, False, False]
    assert collect_tuples(rollup.totals()) == [
        (None, None, tokenizer.version, 2, 4, 18)
    ]
