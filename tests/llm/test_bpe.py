import functools
import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import bpe
from reelrank.llm.tokenizer import Tokenizer, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_tuples

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Text fragments whose tokenization depends on the surrounding context.
FRAGMENTS = [
    *"a b ab e the ' 's ll ! - 1 é İ Σ 漢 👩 ́ ̣ ᄒ ᅡ ᆫ".split(),
    *["<|endoftext|>", "<|", " ", "\n", "\r\n", "\t", " ", "\u0085", " ", "\x1c"],
]
TRICKY_TEXTS = st.lists(
    st.builds(
        lambda fragments, repeats: "".join(fragments) * repeats,
        st.lists(st.sampled_from(FRAGMENTS), max_size=5),
        st.sampled_from([1, 1, 2, 7, 150, 401]),
    ),
    max_size=8,
).map("".join)


@functools.cache
def load(name: str) -> tuple[Tokenizer, tokenizers.Tokenizer]:
    return Tokenizer(tokenizer_path(name)), tokenizers.Tokenizer.from_file(
        tokenizer_path(name)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(text=TRICKY_TEXTS, piece_chars=st.integers(100, 900))
def test_chunked_and_cached_encoding_match_single_pass(name, text, piece_chars):
    tokenizer, reference = load(name)
    expected = reference.encode(text, add_special_tokens=False).ids
    encoded_chunks = [
        bpe.EncodedText(chunk, tokenizer.ids_of(chunk))
        for chunk in bpe.split_into_chunks(text, piece_chars)
    ]
    assert (
        bpe.merge_encoded_chunks(encoded_chunks, tokenizer.ids_of).ids.tolist()
        == expected
    )
    assert (
        np.frombuffer(tokenizer.encode(pa.array([text]))[0].as_py(), "<u4").tolist()
        == expected
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    tokenizer, reference = load(name)
    words = random_words(random.Random(5), 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words),
        "".join(words),
        "a" * 30_001,
        " " * 9000,
    ]
    rows = [
        *enumerate(texts),
        (9, texts[9]),
        (9, texts[10]),
        (None, texts[10]),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    encoded_df = bpe.encode(docs_df, tokenizer, decode_again=True, piece_chars=2000)

    expected = []
    for doc_id, text in rows:
        token_ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                np.array(token_ids, "<u4").tobytes(),
                decoded,
                decoded,
            )
        )
    actual = collect_tuples(
        encoded_df.withColumn("again", bpe.decode("token_ids", tokenizer))
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert bpe.encode(make_documents_df(spark, []), tokenizer).isEmpty()


def test_merging_typical_chunks_reencodes_only_initial_window():
    tokenizer, _ = load(TOKENIZER_FILES[0])
    chunks = bpe.split_into_chunks(
        "".join(random_words(random.Random(6), 5000)), 20_000
    )
    window_sizes = []

    def encode_spy(text: str) -> np.ndarray:
        window_sizes.append(len(text))
        return tokenizer.ids_of(text)

    bpe.merge_encoded_chunks(
        [bpe.EncodedText(chunk, tokenizer.ids_of(chunk)) for chunk in chunks],
        encode_spy,
    )
    assert max(window_sizes) == 2 * bpe.INITIAL_WINDOW_RADIUS


def test_cross_word_normalizer_requires_disabling_word_cache(tmp_path):
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(TOKENIZER_FILES[1]))
    reference.normalizer = tokenizers.normalizers.Replace("of the", "x")
    reference.enable_truncation(2)
    reference.save(path := str(tmp_path / "joining.json"))
    with pytest.raises(ValueError):
        Tokenizer(path)
    uncached = Tokenizer(path, cache_words=False)
    decoded = uncached.decode(uncached.encode(pa.array(["top of the long hill"])))
    assert decoded.to_pylist() == ["top x long hill"]
