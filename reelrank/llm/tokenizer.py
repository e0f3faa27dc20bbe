"""A ``tokenizers`` vocabulary file, applied to Arrow columns inside tasks."""

import functools
import hashlib
import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from reelrank.llm.batches import (
    from_bytes_and_offsets,
    lengths_to_offsets,
    to_bytes_and_offsets,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

TOKEN_ID_DTYPE = np.dtype("<u4")

# The more text is encoded at once, the fewer distinct words there are per byte.
ENCODING_BATCH_BYTES = 2**20

MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 48
WORDS_PER_CALL = 2000

# Tokenizers that join words across white space, or mark the start of a text, stumble over this.
_PROBE_TEXT = "It's one of the  two,\n\n\tor 12 in the café .\r\n!? "


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, file_name)


class Tokenizer:
    """Gives the ids that the library gives without added tokens, truncation or padding.

    The file is read where this object is made and travels inside it. With ``cache_words``, each
    distinct word goes through the library once and is then looked up, which is several times
    faster. That is right if no token reaches from a word into the white space after it.
    """

    def __init__(self, path: str, cache_words: bool = True):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cache_words = cache_words
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.binary())
        digest = hashlib.sha256(self._definition.encode()).hexdigest()
        self.version = f"{Path(path).stem}@{digest[:12]}"
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].as_py()
            != self.ids_of(_PROBE_TEXT).tobytes()
        ):
            raise ValueError(
                f"{path} does not encode words on their own; pass cache_words=False"
            )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_library"}

    def ids_of(self, text: str) -> np.ndarray:
        """The ids of one text, straight from the library."""
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, packed as little-endian 32-bit numbers. Null gives none."""
        data, offsets = to_bytes_and_offsets(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        if self._cache_words:
            is_cut[_word_ends(data)] = True
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        words = from_bytes_and_offsets(data, cuts).dictionary_encode()
        ids, id_offsets = to_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return from_bytes_and_offsets(ids, id_offsets[np.searchsorted(cuts, offsets)])

    def decode(self, packed: pa.Array) -> pa.Array:
        """The text of each row of packed ids, special tokens included, unknown ids left out."""
        data, offsets = to_bytes_and_offsets(packed)
        ids, offsets = data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
        if self._library.decoder is None and ids.max(initial=0) < len(self._tokens):
            # Without a decoder the library just puts blanks between the tokens.
            lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), self._tokens.take(ids)
            )
            return pc.binary_join(lists, " ")
        rows = (ids[start:end].tolist() for start, end in itertools.pairwise(offsets))
        texts = [self._library.decode(row, skip_special_tokens=False) for row in rows]
        return pa.array(texts, pa.string())

    @functools.cached_property
    def _library(self) -> tokenizers.Tokenizer:
        library = tokenizers.Tokenizer.from_str(self._definition)
        library.no_truncation()
        library.no_padding()
        return library

    @functools.cached_property
    def _tokens(self) -> pa.Array:
        """The tokens by id, up to the first id that has none."""
        tokens = map(self._library.id_to_token, itertools.count())
        return pa.array(
            itertools.takewhile(lambda token: token is not None, tokens), pa.string()
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The packed ids of distinct words, of which only the unknown ones are encoded."""
        # The cache is searched for in the batch, as hashing the smaller side takes less memory.
        in_batch = pc.index_in(self._known_words, words)
        places = np.full(len(words), -1)
        places[in_batch.drop_null().to_numpy()] = np.flatnonzero(in_batch.is_valid())
        new_words = words.filter(places < 0)
        new_ids = self._encode_each(new_words)
        places[places < 0] = len(self._known_ids) + np.arange(len(new_ids))
        found = pa.concat_arrays([self._known_ids, new_ids]).take(places)

        # Common words turn up early, so a full cache gives up its later half.
        room = (
            MAX_CACHED_WORDS
            if len(self._known_words) < MAX_CACHED_WORDS
            else MAX_CACHED_WORDS // 2
        )
        is_short = pc.less_equal(pc.binary_length(new_words), MAX_CACHED_WORD_BYTES)
        self._known_words = pa.concat_arrays(
            [self._known_words[:room], new_words.filter(is_short)]
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids[:room], new_ids.filter(is_short)]
        )
        return found

    def _encode_each(self, words: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.binary())]
        for chunk in itertools.batched(
            words.cast(pa.string()).to_pylist(), WORDS_PER_CALL
        ):
            encoding = self._library.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(chunk)
            )
            parts.append(
                from_bytes_and_offsets(
                    np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_offsets(lengths)
                )
            )
        return pa.concat_arrays(parts)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """The places in UTF-8 text where a blank or line feed follows what is surely not white space.

    That is visible ASCII, or a character of two bytes from U+00C0 on.
    """
    spaces = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
    last, lead = data[spaces - 1], data[spaces - 2]
    return spaces[((last > 0x20) & (last < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))]
