"""Token ids of a whole text column, encoding each distinct word once.

Byte-level BPE never joins text across the border between a word and the
space before the next one.  So a text's ids are those of its space-led words
in a row, and a word that occurs many times needs the tokenizer only once.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from nextcart.llm.text_arrays import RangeHash, text_bytes

MAX_KNOWN_WORDS = 3_000_000
WORDS_AT_ONCE = 4096

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
# First bytes of the characters among which Unicode has further white space.
_MAYBE_SPACE = np.zeros(256, dtype=bool)
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def word_borders(data: np.ndarray) -> np.ndarray:
    """Positions of single spaces between two words, where a text can be cut for the tokenizer."""
    space = np.flatnonzero(data[1:-1] == 0x20) + 1 if len(data) > 2 else np.zeros(0, dtype=np.int64)
    before, after = data[space - 1], data[space + 1]
    return space[~_SPACES[before] & ~_SPACES[after] & ((before < 0x80) | ~_MAYBE_SPACE[after])]


class TextEncoder:
    """Encodes text columns with a byte-level BPE tokenizer, remembering words between calls.

    ``definition`` is the content of the tokenizer's JSON file.  The memory is
    emptied when it holds ``MAX_KNOWN_WORDS`` words, which bounds it for any corpus.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._starts = np.zeros(0, dtype=np.int64)  # where a word's ids begin in _ids
        self._sizes = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        # The tokenizer's result objects are far larger than their ids, so only a few exist at a time.
        encoded = []
        for start in range(0, len(words), WORDS_AT_ONCE):
            batch = self._tokenizer.encode_batch_fast(words[start : start + WORDS_AT_ONCE], add_special_tokens=False)
            encoded.extend(e.ids for e in batch)
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), dtype=np.uint32, count=int(sizes.sum()))
        at = np.searchsorted(self._hashes, hashes)
        self._starts = np.insert(self._starts, at, len(self._ids) + np.cumsum(sizes) - sizes)
        self._sizes = np.insert(self._sizes, at, sizes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._ids = np.concatenate([self._ids, ids])

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self._hashes):
            return np.zeros(len(hashes), dtype=bool)
        return self._hashes[np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)] == hashes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the ``n + 1`` offsets of the texts in them."""
        data, offsets = text_bytes(texts)
        filled = offsets[:-1][np.diff(offsets) > 0]
        starts = np.union1d(word_borders(data), filled)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, first, word = np.unique(RangeHash(data)(starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) + len(hashes) > MAX_KNOWN_WORDS:
            self._forget()
        new = ~self._known(hashes)
        raw = data.tobytes()
        if new.any():
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[first[new]], ends[first[new]])])
        at = np.searchsorted(self._hashes, hashes)[word]
        sizes = self._sizes[at]
        total = np.concatenate([[0], np.cumsum(sizes)])
        gather = np.arange(total[-1]) + np.repeat(self._starts[at] - total[:-1], sizes)
        return self._ids[gather], total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """The process's encoder for one tokenizer, so that later tasks reuse the words of earlier ones."""
    return TextEncoder(definition)
