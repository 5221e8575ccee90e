"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from strata.llm.words import BLANK_SEPARATED, LOWER_ASCII, byte_class, find_words

_ENCODERS = {}
_ALNUM = np.array([c < 128 and chr(c).isalnum() for c in range(256)])
_PUNCTUATION = ~byte_class("".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"))


class WordEncoder:
    """Encodes texts with a tokenizer that folds case, drops white space and never joins letters with punctuation.

    For such a tokenizer the ids of a text are the ids of its words in a row, and a word may be cut where
    punctuation other than an apostrophe follows a letter or digit. Ids of words are kept in a table of ``slots``
    places, where a new word takes the place of an old one, and dropped as a whole once they fill ``pool`` ids, so
    memory is bounded. Texts that spell a special token are encoded by themselves.
    """

    def __init__(self, spec: str, slots: int = 1 << 20, pool: int = 1 << 23):
        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keys, self.at, self.count = np.zeros(slots, np.uint64), np.zeros(slots, np.int64), np.zeros(slots, np.int32)
        self.pool, self.used = np.zeros(pool, np.uint32), 0

    def _new(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of these words are in the pool, and how many each has."""
        ids, words = [], []
        for first in range(0, len(texts), 2000):
            found = self.tokenizer.encode(texts[first:first + 2000], is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            words.append(np.array(found.word_ids, np.int64) + first)
        ids, count = np.concatenate(ids), np.bincount(np.concatenate(words), minlength=len(texts))
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[:self.used], np.zeros(max(len(self.pool), len(ids)), np.uint32)])
        self.pool[self.used:self.used + len(ids)] = ids
        at = self.used + np.cumsum(count) - count
        self.used += len(ids)
        return at, count

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 offsets of the texts. A null is an empty text."""
        if self.used > len(self.pool) // 2:
            self.keys[:], self.used = 0, 0
        words = find_words(column, BLANK_SEPARATED, LOWER_ASCII, (_ALNUM, _PUNCTUATION))
        hashes = words.hashes()
        slot = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64)
        at, count = self.at[slot], self.count[slot]
        missing = np.flatnonzero((self.keys[slot] != hashes) | (hashes == 0))
        if len(missing):
            _, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            first, raw = missing[first], words.data.tobytes()
            new_at, new_count = self._new([raw[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())])
            at[missing], count[missing] = new_at[which], new_count[which]
            self.keys[slot[first]], self.at[slot[first]], self.count[slot[first]] = hashes[first], new_at, new_count
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self.pool[np.repeat(at - before[:-1], count) + np.arange(before[-1])]
        return self._with_special(column, words, ids, before[words.docs])

    def _with_special(self, column: pa.Array, words, ids: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = words.data.tobytes()
        if not any(s in raw for s in self.special):
            return ids, texts
        parts = [ids[a:b] for a, b in zip(texts[:-1], texts[1:])]
        for k, (a, b) in enumerate(zip(words.texts[:-1], words.texts[1:])):
            if any(s in raw[a:b] for s in self.special):
                parts[k] = np.array(self.tokenizer.encode(column[k].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def encoder(spec: str) -> WordEncoder:
    """The encoder of a tokenizer file's content, kept by the worker between tasks."""
    if spec not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[spec] = WordEncoder(spec)
    return _ENCODERS[spec]
