"""Token ids of whole texts, encoded word by word.

A tokenizer that never joins text across white space gives each word the same ids wherever it
stands. So each distinct word is encoded once and remembered, and texts are put together from the ids as arrays.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20
REMEMBERED = 600_000
MARKS = ".,;:!?"
_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)


def _strung(values: np.ndarray, begins: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``values[begins[r]:begins[r + 1]]`` of all ``rows``, one after the other, and where each begins."""
    sizes = np.diff(begins)[rows]
    at = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(at[-1]) + np.repeat(begins[rows] - at[:-1], sizes)], at


class WordEncoder:
    """Encodes columns of texts with a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.full = Tokenizer.from_file(path)
        self.plain, self.plain_letters = self.full, frozenset()
        pieces = self.full.pre_tokenizer.pre_tokenize_str(_LETTERS)
        if self.full.normalizer.normalize_str(_LETTERS) == _LETTERS and len(pieces) == 1:
            # small letters pass unchanged and in one piece, so words of them need the merges only
            self.plain = Tokenizer.from_file(path)
            self.plain.normalizer = None
            self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            self.plain_letters = frozenset(_LETTERS)
        self.closing = np.zeros(self.full.get_vocab_size(), bool)  # ids that only stand at the end of a word
        suffix = getattr(self.full.model, "end_of_word_suffix", None)
        if suffix:
            self.closing[[i for token, i in self.full.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[str, int] = {}  # rows of the two arrays
        self.values, self.begins = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _parts(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Each word without a closing mark, and that mark or nothing. A mark after a letter is a token of its own.

        What counts is the letter as the tokenizer sees it: it may turn one into a letter and an accent, which joins the mark.
        """
        stem = pc.utf8_rtrim(words, characters=MARKS)
        last = pc.utf8_slice_codeunits(stem, -1).dictionary_encode()
        letter = [bool(c) and self.full.normalizer.normalize_str(c)[-1:].isalpha() for c in last.dictionary.to_pylist()]
        one = pc.equal(pc.subtract(pc.utf8_length(words), pc.utf8_length(stem)), 1)
        split = pc.and_(one, pa.array(letter, pa.bool_()).take(last.indices))
        stem = pc.if_else(split, stem, words)
        return pc.if_else(pc.ascii_is_alpha(stem), pc.ascii_lower(stem), stem), pc.if_else(split, pc.utf8_slice_codeunits(words, -1), "")

    def _encoded(self, words: list[str], simple: bool) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and how many each has. ``simple`` words are encoded as one text, which their last ids divide."""
        if simple:
            ids = np.array(self.plain.encode(" ".join(words), add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=0)
        each = [code.ids for code in self.full.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(each), np.uint32), np.fromiter(map(len, each), np.int64, len(each))

    def _ids_of(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row of each part in two arrays, and these: all ids, and where each row begins."""
        parts = parts.dictionary_encode()
        names = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        rows = list(map(self.known.get, names))
        fresh = [w for w, row in zip(names, rows) if row is None]
        simple = [bool(w) and self.plain_letters.issuperset(w) for w in fresh]
        fresh = [w for w, s in zip(fresh, simple) if s], [w for w, s in zip(fresh, simple) if not s]
        values, begins = [self.values], [self.begins]
        for group in fresh:
            for i in range(0, len(group), 10_000):
                ids, sizes = self._encoded(group[i:i + 10_000], group is fresh[0])
                values.append(ids)
                begins.append(np.cumsum(sizes) + begins[-1][-1])
        new = dict(zip(chain(*fresh), range(len(self.begins) - 1, len(self.begins) - 1 + len(names))))
        values, begins = np.concatenate(values), np.concatenate(begins)
        rows = np.array([new[w] if row is None else row for w, row in zip(names, rows)], np.int64)
        if new and len(self.known) < REMEMBERED:
            self.known.update(new)
            self.values, self.begins = values, begins
        return rows[parts.indices.to_numpy(zero_copy_only=False)], values, begins

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's begin (one more entry than texts).

        Null counts as empty. ``end`` is appended to each text's ids.
        """
        split = pc.ascii_split_whitespace(texts.fill_null("") if texts.null_count else texts)
        words = split.flatten().dictionary_encode()
        names = words.dictionary
        parts = self._parts(names)
        rows, values, begins = self._ids_of(pa.concat_arrays([x.cast(pa.large_string()) for x in parts]))
        values, begins = _strung(values, begins, rows.reshape(2, -1).T.ravel())
        values = np.append(values, np.array([] if end is None else [end], np.uint32))
        begins = np.append(begins[::2], len(values))
        stops = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64))
        line = np.insert(words.indices.to_numpy(zero_copy_only=False).astype(np.int64), stops, len(names))
        ids, at = _strung(values, begins, line)
        return ids, np.concatenate([[0], at[stops + np.arange(len(stops)) + 1]]).astype(np.int64)


@lru_cache(1)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process; what it has learnt serves later tasks."""
    return WordEncoder(path)
