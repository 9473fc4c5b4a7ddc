"""Batch text tokenization using a `tokenizers` JSON definition."""

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from docketbell.llm.arrays import Ragged, sizes_to_offsets, concat_ranges
from docketbell.llm.words import Words, word_rule

_CASE_SENSITIVE_RULE = word_rule(rb"[\x20\x09-\x0D]", fold_case=False)
_PROBE_TEXT = " It's  two\tlines, 12 3 .\r\n\x0b\x0cÉté -- ok ?  "
_WORDS_PER_CALL = 2048


class Encoder:
    """Produce the same token ids as `Tokenizer.encode`, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a text's token ids are the concatenated ids of its words. Since words
    repeat, each is encoded once and stored in a fixed-size cache. Other tokenizers fall back to encoding full texts.
    """

    def __init__(
        self,
        tokenizer_json: str,
        *,
        cached_words: int = 1 << 22,
        cached_ids: int = 1 << 23
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = np.array_equal(
            self._whole([_PROBE_TEXT]).values, self._each(_PROBE_TEXT.split()).values
        )
        self._cache = np.zeros(
            cached_words, [("word", "u8"), ("start", "i4"), ("size", "i4")]
        )
        self._ids = np.zeros(cached_ids, np.uint32)
        self._used = 0

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Null texts produce no tokens."""
        if not self._by_word:
            return self._whole(texts.fill_null("").to_pylist())
        words = Words.of(texts, _CASE_SENSITIVE_RULE)
        codes, unique_hashes = pd.factorize(words.hashes.values)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        entries = self._entries(
            unique_hashes,
            words.folded,
            words.starts[word_indices],
            words.ends[word_indices],
        )
        sizes = entries["size"][codes]
        return Ragged(
            self._ids[concat_ranges(entries["start"][codes], sizes)],
            sizes_to_offsets(sizes)[words.hashes.offsets],
        )

    def _entries(
        self, hashes: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the cache entries that locate each distinct word's token ids, encoding any cache misses first."""
        slots = (hashes % np.uint64(len(self._cache))).view(np.int64)
        entries = self._cache[slots]
        misses = np.flatnonzero(entries["word"] != hashes)
        bounds = zip(starts[misses].tolist(), ends[misses].tolist())
        encoded = self._each(
            [data[start:end].decode(errors="replace") for start, end in bounds]
        )
        if self._used + len(encoded.values) > len(self._ids):
            self._cache[:], self._used = 0, 0
            self._ids = np.zeros(max(len(self._ids), len(encoded.values)), np.uint32)
            return self._entries(hashes, data, starts, ends)
        new_entries = np.rec.fromarrays(
            [hashes[misses], self._used + encoded.offsets[:-1], encoded.sizes],
            entries.dtype,
        )
        entries[misses] = self._cache[slots[misses]] = new_entries
        self._ids[self._used : self._used + len(encoded.values)] = encoded.values
        self._used += len(encoded.values)
        return entries

    def _each(self, words: list[str]) -> Ragged:
        ids, sizes = [], [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return Ragged.of_sizes(np.array(ids, np.uint32), np.concatenate(sizes))

    def _whole(self, texts: list[str]) -> Ragged:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return Ragged.of_sizes(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            np.fromiter(map(len, ids), np.int64),
        )
