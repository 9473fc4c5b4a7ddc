"""Vectorised word splitting and hashing for batches of texts, without creating a Python object per word."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketbell.llm.arrays import (
    Ragged,
    combine,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    slices_by_weight,
    sliding_reduce,
)

CHUNK_BYTES = 1 << 20

# This byte never occurs in valid UTF-8.
SEPARATOR_BYTE = 0xFF


def word_rule(separators: bytes, *, fold_case: bool = True) -> bytes:
    """Build a translation table that maps a regex character class to `SEPARATOR_BYTE` and optionally lowercases A-Z."""
    all_bytes = bytes(range(256))
    return re.sub(
        separators,
        bytes([SEPARATOR_BYTE]),
        all_bytes.lower() if fold_case else all_bytes,
    )


# Words are either runs of ASCII letters, digits and non-ASCII characters, or runs of non-whitespace characters.
ALPHANUMERIC = word_rule(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
WHITESPACE_DELIMITED = word_rule(rb"[\x20\x09-\x0D]")


def text_chunks(*columns: pa.Array) -> Iterator[slice]:
    """Return row slices that limit working memory to a multiple of `CHUNK_BYTES` or of the longest row."""
    return slices_by_weight(
        sum(pc.binary_length(texts).fill_null(0).to_numpy() + 32 for texts in columns),
        CHUNK_BYTES,
    )


def text_bytes(texts: pa.Array, *, before: bytes = b"", after: bytes = b"") -> Ragged:
    """Return the UTF-8 bytes of each text, wrapped in `before` and `after`. Null texts are treated as empty."""
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.binary()).fill_null(b""), after, b""
    )
    offsets = sizes_to_offsets(pc.binary_length(wrapped).to_numpy())
    return Ragged(np.frombuffer(wrapped.buffers()[2], np.uint8, offsets[-1]), offsets)


@dataclass(frozen=True)
class Words:
    """Word boundaries and hashes for a batch of texts.

    `starts` and `ends` index `text.values`, where each text ends in a line feed.
    """

    text: Ragged
    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged

    @classmethod
    def of(cls, texts: pa.Array, rule: bytes) -> "Words":
        text = text_bytes(texts, after=b"\n")
        folded = text.values.tobytes().translate(rule) + bytes([SEPARATOR_BYTE]) * 8
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(folded, np.uint8) != SEPARATOR_BYTE, prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        hashes = Ragged(
            _hash_bytes(folded, starts, ends - starts),
            np.searchsorted(starts, text.offsets),
        )
        return cls(text, folded, starts, ends, hashes)

    def stems(self, length: int) -> np.ndarray:
        """Hash each word's first `length` bytes, salted to differ from full-word hashes and other stem lengths."""
        prefix_hashes = _hash_bytes(
            self.folded, self.starts, np.minimum(self.ends - self.starts, length)
        )
        return prefix_hashes + np.uint64(length)

    def rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the row index of the text that contains each word."""
        return np.searchsorted(self.hashes.offsets, word_indices, "right") - 1

    def code_points(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets from the start of the given texts."""
        continuations = np.flatnonzero((self.text.values & 0xC0) == 0x80)
        starts = self.text.offsets[rows]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash every window of `width` consecutive words. A non-empty row with fewer words produces one shingle."""
    padding = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = Ragged.of_sizes(
        np.insert(words.values, np.repeat(words.offsets[1:], padding), 0),
        words.sizes + padding,
    )
    counts = np.maximum(padded.sizes - width + 1, 0)
    return Ragged.of_sizes(
        sliding_reduce(padded.values, width, combine)[
            concat_ranges(padded.offsets[:-1], counts)
        ],
        counts,
    )


def _hash_bytes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute 64-bit hashes of non-empty byte ranges, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return combine(remaining, uint64_view[positions] << excess_bits)

    hashes = hash_blocks(starts, sizes)
    long_ranges = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_ranges] - 1) // 8
    range_indices = np.repeat(long_ranges, extra_blocks)
    block_offsets = 8 * concat_ranges(1, extra_blocks)
    tail_hashes = mix64(
        hash_blocks(
            starts[range_indices] + block_offsets, sizes[range_indices] - block_offsets
        )
    )
    hashes[long_ranges] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(extra_blocks)[:-1]
    )
    return hashes
