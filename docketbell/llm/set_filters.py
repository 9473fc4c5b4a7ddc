"""Task-local candidate filters for an exact Jaccard similarity join. None of them produces false negatives.

The tokens of each set are sorted in one global order, by ascending frequency. Matching sets must pass the prefix,
length and positional filters (Xiao, Wang, Lin and Yu, 2008). Extending their prefixes by k tokens guarantees k more
shared tokens (Wang, Li and Feng, 2012), and the Hamming distance between their parity bitmaps is bounded (Sandes,
Teodoro and Melo, 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd

from docketbell.llm.arrays import (
    Ragged,
    mix64,
    sizes_to_offsets,
    range_pairs,
    run_starts,
)

NUM_COUNTERS = 1 << 21

# A posting list entry. `reach` is the largest set size that can still match, given the tokens from this position on.
POSTING_DTYPE = np.dtype(
    [
        ("key", "u4"),
        ("size", "i4"),
        ("reach", "i4"),
        ("home", "i4"),
        ("node", "i8"),
        ("low", "u8"),
        ("high", "u8"),
    ]
)

_LEVELS_PER_DOUBLING = 5
_TOKENS_PER_EXTRA_HIT = 100
_DENSE_CELLS = 1 << 22
_DENSE_SPEEDUP = 256


@dataclass(frozen=True)
class Threshold:
    """A Jaccard similarity threshold, stored as a fraction so that all bounds use integer arithmetic."""

    shared: int
    total: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0.5 < similarity <= 1:
            raise ValueError(
                f"The similarity must be above 0.5 and at most 1, not {similarity}."
            )
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def halfway(self) -> "Threshold":
        """Return the threshold at half the Jaccard distance.

        By the triangle inequality, two sets that meet it against a third set match at the original threshold.
        """
        return Threshold(self.shared + self.total, 2 * self.total)

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return -(-self.shared * (size + other_size) // (self.shared + self.total))

    def least_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set (length filter)."""
        return -(-self.shared * size // self.total)

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length that guarantees a shared token with every match (prefix filter)."""
        return size - self.least_partner(size) + 1

    def reach(self, size: np.ndarray, num_unshared: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set after `num_unshared` unmatched tokens (positional filter)."""
        return (size - num_unshared) * (self.shared + self.total) // self.shared - size

    def least_hits(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of single-token posting lists that a set shares with any match."""
        return 1 + self.least_partner(size) // _TOKENS_PER_EXTRA_HIT


@dataclass(frozen=True)
class Rarity:
    """Approximate corpus token frequencies, stored on a log scale in a fixed number of hashed counters.

    Hash collisions overestimate frequencies. This only affects performance: any fixed token order gives exact results.
    """

    levels: np.ndarray
    tokens: int

    @classmethod
    def of(cls, counts: np.ndarray) -> "Rarity":
        denoised = np.maximum(counts - np.median(counts), 0)
        levels = np.minimum(np.ceil(_LEVELS_PER_DOUBLING * np.log2(1 + denoised)), 255)
        return cls(levels.astype(np.uint8), int(counts.sum()))

    def frequency(self, tokens: np.ndarray) -> np.ndarray:
        return np.exp2(self.levels[counter_index(tokens)] / _LEVELS_PER_DOUBLING)

    def order(self, tokens: Ragged) -> Ragged:
        """Return each row's distinct tokens, sorted by ascending frequency."""
        return distinct_tokens(tokens, self.levels[counter_index(tokens.values)])


def counter_index(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64(NUM_COUNTERS - 1)).view(np.int64)


def distinct_tokens(tokens: Ragged, levels: np.ndarray | None = None) -> Ragged:
    """Deduplicate each row's tokens and sort them by an optional one-byte level, then by value."""
    major_key = tokens.owners.view(np.uint64) << 8
    if levels is not None:
        major_key |= levels
    major_bits = len(tokens).bit_length() + 8
    packed = (major_key << (64 - major_bits)) | (tokens.values >> major_bits)
    order = np.argsort(packed)
    unique_idx = run_starts(major_key[order], tokens.values[order])
    if len(unique_idx) != len(run_starts(packed[order])):
        # Fall back to a full sort: two tokens in a row differ only in the bits truncated by packing.
        order = np.lexsort((tokens.values, major_key))
        unique_idx = run_starts(major_key[order], tokens.values[order])
    return Ragged(
        tokens.values[order[unique_idx]], np.searchsorted(unique_idx, tokens.offsets)
    )


@dataclass(frozen=True)
class Profiles:
    """Per-set metadata used by the filters.

    `low` and `high` are the halves of the parity bitmap. `home` is the partition key for verifying the set's matches.
    It is a MinHash of the tokens just past the prefix, which skips the rare tokens introduced by edits, so
    near-duplicates map to only a few keys.
    """

    node: np.ndarray
    size: np.ndarray
    home: np.ndarray
    low: np.ndarray
    high: np.ndarray
    leading: Ragged

    @classmethod
    def of(cls, nodes: np.ndarray, sets: Ragged, threshold: Threshold) -> "Profiles":
        sizes = sets.sizes
        prefix_len = threshold.prefix(sets.sizes)
        minhash_tokens = sets.part(prefix_len - 1, 2 * prefix_len)
        home_key = minhash_tokens.reduce(
            np.minimum, mix64(minhash_tokens.values)
        ).astype(np.int32)
        bit = sets.values & 63
        half = (sets.values >> 6) & 1
        low, high = (
            sets.reduce(np.bitwise_xor, in_half << bit) for in_half in (half ^ 1, half)
        )
        return cls(
            nodes,
            sizes,
            home_key,
            low,
            high,
            sets.part(0, prefix_len + 1 + sizes // _TOKENS_PER_EXTRA_HIT),
        )

    def single_tokens(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each prefix token, its row index and the minimum number of unshared tokens implied by a hit on it."""
        rows = self.leading.owners
        num_unshared = np.maximum(
            self.leading.positions - self.size[rows] // _TOKENS_PER_EXTRA_HIT, 0
        )
        return self.leading.values, rows, num_unshared

    def postings(self, rows: np.ndarray, max_match_size: np.ndarray) -> np.ndarray:
        postings = np.zeros(len(rows), POSTING_DTYPE)
        for field in ("node", "size", "home", "low", "high"):
            postings[field] = getattr(self, field)[rows]
        postings["reach"] = max_match_size
        return postings


def scan_posting_lists(postings: np.ndarray, threshold: Threshold) -> pd.DataFrame:
    """Scan complete posting lists for sets that may match a set of equal or smaller size.

    Returns `home`, `node` and `size`; `hits`, the number of lists in which probing with the set found a candidate with
    that home key; and `resides`, true if the set is itself such an indexed candidate. Indexed sets with the same size
    and home key are probed as one entry, so a list of near-duplicates is scanned in linear time.
    """
    sort_key = (postings["key"].astype(np.uint64) << 32) | postings["size"].astype(
        np.uint64
    )
    order = np.argsort(sort_key)
    postings, sort_key = postings[order], sort_key[order]
    size = postings["size"].astype(np.int64)
    max_size = postings["reach"].astype(np.int64)

    indexed = np.flatnonzero(max_size >= size)
    indexed = indexed[np.lexsort((postings["home"][indexed], sort_key[indexed]))]
    groups = Ragged(
        indexed,
        np.append(
            run_starts(sort_key[indexed], postings["home"][indexed]), len(indexed)
        ),
    )
    first = indexed[groups.offsets[:-1]]
    is_singleton = groups.sizes == 1
    entry_size = size[first]
    entry_max_size = groups.reduce(np.maximum, max_size[indexed])
    bitmaps = [
        (
            bits,
            groups.reduce(np.bitwise_and, bits[indexed]),
            groups.reduce(np.bitwise_or, bits[indexed]),
        )
        for bits in (postings["low"].copy(), postings["high"].copy())
    ]

    list_start = sort_key >> 32 << 32
    lower = np.searchsorted(
        sort_key[first], list_start | threshold.least_partner(size).view(np.uint64)
    )
    upper = np.searchsorted(
        sort_key[first],
        list_start | np.minimum(size, max_size).view(np.uint64),
        "right",
    )
    hits = [np.zeros(0, np.int64)]
    is_candidate = np.zeros(len(groups), bool)
    for probe, entry in range_pairs(lower, upper - lower):
        min_hamming = sum(
            np.bitwise_count(
                (bitmap[probe] & ~or_mask[entry]) | (and_mask[entry] & ~bitmap[probe])
            )
            for bitmap, and_mask, or_mask in bitmaps
        )
        sizes = size[probe], entry_size[entry]
        within_bound = np.flatnonzero(
            min_hamming <= sum(sizes) - 2 * threshold.least_overlap(*sizes)
        )
        probe, entry = probe[within_bound], entry[within_bound]
        can_match = (entry_max_size[entry] >= size[probe]) & ~(
            is_singleton[entry] & (first[entry] == probe)
        )
        probe, entry = probe[can_match], entry[can_match]
        is_candidate[entry] = True
        hits.append(
            np.unique((probe << 32) | postings["home"][first[entry]].view(np.uint32))
        )

    hits = np.concatenate(hits)
    build_idx = indexed[np.repeat(is_candidate, groups.sizes)]
    candidates = postings[np.concatenate([hits >> 32, build_idx])]
    is_build = np.arange(len(candidates)) >= len(hits)
    home_keys = np.concatenate([hits.astype(np.int32), postings["home"][build_idx]])
    pdf = pd.DataFrame(
        {
            "home": home_keys,
            "node": candidates["node"],
            "size": candidates["size"].astype(np.int64),
        }
    )
    pdf = pdf.assign(hits=~is_build, resides=is_build).groupby(
        ["home", "node", "size"], as_index=False, sort=False
    )
    return pdf.agg({"hits": "sum", "resides": "max"})


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the exact intersection size of every pair of left and right sets.

    Frequent tokens are counted by dense matrix multiplication, and the rest pair by pair.
    """
    codes, tokens = pd.factorize(np.concatenate([left.values, right.values]))
    left, right = Ragged(codes[: len(left.values)], left.offsets), Ragged(
        codes[len(left.values) :], right.offsets
    )
    left_freq, right_freq = (
        np.bincount(side.values, minlength=len(tokens)) for side in (left, right)
    )
    dense = left_freq * right_freq * _DENSE_SPEEDUP > len(left) * len(right)
    counts = np.zeros((len(left), len(right)), np.int64)

    width = max(1, _DENSE_CELLS // (len(left) + len(right)))
    for left_block, right_block in zip(
        _indicator_blocks(left, dense, width), _indicator_blocks(right, dense, width)
    ):
        counts += (left_block @ right_block.T).astype(np.int64)

    left_rows = left.owners
    right_rows = right.owners[np.argsort(right.values)]
    for left_idx, right_idx in range_pairs(
        sizes_to_offsets(right_freq)[left.values],
        np.where(dense, 0, right_freq)[left.values],
    ):
        np.add.at(
            counts.reshape(-1),
            left_rows[left_idx] * len(right) + right_rows[right_idx],
            1,
        )
    return counts


def _indicator_blocks(
    sets: Ragged, token_mask: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the indicator matrix of sets by the token codes in `token_mask`, `width` columns at a time."""
    keep = token_mask[sets.values]
    rows = sets.owners[keep]
    columns = (np.cumsum(token_mask) - 1)[sets.values[keep]]
    num_cols = int(token_mask.sum())
    for start in range(0, num_cols, width):
        block = np.zeros((len(sets), min(width, num_cols - start)), np.float32)
        in_block = (columns >= start) & (columns < start + width)
        block[rows[in_block], columns[in_block] - start] = 1
        yield block
