import random
from itertools import combinations

import numpy as np
import pytest

from docketbell.llm.arrays import Ragged, mix64
from docketbell.llm.links import LinkTally
from docketbell.llm.set_filters import (
    Profiles,
    Threshold,
    distinct_tokens,
    intersection_sizes,
    scan_posting_lists,
)


def make_ragged(sets):
    return Ragged.of_sizes(
        mix64(np.array([token for row in sets for token in row])),
        np.array(list(map(len, sets))),
    )


def generate_similar_sets(rng):
    """Generate sets of widely varying sizes, each with variants above and below the similarity thresholds."""
    sets = []
    for size in (1, 2, 4, 5, 9, 10, 11, 40, 99, 100, 101, 125, 450):
        base_tokens = rng.sample(range(2000), size)
        for _ in range(12):
            shared_tokens = rng.sample(base_tokens, size - rng.randint(0, size // 6))
            sets.append(
                set(
                    shared_tokens
                    + rng.sample(range(2000), rng.randint(0, size // 8 + 1))
                )
            )
    return sets


@pytest.mark.parametrize("similarity", [0.55, 0.8, 0.9, 1.0])
@pytest.mark.parametrize("seed", range(4))
def test_filters_have_no_false_negatives(similarity, seed):
    sets = generate_similar_sets(random.Random(seed))
    threshold = Threshold.of(similarity)
    profiles = Profiles.of(
        np.arange(len(sets)), distinct_tokens(make_ragged(sets)), threshold
    )
    tokens, rows, unshared = profiles.single_tokens()
    postings = profiles.postings(rows, threshold.reach(profiles.size[rows], unshared))
    postings["key"] = tokens.astype(np.uint32)
    postings = postings[postings["reach"] >= threshold.least_partner(postings["size"])]
    candidates = scan_posting_lists(postings, threshold).set_index(["home", "node"])

    for small, large in combinations(
        sorted(range(len(sets)), key=lambda row: len(sets[row])), 2
    ):
        if threshold.total * len(sets[small] & sets[large]) >= threshold.shared * len(
            sets[small] | sets[large]
        ):
            group_key = profiles.home[small]
            assert candidates.at[(group_key, small), "resides"]
            assert candidates.at[(group_key, large), "hits"] >= threshold.least_hits(
                len(sets[large])
            )


def test_intersection_sizes_are_exact_for_common_and_rare_tokens():
    sets = generate_similar_sets(random.Random(1))
    assert intersection_sizes(make_ragged(sets), make_ragged(sets[::2])).tolist() == [
        [len(a & b) for b in sets[::2]] for a in sets
    ]


def test_tokens_differing_only_in_low_bits_remain_distinct():
    tokens = Ragged.of_sizes(
        np.array([1, 2, 1, 2, 1, 2], np.uint64), np.array([5, 0, 1])
    )
    assert distinct_tokens(tokens).to_arrow().to_pylist() == [[1, 2], [], [2]]


def test_link_tally_weights_edges_by_duplicate_count_and_merges_components():
    tally = LinkTally(np.array([10, 11, 12, 13, 14]), np.array([1, 5, 1, 2, 1]))
    actual = (
        tally.add(np.array([4, 3]), np.array([3, 1]))
        .add(np.array([0]), np.array([4]))
        .rows()
    )
    assert list(zip(*actual.values())) == [
        (10, 10, 1),
        (11, 10, 2),
        (13, 10, 6),
        (14, 10, 3),
    ]


@pytest.mark.parametrize("similarity", [0.5, 1.01])
def test_rejects_out_of_range_similarity(similarity):
    with pytest.raises(ValueError, match="similarity"):
        Threshold.of(similarity)
