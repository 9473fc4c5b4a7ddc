import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docketbell.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from docketbell.llm.queries import packed_pieces, read_table, tokenizer_file
from docketbell.llm.tokenization import Encoder
from tests.llm.corpus import TextGenerator, documents, make_edge_case_rows
from tests.support import get_final_plan, rows

FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
    "\u0301",
    "e",
    "Σ",
    "İ",
    "'s",
    "12",
    "?!",
    "\x00",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def forgetful(tokenizer):
    return Encoder(tokenizer.to_str(), cached_words=16, cached_ids=64)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its (sequence_id, offset, length) pieces are contiguous."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(pieces):
        assert offset == sequence_lengths[sequence_id] and length > 0
        sequence_lengths[sequence_id] += length
    return sequence_lengths


@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=4,
    )
)
@settings(deadline=None, database=None)
def test_cached_encoding_matches_tokenizer(tokenizer, forgetful, texts):
    encoded = forgetful.encode(pa.array(texts, pa.string()))
    assert encoded.to_arrow().to_pylist() == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    text = "Two  spaces,\nand a line."
    assert Encoder(tokenizer_json).encode(
        pa.array([text])
    ).values.tolist() == encode_token_ids(Tokenizer.from_str(tokenizer_json), text)


def test_each_placement_minimises_sum_of_squares():
    rng = random.Random(9)
    packer = SumOfSquaresPacker(20, max_open=1000)
    for doc_id in range(600):
        size, levels_before = rng.choice([3, 4, 7, 11, 12, 20]), packer.levels.copy()
        costs = []
        for level in (
            level for level in range(21 - size) if level == 0 or levels_before[level]
        ):
            levels_after = levels_before.copy()
            levels_after[level] -= 1
            levels_after[level + size] += 1
            costs.append((levels_after[1:20] ** 2).sum())
        packer.add(doc_id, np.zeros(size))
        assert (packer.levels**2).sum() == min(costs)


def test_open_windows_stay_bounded_when_no_two_documents_fit_together():
    packer, closed_windows = SumOfSquaresPacker(10, max_open=5), []
    for doc_id in range(100):
        packer.add(doc_id, np.zeros(7))
        closed_windows += packer.drain()
        assert packer.levels.sum() <= 5
    packer.finish()
    assert [
        sum(len(piece.ids) for piece in window)
        for window in closed_windows + packer.drain()
    ] == [10] * 70


def test_token_ids_round_trip_through_packed_sequences(spark, tokenizer):
    generator = TextGenerator(10)
    docs = [
        (doc_id, generator.prose(generator.rng.randint(1, 9))) for doc_id in range(200)
    ] + make_edge_case_rows()
    packed_df = pack_documents(
        documents(spark, docs), tokenizer_file(), capacity=200, max_open=8
    )
    pieces = rows(
        packed_df, "doc_id", "doc_tokens", "start", "sequence_id", "offset", "length"
    )
    sequence_lengths = get_sequence_lengths(piece[3:] for piece in pieces)
    assert (
        max(sequence_lengths.values()) == 200
        and sum(length < 200 for length in sequence_lengths.values()) <= 3
    )

    sequences = {}
    for sequence_id, length, _, ids in rows(
        assemble_sequences(packed_df, capacity=200, pad_id=7)
    ):
        sequences[sequence_id] = np.frombuffer(ids, "<u4").tolist()
        assert length == sequence_lengths[sequence_id]
        assert sequences[sequence_id][length:] == [7] * (
            0 if length.bit_count() == 1 else 200 - length
        )
    actual = Counter(
        (doc_id, doc_tokens, start + i, sequences[sequence_id][offset + i])
        for doc_id, doc_tokens, start, sequence_id, offset, length in pieces
        for i in range(length)
    )
    expected = [
        (doc_id, encode_token_ids(tokenizer, text) + [1]) for doc_id, text in docs
    ]
    assert actual == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in expected
        for entry in enumerate(ids)
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), tokenizer_file()).isEmpty()


def test_job_checksums_every_piece_without_shuffle(spark, small_dir, tokenizer):
    docs = rows(read_table(spark, small_dir, "documents"), "doc_id", "text")
    token_ids = {
        doc_id: np.array(encode_token_ids(tokenizer, text) + [1], "<u4")
        for doc_id, text in docs
    }
    packed_df = packed_pieces(spark, small_dir)
    token_counts = defaultdict(int)
    pieces = sorted(rows(packed_df))
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (start, doc_tokens) == (token_counts[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(
            token_ids[doc_id][start : start + length].tobytes()
        )
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    sequence_lengths = get_sequence_lengths(
        (sequence_id, offset, length)
        for _, _, length, _, _, sequence_id, offset in pieces
    )
    assert len(sequence_lengths) == -(
        -sum(token_counts.values()) // 2048
    ) and "Exchange" not in get_final_plan(packed_df)
