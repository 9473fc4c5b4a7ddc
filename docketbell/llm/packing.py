"""Pack tokenised documents into fixed-length sequences using sum-of-squares bin packing (Csirik et al., 2006)."""

from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from docketbell.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    worker_singleton,
    split_batches,
)
from docketbell.llm.tokenization import Encoder

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
_TOKEN_DTYPE = np.dtype("<u4")
_INFEASIBLE_COST = 1 << 30


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Online bin packer that balances the number of open windows (bins) across fill levels.

    `levels[h]` counts the open windows that hold h tokens. Each piece is placed to minimise the sum of squares of
    these counts, so that gaps of every size stay available and later pieces tend to fill them exactly.
    """

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.levels = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)
        self._open = 0
        self._closed: list[list[Piece]] = []

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Pack a document, first splitting off full windows if it exceeds the capacity."""
        remainder = Piece(doc_id, len(token_ids), 0, token_ids)
        while len(remainder.ids) > self.capacity:
            full_piece, remainder = remainder.cut(self.capacity)
            self._closed.append([full_piece])
        level = self.best_level(len(remainder.ids))
        # Copy the slice so a buffered remainder does not keep the whole document in memory.
        self._put(
            [*self._take(level), remainder._replace(ids=remainder.ids.copy())],
            level + len(remainder.ids),
        )
        if self._open > self.max_open:
            self.fill_gaps()

    def best_level(self, size: int) -> int:
        """Return the best fill level to add `size` tokens to, or 0 for a new window. Ties go to the fullest window."""
        source_counts = self.levels[: self.capacity - size + 1]
        target_counts = self.levels[size:]
        removal_cost = np.where(
            source_counts > 0, 1 - 2 * source_counts, _INFEASIBLE_COST
        )
        insertion_cost = 2 * target_counts + 1
        removal_cost[0] = insertion_cost[-1] = 0
        return (
            self.capacity - size - int((removal_cost + insertion_cost)[::-1].argmin())
        )

    def fill_gaps(self) -> None:
        """Move tokens from the emptiest open windows to the fullest until at most one remains open."""
        levels = np.repeat(np.arange(len(self.levels)), self.levels).tolist()
        windows = [self._take(level) for level in levels]
        source, target = 0, len(windows) - 1
        while source < target:
            moved, remainder = windows[source].pop().cut(self.capacity - levels[target])
            windows[target].append(moved)
            if len(remainder.ids):
                windows[source].append(remainder)
            levels[source] -= len(moved.ids)
            levels[target] += len(moved.ids)
            source += levels[source] == 0
            target -= levels[target] == self.capacity
        for window, level in zip(windows, levels):
            if level:
                self._put(window, level)

    def finish(self) -> None:
        self.fill_gaps()
        self._closed += [self._take(level) for level in np.flatnonzero(self.levels)]

    def drain(self) -> list[list[Piece]]:
        """Remove and return the windows closed since the last call."""
        closed, self._closed = self._closed, []
        return closed

    def _take(self, level: int) -> list[Piece]:
        if not level:
            return []
        self.levels[level] -= 1
        self._open -= 1
        return self._windows[level].pop()

    def _put(self, window: list[Piece], level: int) -> None:
        if level == self.capacity:
            self._closed.append(window)
        else:
            self.levels[level] += 1
            self._open += 1
            self._windows[level].append(window)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 2048,
    end_id: int = 1,
    max_open: int = 4096
) -> DataFrame:
    """Tokenise each document, append `end_id`, and pack the result into sequences of at most `capacity` tokens.

    Returns one row per piece with `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`,
    `sequence_id`, `offset` (in the sequence, contiguous from 0) and `token_ids` (little-endian uint32). Other input
    columns are dropped. Every token belongs to exactly one piece. Sequence ids are unique but not consecutive.

    Each partition is packed in one streaming pass with no shuffle, so a failed task can simply be retried. A document
    is split only if it exceeds `capacity`, or to fill the remaining gaps when its partition ends or more than
    `max_open` windows are open. At most one sequence per partition is therefore not full.

    A null or empty text yields only `end_id`. Each row is a separate document, even if its id is null or duplicated.
    """
    if capacity < 1 or max_open < 1:
        raise ValueError("capacity and max_open must be positive.")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    get_encoder = worker_singleton(
        docs.sparkSession, lambda: Encoder(tokenizer_json.value)
    )
    end_token = np.array([end_id], _TOKEN_DTYPE)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        packer = SumOfSquaresPacker(capacity, max_open)
        next_id = None
        for batch in split_batches(batches):
            if next_id is None:
                next_id = batch["partition"][0].as_py() << 32
            token_ids = get_encoder().encode(batch["text"])
            for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
                packer.add(
                    doc_id,
                    np.concatenate([token_ids.row(row), end_token], dtype=_TOKEN_DTYPE),
                )
            windows = packer.drain()
            yield _windows_to_columns(windows, next_id)
            next_id += len(windows)
        packer.finish()
        yield _windows_to_columns(packer.drain(), next_id or 0)

    inputs = docs.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("partition")
    )
    return map_batches(inputs, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training rows with `sequence_id`, `n_tokens`, piece `offsets` and padded `token_ids`.

    Sequences are padded to `capacity` unless their length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "token_ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, part: concat(acc, part)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded = rpad(
        token_ids,
        (padded_length * _TOKEN_DTYPE.itemsize).cast("int"),
        lit(np.array(pad_id, _TOKEN_DTYPE).tobytes()),
    )
    return sequences.withColumns(
        {"offsets": col("parts.offset"), "token_ids": padded}
    ).drop("parts")


def _windows_to_columns(windows: list[list[Piece]], first_id: int) -> Columns:
    rows = []
    for sequence_id, window in enumerate(windows, first_id):
        offset = 0
        for doc_id, doc_tokens, start, token_ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(token_ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    token_ids.tobytes(),
                )
            )
            offset += len(token_ids)
    names = [field.split()[0] for field in _PIECE_SCHEMA.split(", ")]
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}
