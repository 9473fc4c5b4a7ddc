"""Language identification using prediction by partial matching (PPM).

Follows Cleary and Witten (1984), with escape method C (Moffat, 1990). Each language has a tree of byte contexts with
counts. A text is assigned to the language whose static model gives it the shortest arithmetic code length.
"""

from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    log2,
    octet_length,
    rint,
    shiftright,
    sort_array,
    struct,
    when,
)

from docketbell.llm.arrays import Ragged, search_sorted, run_starts
from docketbell.llm.frames import (
    join_results,
    digest,
    materialize_with_cleanup,
    with_derived_columns,
)
from docketbell.llm.tasks import Batches, Columns, map_batches, split_batches, text_udf
from docketbell.llm.words import SEPARATOR_BYTE, text_bytes, text_chunks
from docketbell.operators.joins import union_by_name
from docketbell.operators.ordering import number_rows
from docketbell.sources.storage import scratch_scope, stage

UNDETERMINED = "und"
MAX_ORDER = 6

# Multiples of this step sum exactly for totals up to millions of bits, so ties do not depend on summation order.
_TERM_STEP = 2.0**-30


@dataclass(frozen=True)
class ContextTree:
    """PPM context counts for one language.

    A node packs a context and the next byte into one integer with a leading 1 bit, so `node >> 8` is its context.
    Per context, `totals` and `symbols` are the total and distinct counts of the bytes that follow it. `inherited` is
    the count of those same symbols in the context one byte shorter, where they are excluded after an escape.
    """

    nodes: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    inherited: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, counts: np.ndarray) -> "ContextTree":
        order = np.argsort(nodes)
        nodes, counts = nodes[order], counts[order]
        context_bytes = np.searchsorted(
            1 << 8 * np.arange(2, MAX_ORDER + 2), nodes, "right"
        )
        suffix_indices, has_suffix = search_sorted(
            nodes, _suffix_node(nodes, context_bytes)
        )
        children = Ragged(nodes, np.append(run_starts(nodes >> 8), len(nodes)))
        totals = children.reduce(np.add, counts)
        inherited = children.reduce(np.add, counts[suffix_indices] * has_suffix)
        return cls(
            nodes,
            counts,
            nodes[children.offsets[:-1]] >> 8,
            totals,
            children.sizes,
            inherited,
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding `order` bytes."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for context_bytes in range(order, -1, -1):
            lookup_keys = _suffix_node(ngrams[pending], context_bytes + 1)
            (context_indices, has_context), (node_indices, has_node) = search_sorted(
                self.contexts, lookup_keys >> 8
            ), search_sorted(self.nodes, lookup_keys)
            weight = np.where(
                has_node, self.counts[node_indices], self.symbols[context_indices]
            )[has_context]
            rows = pending[has_context]
            context_indices = context_indices[has_context]
            bits[rows] += np.log2(
                (
                    self.totals[context_indices]
                    - excluded[rows]
                    + self.symbols[context_indices]
                )
                / weight
            )
            excluded[rows] = self.inherited[context_indices]
            pending = pending[~has_node]
        # After an escape from the empty context, fall back to a uniform distribution over unseen bytes.
        bits[pending] += np.log2(256 - self.symbols[0])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text (rows) in each language (columns)."""
        ngrams = _byte_ngrams(texts, self.order)
        codes, unique_ngrams = pd.factorize(ngrams.values, sort=True)
        costs = (
            tree.code_lengths(unique_ngrams, self.order) for tree in self.trees.values()
        )
        return np.column_stack([ngrams.reduce(np.add, cost[codes]) for cost in costs])

    def predict(self, texts: pa.Array) -> Columns:
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        return {
            "language": pa.array(list(self.trees)).take(bits.argmin(axis=1)),
            "score": posterior,
            "bits": min_bits,
        }


@dataclass(frozen=True)
class StagedLanguageModel:
    """A model too large for one process, stored as a table of numbered `terms` and applied in chunks of `part_terms`."""

    order: int
    terms: DataFrame
    part_terms: int

    def code_lengths(self, docs: DataFrame) -> DataFrame:
        """Return the code length in `bits` of each distinct full `text` in each `lang`, with its digest as `key`."""
        texts = docs.where(isnotnull("text")).select(
            digest("text").alias("key"), "text"
        )
        chunk_starts = range(1, self.terms.count() + 1, self.part_terms)
        chunks = (
            self.terms.where(col("number").between(start, start + self.part_terms - 1))
            for start in chunk_starts
        )
        partial_sums = union_by_name(
            _sum_terms(texts, chunk, self.order) for chunk in chunks
        )
        bits = 8 * F.max("bytes") + F.sum("bits")
        return partial_sums.groupBy("key", "lang").agg(bits.alias("bits"))

    def predict(self, docs: DataFrame) -> DataFrame:
        costs = sort_array(collect_list(struct("bits", "lang"))).alias("costs")
        ranked = self.code_lengths(docs).groupBy("key").agg(costs)
        best = col("costs")[0]
        normalizer = aggregate(
            "costs",
            lit(0.0),
            lambda acc, cost: acc + F.pow(2.0, best["bits"] - cost["bits"]),
        )
        prediction_columns = {
            "language": best["lang"],
            "score": 1 / normalizer,
            "bits": best["bits"],
        }
        return ranked.withColumns(prediction_columns).drop("costs")


def train_language_model(
    docs: DataFrame, *, order: int = 3, max_nodes: int = 2_000_000
) -> LanguageModel | StagedLanguageModel:
    """Train a PPM model by counting contexts of up to `order` bytes in every full `text` that has a `lang`.

    Duplicate rows are counted each time, and rare nodes are not pruned. A model of up to `max_nodes` nodes is sent to
    every executor in full. A larger one is staged in the shared folder and produces the same code lengths over several
    passes, each using a chunk of that size.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")
    if max_nodes < 1:
        raise ValueError("max_nodes must be at least 1.")

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                chunks = (
                    _byte_ngrams(texts[row_slice], order).values
                    for row_slice in text_chunks(texts)
                )
                ngrams, counts = map(
                    np.concatenate,
                    zip(*(np.unique(chunk, return_counts=True) for chunk in chunks)),
                )
                totals = pd.Series(counts).groupby(ngrams).sum()
                yield {
                    "lang": pa.repeat(language, len(totals)),
                    "gram": totals.index.values,
                    "count": totals.values,
                }

    def encode_suffix(length: int) -> Column:
        return col("gram").bitwiseAND((1 << 8 * length) - 1) + (1 << 8 * length)

    examples = docs.select(col("lang").cast("string"), "text").where(
        isnotnull("lang") & (col("text") != "")
    )
    total_count = F.sum("count").alias("count")
    ngrams = (
        map_batches(examples, count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(total_count)
    )
    nodes = ngrams.select(
        "lang",
        explode(array(*map(encode_suffix, range(1, order + 2)))).alias("node"),
        "count",
    )
    outer_context = copy_context()
    with scratch_scope(docs.sparkSession):
        nodes = stage(nodes.groupBy("lang", "node").agg(total_count))
        if nodes.count() > max_nodes:
            terms = number_rows(
                stage(_compute_terms(nodes)), [], ["lang", "entry"], "number"
            )
            return StagedLanguageModel(
                order, outer_context.run(stage, terms), max_nodes
            )
        nodes_pdf = nodes.toArrow().to_pandas()
    trees = {
        language: ContextTree.of(group["node"].values, group["count"].values)
        for language, group in nodes_pdf.groupby("lang")
    }
    return LanguageModel(order, trees)


def identify_language(
    docs: DataFrame, model: LanguageModel | StagedLanguageModel
) -> DataFrame:
    """Add the predicted language `lang_pred`, its posterior `lang_score` under uniform priors, and `bits_per_byte`.

    Predictions use the full `text` and nothing else, so identical texts get identical results. Ties are broken by
    language name. A text that is null or has no letters gets `und` with score 0 and null bits, as does every text if
    the model is empty.
    """

    def derive_columns(result: Column) -> dict[str, Column]:
        is_identified = col("text").rlike(r"\p{L}") & isnotnull(result)
        return {
            "lang_pred": when(is_identified, result["language"]).otherwise(
                UNDETERMINED
            ),
            "lang_score": when(is_identified, result["score"]).otherwise(0.0),
            "bits_per_byte": when(is_identified, result["bits"] / octet_length("text")),
        }

    if isinstance(model, StagedLanguageModel):
        return join_results(
            docs,
            digest("text"),
            materialize_with_cleanup(docs.sparkSession, lambda: model.predict(docs)),
            derive_columns,
        )
    fields = "language string, score double, bits double"
    prediction = (
        text_udf(model.predict, fields)("text")
        if model.trees
        else lit(None).cast(f"struct<{fields}>")
    )
    return with_derived_columns(docs, prediction, derive_columns)


def _compute_terms(nodes: DataFrame) -> DataFrame:
    """Convert the trees to additive terms: `bits` per `lang` and `entry`, which is a node or a negated context.

    A byte costs eight bits plus the terms of all its contexts and nodes present in the tree, so the terms can be summed
    in any grouping. A context's term is its escape cost, minus the savings from excluding its symbols in the next
    shorter context. A node's term cancels that escape and the lower-order costs, and adds the cost of the byte itself.
    Below the empty context (order -1), each of the 256 byte values has a count of one.
    """
    marker_bit = expr("shiftleft(1L, length(bin(node)) - 9)")
    suffix_counts = nodes.select(
        "lang", col("node").alias("suffix"), col("count").alias("suffix_count")
    )
    with_suffixes = nodes.withColumn(
        "suffix", marker_bit + col("node") % marker_bit
    ).join(suffix_counts, ["lang", "suffix"], "left")
    context_columns = {
        "context": shiftright("node", 8),
        "below": shiftright("suffix", 8),
    }
    with_suffixes = stage(
        with_suffixes.fillna({"suffix_count": 1}).withColumns(context_columns)
    )
    contexts = with_suffixes.groupBy("lang", "context", "below").agg(
        F.sum(col("count") + 1).alias("weight"),
        count("*").alias("symbols"),
        F.sum("suffix_count").alias("inherited"),
    )
    lower_order_weights = contexts.select(
        "lang", col("context").alias("below"), col("weight").alias("weight_below")
    )
    contexts = stage(
        contexts.join(lower_order_weights, ["lang", "below"], "left").fillna(
            {"weight_below": 256}
        )
    )

    def build_term(entry: Column, ratio: Column) -> list[Column]:
        return [
            col("lang"),
            entry.alias("entry"),
            (rint(log2(ratio) / _TERM_STEP) * _TERM_STEP).alias("bits"),
        ]

    escape_ratio = (col("weight_below") - col("inherited")) / col("symbols")
    escape_terms = contexts.select(
        build_term(-col("context"), col("weight") / col("weight_below") * escape_ratio)
    )
    node_stats = with_suffixes.join(contexts, ["lang", "context"])
    return escape_terms.union(
        node_stats.select(
            build_term(col("node"), col("suffix_count") / col("count") / escape_ratio)
        )
    )


def _sum_terms(texts: DataFrame, terms: DataFrame, order: int) -> DataFrame:
    """Sum the given terms into `bits` per text `key` and `lang`, and include each text's length in `bytes`."""
    terms_by_language = (
        terms.select("lang", "entry", "bits")
        .toArrow()
        .sort_by("entry")
        .to_pandas()
        .groupby("lang")
    )
    lookup_tables = {
        language: (group["entry"].values, group["bits"].values)
        for language, group in terms_by_language
    }
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(lookup_tables)

    def sum_terms(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            ngrams = _byte_ngrams(batch["text"], order)
            codes, unique_ngrams = pd.factorize(ngrams.values, sort=True)
            nodes = _suffix_node(unique_ngrams, np.arange(1, order + 2)[:, None])
            lookup_keys = np.vstack([nodes, -(nodes >> 8)])
            for language, (entries, bits) in broadcast_tables.value.items():
                indices, found = search_sorted(entries, lookup_keys)
                sums = ngrams.reduce(np.add, (bits[indices] * found).sum(axis=0)[codes])
                yield {
                    "key": batch["key"],
                    "lang": pa.repeat(language, len(sums)),
                    "bytes": ngrams.sizes,
                    "bits": sums,
                }

    try:
        return stage(
            map_batches(
                texts, sum_terms, "key binary, lang string, bytes long, bits double"
            ).distinct()
        )
    finally:
        broadcast_tables.destroy()


def _byte_ngrams(texts: pa.Array, order: int) -> Ragged:
    """Pack each byte and the preceding `order` bytes into an integer. Texts are left-padded with a non-UTF-8 byte."""
    padded = text_bytes(texts, before=bytes([SEPARATOR_BYTE]) * order)
    byte_windows = np.ndarray(
        len(padded.values), ">i8", bytes(7) + padded.values.tobytes(), strides=(1,)
    )
    ngrams = byte_windows.astype(np.int64) & ((1 << 8 * (order + 1)) - 1)
    return Ragged.of_sizes(
        np.delete(ngrams, padded.offsets[:-1, None] + np.arange(order)),
        padded.sizes - order,
    )


def _suffix_node(ngrams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Encode the last `length` bytes of each n-gram as a node."""
    marker_bit = 1 << 8 * length
    return marker_bit | (ngrams & (marker_bit - 1))
