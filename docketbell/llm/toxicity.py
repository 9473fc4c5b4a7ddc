"""Toxicity classification by multiple-instance learning: a document is a bag of sentences, toxic if any of them is.

A logistic model scores each sentence from its word and stem features (`cues`). The document score is the noisy-OR
of its sentence scores (Viola, Platt and Zhang, 2005). Training uses only document-level labels, but the model learns
to attribute them to individual sentences, which are then reported.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, when

from docketbell.llm.arrays import Ragged, lists_by_row, run_starts
from docketbell.llm.frames import training_sample, with_derived_columns
from docketbell.llm.logistic import sigmoid
from docketbell.llm.tasks import Batches, Columns, map_batches, split_batches, text_udf
from docketbell.llm.words import ALPHANUMERIC, Words
from docketbell.sources.storage import scratch_scope, stage

_STEM_BYTES = (4, 6)
_SENTENCE_ENDS = bytes(byte in b".!?\n" for byte in range(256))
_SCORE_SCHEMA = (
    "score double, sentences array<struct<start: int, end: int, score: double>>"
)

# Critical value of the G-test with one degree of freedom at p = 0.001.
_G_CRITICAL_VALUE = 10.83
_STEPS, _LEARNING_RATE, _SPARSITY = 300, 0.3, 0.25
_INITIAL_BIAS = -7.0


@dataclass(frozen=True)
class _Sentences:
    """The sentences in a batch of texts that contain at least one feature.

    `number` indexes each sentence's end position in `stops`, and `cues` holds its distinct feature indices.
    """

    words: Words
    stops: np.ndarray
    number: np.ndarray
    cues: Ragged

    @classmethod
    def of(cls, texts: pa.Array, vocab: pd.Index) -> "_Sentences":
        words = Words.of(texts, ALPHANUMERIC)
        stops = np.flatnonzero(
            np.frombuffer(words.text.values.tobytes().translate(_SENTENCE_ENDS), bool)
        )
        matches = []
        for features in _hash_features(words):
            feature_ids = vocab.get_indexer(features)
            matches.append(
                np.searchsorted(stops, words.starts[feature_ids >= 0]) << 32
                | feature_ids[feature_ids >= 0]
            )
        matches = np.unique(np.concatenate(matches))
        starts = run_starts(matches >> 32)
        return cls(
            words,
            stops,
            matches[starts] >> 32,
            Ragged(matches.astype(np.int32), np.append(starts, len(matches))),
        )

    @property
    def rows(self) -> np.ndarray:
        return (
            np.searchsorted(self.words.text.offsets, self.stops[self.number], "right")
            - 1
        )

    def spans(self, mask: np.ndarray) -> dict[str, np.ndarray]:
        """Return each selected sentence's code point span, from its first word through its closing punctuation."""
        sentence_ids = self.number[mask]
        rows = self.rows[mask]
        words = self.words
        start = words.starts[
            np.searchsorted(words.starts, np.append(-1, self.stops)[sentence_ids])
        ]
        end = self.stops[sentence_ids] + (
            words.text.values[self.stops[sentence_ids]] != ord("\n")
        )
        return {
            "start": words.code_points(rows, start),
            "end": words.code_points(rows, end),
        }


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier over the features in `cues`.

    A sentence's log-odds are `bias` plus the `weights` of its features; a sentence with no features is non-toxic.
    `leak` is the log-odds that a document is toxic independently of its sentences.
    """

    cues: pd.Index
    weights: np.ndarray
    bias: float
    leak: float

    def judge(self, texts: pa.Array, sentence_threshold: float) -> Columns:
        sentences = _Sentences.of(texts, self.cues)
        logits = self.bias + sentences.cues.reduce(
            np.add, self.weights[sentences.cues.values]
        )
        scores = sigmoid(logits)
        is_toxic = scores >= sentence_threshold
        toxic_spans = sentences.spans(is_toxic) | {"score": scores[is_toxic]}
        return {
            "score": -np.expm1(
                -_hazards(logits, sentences.rows, len(texts), self.leak)
            ),
            "sentences": lists_by_row(
                sentences.rows[is_toxic], len(texts), **toxic_spans
            ),
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_text_bytes: int = 64 << 20,
    max_cues: int = 5_000,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The model is fitted on a deterministic sample of distinct, untruncated texts, capped by `max_examples` and
    `max_text_bytes`. Spark selects the `max_cues` words and stems most associated with toxic documents, and only
    their occurrences are collected to the driver. Texts with null or conflicting labels are excluded. If either
    class is missing, no features are selected and every text scores the smoothed fraction of toxic examples, which
    is below 0.5 if there are none.
    """
    with scratch_scope(docs.sparkSession):
        examples = docs.select("doc_id", "text")
        targets = labels.select("doc_id", col("toxic").alias("label"))
        sample = stage(
            training_sample(
                examples, targets, labelled=max_examples, text_bytes=max_text_bytes
            )
        )
        n_total, n_toxic = sample.agg(count("*"), count_if(col("label") == 1)).first()
        vocab = (
            _select_features(sample, n_toxic, n_total - n_toxic, max_cues)
            if 0 < n_toxic < n_total
            else pd.Index([], np.uint64)
        )
        if vocab.empty:
            return ToxicityModel(
                vocab,
                np.zeros(0),
                _INITIAL_BIAS,
                float(np.log((n_toxic + 0.5) / (n_total - n_toxic + 1))),
            )

        def extract_features(texts: pa.Array) -> Columns:
            sentences = _Sentences.of(texts, vocab)
            offsets = np.searchsorted(sentences.rows, np.arange(len(texts) + 1))
            return {
                "sentences": pa.ListArray.from_arrays(
                    offsets, sentences.cues.to_arrow()
                )
            }

        sentences = text_udf(extract_features, "sentences array<array<int>>")("text")[
            "sentences"
        ].alias("sentences")
        bags = (
            sample.select("fingerprint", "label", sentences)
            .toArrow()
            .sort_by("fingerprint")
        )
    return _fit_noisy_or(
        vocab, bags["sentences"].combine_chunks(), bags["label"].to_numpy()
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 and the `toxic_sentences` that score at least `sentence_threshold`.

    Sentences end at `.`, `!`, `?` and line feeds, and are reported as `start` and exclusive `end` code point
    offsets. Scoring uses the full `text` and no other column, so identical texts get identical results, and
    non-toxic sentences do not affect the score however many there are. Null and empty texts get the model's base
    rate and no sentences.
    """

    def score_batch(texts: pa.Array) -> Columns:
        return model.judge(texts, sentence_threshold)

    def to_columns(result: Column) -> dict[str, Column]:
        return {"toxicity": result["score"], "toxic_sentences": result["sentences"]}

    return with_derived_columns(
        docs, text_udf(score_batch, _SCORE_SCHEMA)("text"), to_columns
    )


def _hash_features(words: Words) -> list[np.ndarray]:
    """Return hashes of each word and its prefixes. The prefixes generalise to inflected forms."""
    return [words.hashes.values, *map(words.stems, _STEM_BYTES)]


def _select_features(
    sample: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> pd.Index:
    """Select the features most significantly overrepresented in toxic documents, ranked by G statistic."""

    def count_documents(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"], ALPHANUMERIC)
            labels = batch["label"].to_numpy()
            rows = words.hashes.owners
            for features in _hash_features(words):
                pairs = pd.DataFrame(
                    {"feature": features.view(np.int64), "row": rows}
                ).drop_duplicates()
                counts = (
                    pd.Series(labels[pairs["row"]])
                    .groupby(pairs["feature"].values)
                    .agg(["sum", "size"])
                )
                yield {
                    "feature": counts.index.values,
                    "toxic": counts["sum"].values,
                    "all": counts["size"].values,
                }

    counts = map_batches(
        sample.select("text", "label"),
        count_documents,
        "feature long, toxic long, all long",
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("all").alias("all")
    )
    toxic_hits = col("toxic")
    clean_hits = col("all") - col("toxic")
    hit_rate = col("all") / (n_toxic + n_clean)
    cells = [(toxic_hits, n_toxic * hit_rate), (clean_hits, n_clean * hit_rate)]
    cells += [
        (n_toxic - toxic_hits, n_toxic * (1 - hit_rate)),
        (n_clean - clean_hits, n_clean * (1 - hit_rate)),
    ]
    g_stat = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    significant = counts.where(
        (toxic_hits > n_toxic * hit_rate) & (g_stat >= _G_CRITICAL_VALUE)
    )
    top_features = (
        significant.orderBy(g_stat.desc(), "feature")
        .limit(limit)
        .select("feature")
        .toArrow()
    )
    return pd.Index(top_features["feature"].to_numpy().view(np.uint64))


def _hazards(
    logits: np.ndarray, rows: np.ndarray, n_docs: int, leak: float
) -> np.ndarray:
    """Return each document's negative log-probability that neither a sentence nor the leak term makes it toxic."""
    return np.bincount(rows, np.logaddexp(0, logits), n_docs) + np.logaddexp(0, leak)


def _fit_noisy_or(vocab: pd.Index, bags: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Maximise the noisy-OR likelihood with Adam. Non-negative weights and an L1 penalty keep the model sparse."""
    sentences = Ragged.from_arrow(bags.flatten())
    rows = bags.value_parent_indices().to_numpy()
    sentence_ids = sentences.owners
    feature_ids = sentences.values
    parameters = np.append(
        np.full(len(vocab), 0.5), [_INITIAL_BIAS, np.log(labels.mean() / 2)]
    )
    mean, variance = np.zeros((2, len(parameters)))
    for step in range(1, _STEPS + 1):
        weights, (bias, leak) = parameters[:-2], parameters[-2:]
        logits = bias + np.bincount(sentence_ids, weights[feature_ids], len(sentences))
        hazards = np.clip(_hazards(logits, rows, len(labels), leak), 1e-12, 50)
        hazard_grad = np.where(labels == 1, -1 / np.expm1(hazards), 1)
        logit_grad = hazard_grad[rows] * sigmoid(logits)
        gradient = np.append(
            np.bincount(feature_ids, logit_grad[sentence_ids], len(vocab)) + _SPARSITY,
            [
                logit_grad.sum() + (bias - _INITIAL_BIAS),
                (hazard_grad.sum() + 1) * sigmoid(leak) - 0.5,
            ],
        )
        mean += 0.1 * (gradient - mean)
        variance += 0.05 * (gradient**2 - variance)
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / _STEPS) + 0.02)
        parameters -= (
            learning_rate
            * (mean / (1 - 0.9**step))
            / (np.sqrt(variance / (1 - 0.95**step)) + 1e-9)
        )
        parameters[:-2] = np.maximum(parameters[:-2], 0)
    nonzero = np.flatnonzero(parameters[:-2])
    return ToxicityModel(
        vocab[nonzero],
        parameters[nonzero],
        float(parameters[-2]),
        float(parameters[-1]),
    )
