"""A quality classifier trained by co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and the other only its page metadata. In each round, both pseudo-label their
most confident unlabelled examples, and each is retrained on the other's labels. Scores are calibrated on held-out
ground-truth labels, so a weak view has low confidence, produces few pseudo-labels and carries little weight in the
combined score.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    octet_length,
    pmod,
    replace,
    when,
    xxhash64,
    zeroifnull,
)

from docketbell.llm.arrays import Ragged, combine
from docketbell.llm.frames import with_labels, with_derived_columns
from docketbell.llm.logistic import Logistic, sigmoid
from docketbell.llm.tasks import Batches, Columns, map_batches, text_udf
from docketbell.llm.words import WHITESPACE_DELIMITED, Words, shingles
from docketbell.operators.joins import union_by_name
from docketbell.sources.storage import scratch_scope, stage

# Bytes outside these classes are symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
)
_CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)

# Each type of low-quality text is rare, so knots are densest in the tails of each metric.
_KNOT_QUANTILES = (0, 0.02, 0.05, 0.15, 0.5, 0.85, 0.95, 0.98, 1)
_CATEGORY_SLOTS = 128
_FOLDS = 3
_RIDGE = 1.0
_PSEUDO_LABEL_WEIGHT = 0.3
_ANY_WORD = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class CoTrainingSchedule:
    """Each round, a view pseudo-labels at most `share` of the unlabelled examples, requiring at least `confidence`."""

    rounds: int = 3
    confidence: float = 0.95
    share: float = 0.1


@dataclass(frozen=True)
class QualityModel:
    """The calibrated content and metadata classifiers, and how many `pseudo_labels` each received from the other."""

    metadata: tuple[str, ...]
    knots: tuple[np.ndarray, np.ndarray]
    views: list[Logistic]
    combination: Logistic
    pseudo_labels: list[int]

    def score(self, texts: pa.Array, layout: pa.Array, categories: pa.Array) -> Columns:
        features = _view_features(
            _content_metrics(texts),
            _to_matrix(layout),
            Ragged.from_arrow(categories),
            self.knots,
        )
        logits = np.column_stack(
            [
                view.logits(view_features)
                for view, view_features in zip(self.views, features)
            ]
        )
        content, metadata = sigmoid(logits.T)
        return {
            "content": content,
            "metadata": metadata,
            "combined": sigmoid(self.combination.logits(logits)),
        }


class UnlabelledPool:
    """Staged metrics for all unlabelled examples. Each view may train on roughly `limit` of them."""

    def __init__(
        self, metrics: DataFrame, knots: tuple[np.ndarray, np.ndarray], limit: int
    ):
        self.size, self.limit = metrics.count(), limit
        self._measures = metrics
        self._knots = knots
        self._taken = np.zeros(0, np.int64)

    def take_surest(
        self, views: Sequence[Logistic], quotas: dict[int, int], min_confidence: float
    ) -> list[np.ndarray]:
        """Score the remaining examples and collect features for each view's most confident, up to the label quotas."""
        knots = self._knots
        used_fingerprints = self._taken

        def score_batches(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                remaining = batch.filter(
                    ~np.isin(batch["fingerprint"].to_numpy(), used_fingerprints)
                )
                content, metadata = (
                    sigmoid(view.logits(view_features))
                    for view, view_features in zip(
                        views, _build_features(remaining, knots)
                    )
                )
                yield {
                    "fingerprint": remaining["fingerprint"],
                    "content": content,
                    "metadata": metadata,
                }

        with scratch_scope(self._measures.sparkSession):
            predictions = stage(
                map_batches(
                    self._measures,
                    score_batches,
                    "fingerprint long, content double, metadata double",
                )
            )
            selected = union_by_name(
                predictions.where(confidence >= min_confidence)
                .orderBy(confidence.desc(), "fingerprint")
                .limit(quotas[label])
                for view in ("content", "metadata")
                for label, confidence in ((1, col(view)), (0, 1 - col(view)))
            )
            selected_metrics = self._measures.join(
                broadcast(selected), "fingerprint", "left_semi"
            ).toArrow()
        self._taken = np.append(
            used_fingerprints, selected_metrics["fingerprint"].to_numpy()
        )
        return _build_features(_sort_batch(selected_metrics), knots)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = ("source", "lang"),
    max_labelled: int = 10_000,
    max_unlabelled: int = 10_000,
    schedule: CoTrainingSchedule = CoTrainingSchedule(),
) -> QualityModel:
    """Co-train on labelled and unlabelled documents. `labels` maps `doc_id` to a `quality` of 0 or 1.

    The metadata view uses the categorical `metadata` columns (null is its own category), page size and line count.
    The content view uses character, word and repetition statistics.

    Training starts from a deterministic sample of at most `max_labelled` distinct, non-blank labelled documents. Each
    round, both views score all unlabelled documents, and metrics are collected only for the most confident. Each view
    pseudo-labels at most `max_unlabelled` across all rounds, except that quotas are rounded up. Null or conflicting
    labels are treated as missing. With labels from only one class, all scores are biased towards that class; with no
    labels, all scores are 0.5.
    """
    layout, categories = _page_metadata(metadata)
    examples = docs.where(col("text").rlike(_ANY_WORD))
    examples = examples.select("doc_id", "text", categories.alias("categories"))
    quality_labels = labels.select("doc_id", col("quality").alias("label"))

    def compute_metrics(texts: pa.Array) -> Columns:
        return {"content": list(_content_metrics(texts))}

    with scratch_scope(docs.sparkSession):
        content = text_udf(compute_metrics, "content array<double>")("text")[
            "content"
        ].alias("content")
        fingerprint = xxhash64("text", "categories").alias("fingerprint")
        metrics = examples.select(
            "doc_id", fingerprint, "categories", layout.alias("layout"), content
        )
        metrics = stage(with_labels(metrics, quality_labels))
        sample = _sort_batch(
            metrics.where(isnotnull("label"))
            .orderBy("fingerprint")
            .limit(max_labelled)
            .toArrow()
        )
        knots = _knots(_to_matrix(sample["content"])), _knots(
            _to_matrix(sample["layout"])
        )
        true_labels = sample["label"].cast(pa.float64()).to_numpy()
        pool = (
            UnlabelledPool(metrics.where(isnull("label")), knots, max_unlabelled)
            if len(true_labels)
            else None
        )
        return QualityModel(
            tuple(metadata),
            knots,
            *co_train(_build_features(sample, knots), true_labels, schedule, pool),
        )


def score_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Add the per-view `content_score` and `metadata_score`, the combined `quality_score`, and a `keep` flag.

    Scores are probabilities of good quality; `keep` is true when `quality_score` is at least `threshold`. Texts are
    not truncated and ids are ignored, so duplicate rows get identical results. Null and blank texts score 0.
    """

    def build_score_columns(result: Column) -> dict[str, Column]:
        fields = {
            "content_score": "content",
            "metadata_score": "metadata",
            "quality_score": "combined",
        }
        has_words = col("text").rlike(_ANY_WORD)
        scores = {
            name: when(has_words, result[field]).otherwise(0.0)
            for name, field in fields.items()
        }
        return scores | {"keep": scores["quality_score"] >= threshold}

    score_udf = text_udf(
        model.score, "content double, metadata double, combined double"
    )
    return with_derived_columns(
        docs, score_udf("text", *_page_metadata(model.metadata)), build_score_columns
    )


def co_train(
    features: Sequence[np.ndarray],
    labels: np.ndarray,
    schedule: CoTrainingSchedule,
    pool: UnlabelledPool | None = None,
) -> tuple[list[Logistic], Logistic, list[int]]:
    """Train two views of the same examples, adding the most confident from `pool` each round. Missing labels are NaN.

    Returns the calibrated views, the model that combines their logits, and the number of pseudo-labels each received.
    """
    is_labelled = ~np.isnan(labels)
    targets = [labels.copy(), labels.copy()]
    fits = [_fit_view(view_features, labels, is_labelled) for view_features in features]
    prior = (np.nansum(labels) + 1) / (is_labelled.sum() + 2)
    round_quota = schedule.share * (~is_labelled).sum()
    if pool:
        round_quota += min(
            schedule.share * pool.size, pool.limit / max(schedule.rounds, 1)
        )
    # Split the quota by class prior so pseudo-labels do not shift the student's base rate.
    quotas = {
        label: int(np.ceil(round_quota * rate))
        for label, rate in ((1, prior), (0, 1 - prior))
    }
    for _ in range(schedule.rounds):
        if pool:
            new_features = pool.take_surest(
                [view for view, _ in fits], quotas, schedule.confidence
            )
            missing_labels = np.full(len(new_features[0]), np.nan)
            features = [np.vstack(pair) for pair in zip(features, new_features)]
            labels, *targets = (
                np.append(values, missing_labels) for values in (labels, *targets)
            )
            is_labelled = ~np.isnan(labels)
        predictions = [
            sigmoid(view.logits(view_features))
            for (view, _), view_features in zip(fits, features)
        ]
        for teacher, student in ((0, 1), (1, 0)):
            needs_label = np.isnan(targets[student])
            for label, confidence in (
                (1, predictions[teacher]),
                (0, 1 - predictions[teacher]),
            ):
                candidates = np.flatnonzero(
                    needs_label & (confidence >= schedule.confidence)
                )
                targets[student][
                    candidates[
                        np.argsort(-confidence[candidates], kind="stable")[
                            : quotas[label]
                        ]
                    ]
                ] = label
            if not np.isnan(targets[student][needs_label]).all():
                fits[student] = _fit_view(
                    features[student], targets[student], is_labelled
                )
    views, held_out_logits = zip(*fits)
    pseudo_label_counts = [
        int((~np.isnan(view_targets) & ~is_labelled).sum()) for view_targets in targets
    ]
    return (
        list(views),
        Logistic.calibration(np.column_stack(held_out_logits), labels[is_labelled]),
        pseudo_label_counts,
    )


def _fit_view(
    features: np.ndarray, targets: np.ndarray, is_labelled: np.ndarray
) -> tuple[Logistic, np.ndarray]:
    """Return the calibrated mean of the per-fold models and calibrated out-of-fold logits for ground-truth examples."""
    sample_weight = np.where(is_labelled, 1, _PSEUDO_LABEL_WEIGHT)
    folds = np.full(len(targets), -1)
    folds[
        np.flatnonzero(is_labelled)[np.argsort(targets[is_labelled], kind="stable")]
    ] = (np.arange(is_labelled.sum()) % _FOLDS)
    models = []
    held_out_logits = np.zeros((len(targets), 1))
    for fold in range(_FOLDS):
        train_mask = ~np.isnan(targets) & (folds != fold)
        models.append(
            Logistic.fit(
                features[train_mask],
                targets[train_mask],
                sample_weight[train_mask],
                _RIDGE,
            )
        )
        held_out_logits[folds == fold, 0] = models[-1].logits(features[folds == fold])
    mean_model = Logistic(
        np.mean([model.weights for model in models], axis=0),
        np.mean([model.bias for model in models]),
    )
    calibration = Logistic.calibration(
        held_out_logits[is_labelled], targets[is_labelled]
    )
    return mean_model.then(calibration), calibration.logits(
        held_out_logits[is_labelled]
    )


def _page_metadata(metadata: Sequence[str]) -> tuple[Column, Column]:
    """Return a page's numeric layout features and a hash bucket for each of its categorical values."""
    n_bytes = zeroifnull(octet_length("text"))
    n_lines = n_bytes - zeroifnull(octet_length(replace("text", lit("\n")))) + 1
    buckets = [
        pmod(xxhash64(lit(name), col(name).cast("string")), lit(_CATEGORY_SLOTS))
        for name in metadata
    ]
    return array(log1p(n_bytes), log(n_lines), log1p(n_bytes / n_lines)), array(
        *buckets
    ).cast("array<int>")


def _content_metrics(texts: pa.Array) -> np.ndarray:
    """Return one row per text with character-class proportions, word-length statistics and repetition metrics."""
    words = Words.of(texts, WHITESPACE_DELIMITED)
    text = words.text
    hashes = words.hashes
    lengths = words.ends - words.starts
    classes = np.frombuffer(text.values.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    n_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        text.owners * n_classes + classes, minlength=len(text) * n_classes
    ).reshape(-1, n_classes)
    n_words = np.maximum(hashes.sizes, 1)
    trigrams = shingles(hashes, 3)
    word_repeats = _count_token_repeats(hashes)
    return np.column_stack(
        [
            np.sqrt(class_counts / text.sizes[:, None]),
            np.log1p(hashes.reduce(np.add, lengths) / n_words),
            hashes.reduce(np.add, lengths == 1) / n_words,
            hashes.reduce(np.add, (lengths == 2) | (lengths == 3)) / n_words,
            hashes.reduce(np.maximum, word_repeats) / n_words,
            np.sqrt(hashes.reduce(np.add, word_repeats)) / n_words,
            trigrams.reduce(np.add, _count_token_repeats(trigrams) > 0)
            / np.maximum(trigrams.sizes, 1),
        ]
    )


def _count_token_repeats(tokens: Ragged) -> np.ndarray:
    """Count the other occurrences of each token in its row."""
    codes, _ = pd.factorize(combine(tokens.owners, tokens.values))
    return np.bincount(codes)[codes] - 1


def _knots(metrics: np.ndarray) -> np.ndarray:
    return (
        np.quantile(metrics, _KNOT_QUANTILES, axis=0)
        if len(metrics)
        else np.zeros((1, 1))
    )


def _sort_batch(metrics: pa.Table) -> pa.RecordBatch:
    columns = [
        column.combine_chunks() for column in metrics.sort_by("fingerprint").columns
    ]
    return pa.record_batch(columns, schema=metrics.schema)


def _build_features(
    metrics: pa.RecordBatch, knots: tuple[np.ndarray, np.ndarray]
) -> list[np.ndarray]:
    content = _to_matrix(metrics["content"])
    layout = _to_matrix(metrics["layout"])
    return _view_features(
        content, layout, Ragged.from_arrow(metrics["categories"]), knots
    )


def _view_features(
    content: np.ndarray,
    layout: np.ndarray,
    categories: Ragged,
    knots: tuple[np.ndarray, np.ndarray],
) -> list[np.ndarray]:
    multi_hot = np.zeros((len(categories), _CATEGORY_SLOTS))
    multi_hot[categories.owners, categories.values] = 1
    return [
        _piecewise_linear_basis(content, knots[0]),
        np.hstack([_piecewise_linear_basis(layout, knots[1]), multi_hot]),
    ]


def _piecewise_linear_basis(metrics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each metric as 0-to-1 ramps between adjacent knots, so a linear model can change slope at each knot."""
    widths = np.diff(knots, axis=0)
    ramps = np.clip(
        (metrics[:, None, :] - knots[:-1]) / np.where(widths > 0, widths, np.inf), 0, 1
    )
    return ramps.reshape(len(metrics), widths.size)


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return (
        lists.flatten().to_numpy().reshape(len(lists), -1)
        if len(lists)
        else np.zeros((0, 1))
    )
