"""Persist fitted models for reuse in later runs."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.ml import PipelineModel

# One week before the extract date, so the last week of the gateway log is held out for evaluation.
TRAINING_CUTOFF = datetime(2024, 2, 27, tzinfo=UTC)


def fit_or_load(
    model_dir: str, fit_fn: Callable[[], PipelineModel], retrain: bool
) -> PipelineModel:
    """Fit a model and save it to `model_dir`, or load the previously saved model if `retrain` is false."""
    if not retrain:
        return PipelineModel.load(model_dir)
    model = fit_fn()
    model.write().overwrite().save(model_dir)
    return model
