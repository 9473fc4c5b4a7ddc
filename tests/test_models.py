"""Evaluate models on data after their training cutoff and check that none of it leaks into training."""

from datetime import UTC, datetime

import pytest

from docketbell.plans.models.delivery import predict_failed_delivery
from docketbell.plans.models.replies import classify_replies
from docketbell.plans.models.saved import TRAINING_CUTOFF
from docketbell.plans.models.volume import FORECAST_START, forecast_hearing_volume
from tests.support import assert_same_rows, rows, run_sql, write_tables


def test_forecast_beats_trailing_mean_baseline(spark, medium_dir):
    sql = "SELECT room_code, start_at::DATE, count(*) FROM hearings JOIN sessions USING (session_id) GROUP BY ALL"
    actual = {(room, day): count for room, day, count in rows(run_sql(sql, medium_dir))}
    means = {room: 0 for room, day in actual if day < FORECAST_START}
    for (room, day), count in actual.items():
        if 1 <= (FORECAST_START - day).days <= 28:
            means[room] += count / 28

    forecast = rows(forecast_hearing_volume(spark, medium_dir))
    assert len({row[:2] for row in forecast}) == len(forecast) == 28 * len(means)
    error = sum(
        abs(actual.get((room, day), 0) - predicted) for room, day, predicted in forecast
    )
    assert error <= 0.8 * sum(
        abs(actual.get((room, day), 0) - means[room]) for room, day, _ in forecast
    )


def test_forecast_ignores_post_cutoff_hearings(spark, awkward, awkward_dir, tmp_path):
    history = [
        hearing for hearing in awkward["hearings"] if hearing[4].date() < FORECAST_START
    ]
    forecast = rows(forecast_hearing_volume(spark, awkward_dir))
    assert forecast and all(0 <= predicted < 1000 for *_, predicted in forecast)
    assert_same_rows(
        forecast_hearing_volume(
            spark, write_tables(tmp_path, **awkward | {"hearings": history})
        ),
        forecast,
    )


def test_delivery_model_meets_auc_threshold_and_matches_after_reload(
    spark, medium_dir, out_dir
):
    sql = """
        SELECT message_id, bool_and(event_kind = 'failed') FROM message_events
        WHERE event_kind IN ('failed', 'delivered') GROUP BY ALL
    """
    failure_labels = dict(rows(run_sql(sql, medium_dir)))
    scores = rows(predict_failed_delivery(spark, medium_dir, out_dir=out_dir))
    positives, negatives = (
        [score for key, score in scores if failure_labels.get(key) is label]
        for label in (True, False)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
    assert len(positives) >= 50 and auc >= 0.7
    assert_same_rows(
        predict_failed_delivery(spark, medium_dir, out_dir=out_dir, retrain=False),
        scores,
    )


def test_delivery_model_ignores_post_cutoff_outcomes(
    spark, awkward, awkward_dir, tmp_path
):
    known_events = [
        event
        for event in awkward["message_events"]
        if event[2] == "queued" or event[4] < TRAINING_CUTOFF
    ]
    scores = dict(rows(predict_failed_delivery(spark, awkward_dir)))
    leakage_free_scores = predict_failed_delivery(
        spark, write_tables(tmp_path, **awkward | {"message_events": known_events})
    )
    assert scores and all(0 <= score <= 1 for score in scores.values())
    assert dict(rows(leakage_free_scores)) == pytest.approx(scores, abs=1e-8)


def test_reply_classifier_meets_accuracy_threshold_and_matches_after_reload(
    spark, medium_dir, out_dir
):
    sql = f"""
        SELECT DISTINCT event_id, intent FROM message_events
        WHERE intent IS NOT NULL AND occurred_at >= '{TRAINING_CUTOFF}'
    """
    holdout = rows(run_sql(sql, medium_dir))
    predicted = rows(classify_replies(spark, medium_dir, out_dir=out_dir))
    assert len(holdout) >= 50 and len(set(holdout) & set(predicted)) >= 0.8 * len(
        holdout
    )
    assert_same_rows(
        classify_replies(spark, medium_dir, out_dir=out_dir, retrain=False), predicted
    )


def test_reply_classifier_ignores_post_cutoff_labels_duplicates_and_casing(
    spark, awkward, awkward_dir, tmp_path
):
    replies = {event for event in awkward["message_events"] if event[2] == "reply"}
    altered = [
        (*e[:9], (e[9] or "").swapcase(), e[10] if e[4] < TRAINING_CUTOFF else "leaked")
        for e in replies
    ]
    predicted = rows(classify_replies(spark, awkward_dir))
    assert len(predicted) == len(replies)
    assert_same_rows(
        classify_replies(spark, write_tables(tmp_path, message_events=altered)),
        predicted,
    )


@pytest.mark.parametrize("label", [None, "confirm"])
def test_models_handle_minimal_training_data(spark, tmp_path, label):
    before = datetime(2024, 2, 1, tzinfo=UTC)
    after = datetime(2024, 3, 1, tzinfo=UTC)
    # Synthetic events.
    events = [
        (1, 1, "reply", "+12025550100", before, before, None, None, None, "yes", label),
        (
            2,
            2,
            "reply",
            "+12025550100",
            after,
            after,
            None,
            None,
            None,
            None,
            "question",
        ),
        (3, 3, "queued", "+12025550100", after, after, None, None, None, None, None),
    ]
    data_dir = write_tables(tmp_path, message_events=events)
    assert_same_rows(classify_replies(spark, data_dir), [(1, label), (2, label)])
    assert rows(predict_failed_delivery(spark, data_dir)) == [(3, 0.5)]
