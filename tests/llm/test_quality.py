import numpy as np
import pytest

from docketbell.llm.logistic import sigmoid
from docketbell.llm.quality import (
    CoTrainingSchedule,
    co_train,
    score_quality,
    train_quality_model,
)
from docketbell.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    collect_checked_results,
)
from tests.support import rows


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


def make_documents_df(spark, docs):
    return documents(
        spark,
        [(doc_id, text, None, "en") for doc_id, text in docs],
        ", source string, lang string",
    )


def combined(features, view_models, combiner):
    return sigmoid(
        combiner.logits(
            np.column_stack(
                [model.logits(x) for model, x in zip(view_models, features)]
            )
        )
    )


def test_co_training_generalises_beyond_labelled_examples():
    # Each view one-hot encodes one of 80 values that determine the class; the labelled examples cover only about half.
    rng = np.random.default_rng(16)
    y_true = np.arange(3000) % 2
    features = [np.eye(80)[2 * rng.integers(40, size=3000) + y_true] for _ in range(2)]
    labels = np.where(np.arange(3000) < 60, y_true, np.nan)

    def evaluate(rounds):
        *model, pseudo_label_counts = co_train(
            features, labels, CoTrainingSchedule(rounds, confidence=0.7, share=0.2)
        )
        return (
            np.mean((combined(features, *model) >= 0.5) == y_true),
            pseudo_label_counts,
        )

    (baseline_accuracy, baseline_counts), (co_trained_accuracy, pseudo_label_counts) = (
        evaluate(0),
        evaluate(3),
    )
    assert baseline_counts == [0, 0] and min(pseudo_label_counts) > 500
    assert baseline_accuracy < 0.92 and co_trained_accuracy > 0.99


def test_uninformative_view_produces_no_pseudo_labels_and_scores_stay_calibrated():
    rng = np.random.default_rng(17)
    features = [rng.standard_normal((8000, 3)), rng.standard_normal((8000, 20))]
    true_probs = sigmoid(3 * features[0][:, 0])
    labels = np.where(np.arange(8000) < 2000, rng.random(8000) < true_probs, np.nan)
    *model, (received_by_content, received_by_metadata) = co_train(
        features, labels, CoTrainingSchedule()
    )
    assert received_by_content == 0 < received_by_metadata
    assert np.abs(combined(features, *model) - true_probs).mean() < 0.03


def test_model_trained_on_bounded_sample_is_accurate_on_held_out_documents(
    spark, medium_dir
):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_labelled=150, max_unlabelled=400
    )
    held_out_df = score_quality(docs_df, model).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    label_pred_pairs = rows(held_out_df, "quality", "keep")
    assert (
        np.mean([quality == keep for quality, keep in label_pred_pairs]) > 0.97
        and 0 < sum(model.pseudo_labels) <= 800
    )


def test_rare_sources_are_learned_from_highest_confidence_unlabelled_documents(spark):
    generator = TextGenerator(19)
    clean_texts = [generator.prose(12) for _ in range(660)]
    # Synthetic spam.
    spam_texts = [f"{generator.phrase(2).upper()}!!! " * 30 for _ in range(60)]
    rare_sources = ["north", "south", "west"]
    pages = [(text, "common") for text in spam_texts + clean_texts] + [
        (spam_texts[0], source) for source in rare_sources
    ]
    docs_df = documents(
        spark, [(doc_id, *page) for doc_id, page in enumerate(pages)], ", source string"
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id >= 60)) for doc_id in range(120)]
    )
    model = train_quality_model(
        docs_df, labels_df, metadata=["source"], max_unlabelled=24
    )
    test_df = documents(
        spark,
        [(1, spam_texts[1], source) for source in (*rare_sources, "unseen")],
        ", source string",
    )
    scores = dict(
        collect_checked_results(
            score_quality(test_df, model), "source", "metadata_score"
        )
    )
    assert (
        all(scores[source] < scores["unseen"] for source in rare_sources)
        and max(model.pseudo_labels) <= 24
    )


def test_edge_case_rows_get_valid_scores(spark):
    generator = TextGenerator(18)
    clean_docs = [
        (doc_id, generator.prose(generator.rng.randint(3, 80))) for doc_id in range(80)
    ]
    # Synthetic spam.
    spam_docs = [
        (doc_id, f"{generator.phrase(2).upper()}!!! " * 30) for doc_id in range(80, 110)
    ]
    labels = [(doc_id, int(doc_id < 80)) for doc_id in range(110)] + [
        (0, 0),
        (9000, 1),
        (9004, None),
        (None, 0),
    ]
    docs_df = make_documents_df(spark, clean_docs + spam_docs + make_edge_case_rows())
    scored = score_quality(
        docs_df, train_quality_model(docs_df, make_labels_df(spark, labels))
    )
    scored = collect_checked_results(scored, "text", "quality_score", "keep")
    assert len(scored) == 110 + len(make_edge_case_rows()) and len(set(scored)) == len(
        {text for text, *_ in scored}
    )
    for text, score, keep in scored:
        assert 0 <= score <= 1 and keep == (score >= 0.5)
        assert score == 0 or text.strip()
        if len((text or "").split()) > 9:
            assert keep == ("!!!" not in text)


@pytest.mark.parametrize(
    "labels, keep", [([], True), ([(1, 1), (2, 1)], True), ([(1, 0), (2, 0)], False)]
)
def test_prediction_is_constant_when_a_class_is_missing(spark, labels, keep):
    docs_df = make_documents_df(
        spark, [(1, "some words"), (2, "other words here"), (3, "more")]
    )
    assert (
        collect_checked_results(
            score_quality(
                docs_df, train_quality_model(docs_df, make_labels_df(spark, labels))
            ),
            "keep",
        )
        == [(keep,)] * 3
    )


def test_model_trained_on_empty_input_keeps_all_documents(spark):
    model = train_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
    assert collect_checked_results(
        score_quality(make_documents_df(spark, [(1, "words")]), model), "quality_score"
    ) == [(0.5,)]


def test_job_scores_every_document(spark, small_dir):
    predictions = dict(rows(quality_scores(spark, small_dir), "doc_id", "keep"))
    labels = rows(read_table(spark, small_dir, "labels"), "doc_id", "quality")
    assert len(predictions) == read_table(spark, small_dir, "documents").count()
    assert (
        np.mean([predictions[doc_id] == quality for doc_id, quality in labels]) > 0.97
    )
