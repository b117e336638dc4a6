"""The low-quality texts here are deliberately corrupted for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.llm import svm
from meteolake.llm.quality import log_count_ratios, score_quality, train_quality_model
from tests.comparing import rows
from tests.llm.texts import corpus, prose

TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: f"{text.split()[0]} " * 50,
    lambda text: f"cheap pills {text}",
]


def test_classifies_held_out_documents_accurately(spark):
    texts = [prose(seed, 20 + seed % 30) for seed in range(900)]
    docs_df = corpus(
        spark,
        [
            text if i % 4 else TEXT_CORRUPTIONS[i % 3](text)
            for i, text in enumerate(texts)
        ],
    )
    labelled_df = docs_df.withColumn(
        "quality", F.when(F.col("doc_id") < 700, F.least(F.col("doc_id") % 4, F.lit(1)))
    )
    scored_df = score_quality(
        labelled_df.filter("quality IS NULL"),
        train_quality_model(labelled_df, max_fitted_rows=500),
    )
    correct = [
        (score >= 0.5) == (doc_id % 4 > 0)
        for doc_id, score in rows(scored_df, "doc_id", "score")
    ]
    assert len(correct) == 200 and sum(correct) >= 196


def test_byte_limit_shrinks_training_sample_without_changing_count_ratios(spark):
    texts = [prose(seed, 400)[:1000] for seed in range(30)]
    labelled_df = corpus(spark, texts).withColumn("quality", F.col("doc_id") % 2)
    limits = [{"max_fitted_bytes": 9500}, {"max_fitted_rows": 10}, {}]
    byte_limited, row_limited, full_model = (
        train_quality_model(labelled_df, **limit) for limit in limits
    )
    assert np.array_equal(
        byte_limited.weights, row_limited.weights
    ) and not np.array_equal(byte_limited.weights, full_model.weights)
    assert np.array_equal(byte_limited.ratios, full_model.ratios)


def test_score_is_one_half_without_valid_labels(spark):
    docs_df = corpus(spark, [None, prose(1)]).withColumn("quality", F.lit(7))
    assert rows(score_quality(docs_df, train_quality_model(docs_df)), "score") == [
        (0.5,),
        (0.5,),
    ]


def test_log_count_ratio_favours_class_with_higher_feature_frequency():
    # Three features over 19 bad and 59 good documents: more frequent in bad, equally frequent, and too rare to use.
    assert log_count_ratios(
        np.array([[9.5, 10, 3, 19], [1.5, 30, 0, 59]])
    ) == pytest.approx([np.log(0.1), 0, 0])


def test_fitted_weights_minimise_svm_objective(monkeypatch):
    monkeypatch.setattr(svm, "MAX_EPOCHS", 5000)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 3))
    labels = np.sign(points @ [1, -2, 0] + rng.normal(size=60))

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + 0.5
            * np.maximum(1 - labels * (points @ weights[:3] + weights[3]), 0).sum()
        )

    fitted = np.append(
        *svm.dual_coordinate_descent(
            [(np.arange(3), point) for point in points], labels, 3, 0.5, 1e-8
        )
    )
    assert all(
        objective(fitted + step) > objective(fitted) - 1e-7
        for step in rng.normal(0, 1e-3, (200, 4))
    )


def test_platt_scaling_recovers_sigmoid_parameters():
    rng = np.random.default_rng(2)
    margins = rng.normal(size=20_000)
    labels = np.where(rng.random(20_000) < svm.sigmoid(4 * margins - 1), 1, -1)
    assert svm.platt_scaling(margins, labels) == pytest.approx((4, -1), abs=0.15)
