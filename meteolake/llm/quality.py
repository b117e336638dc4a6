"""Score text quality with a Naive Bayes support vector machine (NBSVM; Wang and Manning, 2012).

Each binary n-gram feature is scaled by its log-count ratio between good and bad documents, and a linear model with
hinge loss is fitted to the scaled features.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.chunks import (
    Columns,
    map_batches,
    sum_over_batches,
    with_computed_columns,
)
from meteolake.llm.corpus import sanitise_text
from meteolake.llm.quality_features import (
    FAMILY_OFFSETS,
    NUM_FEATURES,
    extract_binary_features,
)
from meteolake.llm.ragged import from_flat_bytes, lengths_to_offsets
from meteolake.llm.svm import Example, dual_coordinate_descent, platt_scaling, sigmoid
from meteolake.operators.balance import repartition_if_small
from meteolake.sources.scratch import materialise, tidy

# Minimum document frequency. Ratios of rarer features would mostly leak their documents' labels and cause overfitting.
MIN_DOCUMENTS = 4

# Target norm of each feature family per text, so that the many word features do not dominate the few shape features.
_FAMILY_NORMS = np.array([0.5, 1.0, 0.5])


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count `ratios`, plus the `weights` and `bias` that predict the log-odds of good quality."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def train_quality_model(
    labelled_documents: DataFrame,
    max_fitted_rows: int = 10_000,
    cost: float = 0.1,
    max_fitted_bytes: int = 128 * 2**20,
) -> QualityModel:
    """Train on each row's full `text` and its `quality` label (1 or 0). Rows with a null or other label are dropped.

    The ratios are computed over all rows. The SVM is fitted in a single task on a deduplicated, hash-based sample of at
    most `max_fitted_rows` examples, cut off once their texts reach `max_fitted_bytes`. With no training rows every text
    scores 0.5, and with a single class all scores are biased towards it.
    """

    def accumulate_counts(acc: np.ndarray, texts: pa.Array, labels: pa.Array) -> None:
        text_ids, feature_ids = extract_binary_features(texts)
        np.add.at(
            acc.ravel(),
            labels.to_numpy()[text_ids] * (NUM_FEATURES + 1) + feature_ids,
            1.0,
        )
        acc[:, NUM_FEATURES] += np.bincount(labels, minlength=2)

    train_df = labelled_documents.filter(F.col("quality").isin(0, 1)).select(
        sanitise_text().alias("text"), F.col("quality").cast("int")
    )
    with tidy():
        train_df = train_df.withColumns(
            {"lot": F.xxhash64("text", "quality"), "bytes": F.octet_length("text")}
        )
        train_df = materialise(train_df, "labelled", compression="zstd")
        ratios = log_count_ratios(
            sum_over_batches(
                repartition_if_small(train_df).select("text", "quality"),
                accumulate_counts,
                (2, NUM_FEATURES + 1),
            )
        )
        weights, bias = _fit(
            _sample_training_rows(train_df, max_fitted_rows, max_fitted_bytes),
            ratios,
            cost,
        )
    return QualityModel(ratios, weights, bias)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's smoothed log-count ratio between good and bad documents.

    `counts` has one row per class (bad, good) with each feature's document frequency, followed by the class size.
    Smoothing is proportional to class size, so an unseen feature favours neither class.
    """
    doc_freqs = counts[:, :-1]
    class_sizes = counts[:, -1:] + 1
    log_prob_bad, log_prob_good = np.log(
        (doc_freqs + 2 * class_sizes / class_sizes.sum()) / class_sizes
    )
    return np.where(
        doc_freqs.sum(axis=0) >= MIN_DOCUMENTS, log_prob_good - log_prob_bad, 0
    ).astype(np.float32)


def scale_features(
    text_ids: np.ndarray, feature_ids: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Normalise each text's binary features to their family's target L2 norm, then multiply them by their ratios."""
    family_ids = np.searchsorted(FAMILY_OFFSETS, feature_ids, "right") - 1
    group_ids = text_ids * len(_FAMILY_NORMS) + family_ids
    return (
        ratios[feature_ids]
        * _FAMILY_NORMS[family_ids]
        / np.sqrt(np.bincount(group_ids))[group_ids]
    ).astype(np.float32)


def _sample_training_rows(
    train_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return the `lot`, `quality` and `features` of the distinct examples with the lowest sampling hashes (`lot`)."""

    def encode_features(texts: pa.Array) -> Columns:
        text_ids, feature_ids = extract_binary_features(texts)
        return [
            from_flat_bytes(
                feature_ids.view(np.uint8),
                4 * lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))),
            )
        ]

    candidates = (
        train_df.select("lot", "bytes")
        .distinct()
        .orderBy("lot")
        .limit(max_rows)
        .collect()
    )
    byte_offsets = lengths_to_offsets([row.bytes for row in candidates])
    max_hash = max(
        (
            row.lot
            for row, offset in zip(candidates, byte_offsets)
            if offset < max_bytes
        ),
        default=None,
    )
    sample_df = repartition_if_small(train_df).filter(F.col("lot") <= F.lit(max_hash))
    return (
        with_computed_columns(
            sample_df, [F.col("text")], encode_features, "features binary"
        )
        .drop("text")
        .dropDuplicates(["lot"])
    )


def _fit(
    sample_df: DataFrame, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    def fit_partition(batches: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        rows = sorted(
            row
            for columns in batches
            for row in zip(*(column.to_pylist() for column in columns))
        )
        feature_ids_by_row = [
            np.frombuffer(features, np.int32) for _, _, features in rows
        ]
        examples = [
            (
                feature_ids,
                scale_features(np.zeros_like(feature_ids), feature_ids, ratios),
            )
            for feature_ids in feature_ids_by_row
        ]
        weights, bias = _fit_calibrated_svm(
            examples, np.array([2 * label - 1 for _, label, _ in rows]), cost
        )
        yield [weights.astype(np.float32).tobytes()], [bias]

    single_partition_df = sample_df.select("lot", "quality", "features").repartition(1)
    model_rows = map_batches(
        single_partition_df, fit_partition, "weights binary, bias double"
    ).collect()
    weights, bias = model_rows[0] if model_rows else (bytes(4 * NUM_FEATURES), 0.0)
    return np.frombuffer(weights, np.float32), bias


def _fit_calibrated_svm(
    examples: list[Example], signed_labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit an SVM on all examples and calibrate it with Platt scaling on two-fold cross-validated margins."""
    margins = np.zeros(len(examples))
    for fold in (0, 1):
        weights, bias = dual_coordinate_descent(
            examples[fold::2], signed_labels[fold::2], NUM_FEATURES, cost
        )
        margins[1 - fold :: 2] = [
            weights[feature_ids] @ values + bias
            for feature_ids, values in examples[1 - fold :: 2]
        ]
    slope, intercept = platt_scaling(margins, signed_labels)
    weights, bias = dual_coordinate_descent(examples, signed_labels, NUM_FEATURES, cost)
    return slope * weights, slope * bias + intercept


def score_quality(
    documents: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that the full `text` is of good quality as `output_col`, overwriting it if present.

    Null text is scored like empty text, on length features alone. Rows are scored independently without a shuffle, so
    duplicate rows get identical scores and empty input returns no rows.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        model.ratios * model.weights
    )
    bias = model.bias

    def score_batch(texts: pa.Array) -> Columns:
        text_ids, feature_ids = extract_binary_features(texts)
        return [
            sigmoid(
                np.bincount(
                    text_ids,
                    scale_features(text_ids, feature_ids, broadcast_weights.value),
                    len(texts),
                )
                + bias
            )
        ]

    return with_computed_columns(
        repartition_if_small(documents),
        [sanitise_text()],
        score_batch,
        f"`{output_col}` double",
    )
