"""Forecasting the probability that a city's visibility is below the alert threshold six hours ahead.

Fog requires several conditions to coincide: high humidity, low wind and the early morning hours. The logistic
regression therefore uses pairwise interaction terms of these factors as well as each city's rolling means.
"""

import logging
from datetime import datetime
from itertools import combinations_with_replacement

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.models import features
from meteolake.models.evaluation import TEST_START, save_metrics, split
from meteolake.quality.faults import null_if_implausible
from meteolake.rules import DEFAULT_THRESHOLDS, Thresholds
from meteolake.timeseries.observations import aggregate_by_city_hour

log = logging.getLogger(__name__)

# A typical (centre, scale) for each input, so that it can be standardised without a pass over the data.
_SCALING_PARAMS = {
    "temperature": (15, 10),
    "humidity": (70, 20),
    "pressure": (1013, 8),
    "wind_speed": (5, 3),
    "cloud_coverage": (50, 30),
    "log_visibility": (9, 1),
    "low": (0, 1),
}
_ROLLING_MEAN_MEASURES = (
    "temperature",
    "humidity",
    "pressure",
    "wind_speed",
    "cloud_coverage",
)


def _scale_measure(measure: str, suffix: str | None = None) -> Column:
    """Standardise a measure, or its rolling mean named by `suffix`. Nulls fall back to the trailing day's mean."""
    centre, scale = _SCALING_PARAMS[measure]
    return (
        F.coalesce(f"{measure}_{suffix}" if suffix else measure, f"{measure}_day")
        - centre
    ) / scale


def examples(
    facts: DataFrame, cities: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build one example per city-hour: its `features` and an `actual` label for low visibility at the horizon."""
    city_hours = aggregate_by_city_hour(
        facts,
        **{
            measure: F.avg(null_if_implausible(measure))
            for measure in _ROLLING_MEAN_MEASURES
        },
        log_visibility=F.log1p(F.min(null_if_implausible("visibility"))),
        low=thresholds.breached("visibility", F.min("visibility")).cast("double"),
    )
    labelled = city_hours.withColumn("actual", features.value_at_horizon("low") == 1)
    enriched = features.with_solar_time_features(
        features.with_rolling_means(labelled, list(_SCALING_PARAMS)), cities
    )

    fog_factors = [
        F.col("sun_sin"),
        F.col("sun_cos"),
        _scale_measure("humidity", "day"),
    ]
    fog_factors += [
        _scale_measure(measure)
        for measure in ("wind_speed", "cloud_coverage", "pressure")
    ]
    covariates = [_scale_measure(measure) for measure in ("humidity", "log_visibility")]
    covariates += [
        _scale_measure(measure, "day")
        for measure in _SCALING_PARAMS
        if measure != "humidity"
    ]
    for suffix in ("week", "usual_ahead"):
        covariates += [
            _scale_measure(measure, suffix)
            for measure in ("humidity", "wind_speed", "low")
        ]
    interactions = [
        left * right for left, right in combinations_with_replacement(fog_factors, 2)
    ]
    return enriched.select(
        "city_id",
        "hour_start",
        "actual",
        features.feature_array([*fog_factors, *interactions, *covariates]),
    )


def train(train_df: DataFrame, model_path: str) -> None:
    """Fit the model to examples and save it to a new folder."""
    regression = LogisticRegression(
        family="binomial", probabilityCol="chances", regParam=1e-3, maxIter=20
    )
    labelled = train_df.withColumns(
        {
            "label": F.col("actual").cast("double"),
            "features": array_to_vector("features"),
        }
    )
    regression.fit(labelled).save(model_path)


def score(rows: DataFrame, model_path: str) -> DataFrame:
    """Score examples with a saved model, adding the `probability` of low visibility."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(rows.withColumn("features", array_to_vector("features")))
    return scored.withColumn("probability", vector_to_array("chances")[1])


def evaluate(forecasts: DataFrame) -> dict:
    """Count the hours labelled `low` and `clear`, and compute the ROC AUC if both classes are present."""
    labelled = forecasts.dropna(subset="actual").withColumn(
        "label", F.col("actual").cast("double")
    )
    counts = (
        labelled.agg(
            F.count_if("actual").alias("low"),
            F.count_if(~F.col("actual")).alias("clear"),
        )
        .first()
        .asDict()
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return {
        **counts,
        "area_under_roc": (
            evaluator.evaluate(labelled) if all(counts.values()) else None
        ),
    }


def backtest(
    facts: DataFrame,
    cities: DataFrame,
    model_dir: str,
    test_start: datetime = TEST_START,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Train on the hours before `test_start` and forecast the rest. Saves `model` and `evaluation.json`."""
    train_df, test_df = split(examples(facts, cities, thresholds), test_start)
    train_df = train_df.dropna(subset="actual")
    if train_df.isEmpty():
        log.warning(
            "There is nothing to learn from before %s, so even odds are forecast.",
            test_start,
        )
        forecasts = test_df.withColumn("probability", F.lit(0.5))
    else:
        train(train_df, f"{model_dir}/model")
        forecasts = score(test_df, f"{model_dir}/model")
    save_metrics(facts.sparkSession, model_dir, evaluate(forecasts))
    return forecasts.select("city_id", "hour_start", "actual", "probability")
