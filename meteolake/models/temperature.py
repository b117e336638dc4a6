"""Forecasting each city's temperature six hours ahead.

A single linear model covers all cities. It predicts the change from the current temperature, using the city's typical
change over the same hours of the day and its current deviations from its rolling means.
"""

import logging
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.models import features
from meteolake.models.evaluation import TEST_START, save_metrics, split
from meteolake.quality.faults import null_if_implausible
from meteolake.timeseries.observations import aggregate_by_city_hour

log = logging.getLogger(__name__)


def examples(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Build one example per city-hour with a `temperature`: its `features` and the `actual` value at the horizon."""
    city_hours = aggregate_by_city_hour(
        facts.dropna(subset="temperature"),
        temperature=F.avg("temperature"),
        sound=F.avg(null_if_implausible("temperature")),
    )
    labels = {
        "actual": features.value_at_horizon("temperature"),
        "change": features.value_at_horizon("sound") - F.col("sound"),
    }
    enriched = features.with_solar_time_features(
        features.with_rolling_means(city_hours.withColumns(labels), ["sound"]), cities
    )

    current_temp = F.col("sound")
    typical_change = F.col("sound_usual_ahead") - F.col("sound_usual")
    # Fall back to solar time when a city has too little history to estimate its diurnal cycle.
    diurnal = [
        typical_change,
        *(
            F.when(typical_change.isNull(), F.col(name))
            for name in ("sun_sin", "sun_cos")
        ),
    ]
    deviations = [
        F.col(f"sound_{suffix}") - current_temp for suffix in ("usual", "day", "week")
    ]
    baseline = F.coalesce(
        current_temp, "sound_usual", "sound_day", "temperature"
    ).alias("start")
    return enriched.select(
        "city_id",
        "hour_start",
        "temperature",
        *labels,
        baseline,
        features.feature_array([*diurnal, *deviations]),
    )


def train(train_df: DataFrame, model_path: str) -> None:
    """Fit the model to examples in a single pass, and save it to a new folder."""
    regression = LinearRegression(
        labelCol="change",
        predictionCol="expected_change",
        solver="normal",
        regParam=1e-3,
    )
    regression.fit(
        train_df.select("change", array_to_vector("features").alias("features"))
    ).save(model_path)


def score(rows: DataFrame, model_path: str) -> DataFrame:
    """Score examples with a saved model, adding the `predicted` temperature."""
    scored = LinearRegressionModel.load(model_path).transform(
        rows.withColumn("features", array_to_vector("features"))
    )
    return scored.withColumn("predicted", F.col("start") + F.col("expected_change"))


def evaluate(forecasts: DataFrame) -> dict:
    """Compute the mean absolute error of the model and of a persistence (no-change) baseline on labelled rows."""
    metrics = forecasts.agg(
        F.count("actual").alias("tested"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("error"),
        F.avg(F.abs(F.col("temperature") - F.col("actual"))).alias("no_change_error"),
    )
    return metrics.first().asDict()


def backtest(
    facts: DataFrame,
    cities: DataFrame,
    model_dir: str,
    test_start: datetime = TEST_START,
) -> DataFrame:
    """Train on the hours before `test_start` and forecast the rest. Saves `model` and `evaluation.json`."""
    train_df, test_df = split(examples(facts, cities), test_start)
    train_df = train_df.dropna(subset="change")
    if train_df.isEmpty():
        log.warning(
            "There is nothing to learn from before %s, so no change is forecast.",
            test_start,
        )
        forecasts = test_df.withColumn("predicted", F.col("start"))
    else:
        train(train_df, f"{model_dir}/model")
        forecasts = score(test_df, f"{model_dir}/model")
    save_metrics(facts.sparkSession, model_dir, evaluate(forecasts))
    return forecasts.select(
        "city_id", "hour_start", "temperature", "actual", "predicted"
    )
