from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.models import climate, queries, temperature, visibility
from meteolake.models.evaluation import read_metrics
from meteolake.sources.dataset import read_table
from meteolake.warehouse.star import read_facts
from tests.comparing import assert_same_rows, rows, run_sql
from tests.samples import at, make_fact, write_dataset

CITY_HOURS_SQL = """
    WITH hours AS (
        SELECT city_id, date_trunc('hour', reading_time) AS hour_start, avg(temperature) AS temperature,
            min(visibility) < 3000 AS low
        FROM facts WHERE city_id NOT NULL GROUP BY ALL
    )
    SELECT now.city_id, now.hour_start, {columns} FROM hours AS now
    LEFT JOIN hours AS later ON later.city_id = now.city_id AND later.hour_start = now.hour_start + INTERVAL 6 HOURS
    WHERE now.hour_start >= '{start}' {condition}
"""


def expected_hours(
    data_dir, columns: str, condition: str = "", start: datetime = datetime(2024, 3, 8)
) -> list[tuple]:
    return run_sql(
        data_dir,
        CITY_HOURS_SQL.format(columns=columns, condition=condition, start=start),
    )


@pytest.fixture(scope="module")
def sample(spark, data_root):
    data_dir = data_root / "sf0.01"
    return (
        data_dir,
        read_facts(spark, data_dir),
        read_table(spark, data_dir, "dim_city"),
    )


def test_temperature_forecast_beats_persistence_baseline_on_holdout(
    spark, sample, root
):
    data_dir, facts, cities = sample
    forecasts = temperature.backtest(facts, cities, root)
    expected = expected_hours(
        data_dir, "now.temperature, later.temperature", "AND now.temperature NOT NULL"
    )
    assert_same_rows(rows(forecasts.drop("predicted")), expected)

    forecasts_pdf = forecasts.toPandas()
    mae, baseline_mae = (
        (forecasts_pdf[name] - forecasts_pdf.actual).abs().mean()
        for name in ("predicted", "temperature")
    )
    assert np.isfinite(forecasts_pdf.predicted).all()
    assert mae < 0.5 * baseline_mae
    expected_metrics = {
        "tested": forecasts_pdf.actual.count(),
        "error": mae,
        "no_change_error": baseline_mae,
    }
    assert read_metrics(spark, root) == pytest.approx(expected_metrics)


def test_visibility_forecast_exceeds_auc_threshold_on_holdout(spark, sample, root):
    data_dir, facts, cities = sample
    forecasts = visibility.backtest(facts, cities, root)
    assert_same_rows(
        rows(forecasts.drop("probability")), expected_hours(data_dir, "later.low")
    )

    predictions = rows(forecasts, "actual", "probability")
    positive_scores, negative_scores = (
        np.array([score for actual, score in predictions if actual is label])
        for label in (True, False)
    )
    auc = np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    assert all(0 <= score <= 1 for _, score in predictions)
    assert auc > 0.88
    assert read_metrics(spark, root) == pytest.approx(
        {
            "low": len(positive_scores),
            "clear": len(negative_scores),
            "area_under_roc": auc,
        },
        abs=0.01,
    )


@pytest.mark.parametrize("model", [temperature, visibility])
def test_forecast_does_not_leak_future_readings(spark, awkward_dir, tmp_path, model):
    facts = read_facts(spark, awkward_dir)
    cities = read_table(spark, awkward_dir, "dim_city")
    full_forecasts = model.backtest(facts, cities, str(tmp_path / "whole"), at(30))
    truncated_forecasts = model.backtest(
        facts.where(f"reading_time < '{at(33)}'"), cities, str(tmp_path / "cut"), at(30)
    )
    assert truncated_forecasts.count() > 5
    assert_same_rows(
        rows(truncated_forecasts.drop("actual")),
        rows(full_forecasts.where(f"hour_start < '{at(33)}'").drop("actual")),
    )


@pytest.mark.parametrize(
    "hours", [[], [0, 6], [-100, -94, 0]], ids=["no rows", "no history", "one example"]
)
def test_forecasts_handle_little_or_no_training_data(spark, tmp_path, hours):
    facts = [make_fact(1, at(hour), temperature=5.0, visibility=9000) for hour in hours]
    data_dir = write_dataset(tmp_path, fact_weather_readings=facts)
    holdout_count = sum(hour >= 0 for hour in hours)
    assert (
        rows(queries.temperature_forecast(spark, data_dir), "predicted")
        == [(5.0,)] * holdout_count
    )
    assert (
        queries.low_visibility_forecast(spark, data_dir)
        .where("probability BETWEEN 0 AND 0.5")
        .count()
        == holdout_count
    )


def test_climate_clusters_are_compact_and_assign_cities_to_nearest_centroid(
    spark, sample
):
    data_dir, *_ = sample
    clusters = queries.climate_clusters(spark, data_dir)
    city_means_sql = """
        SELECT city_id, avg(temperature), avg(humidity), avg(wind_speed), avg(cloud_coverage) FROM facts GROUP BY ALL
    """
    assert_same_rows(
        rows(clusters.drop("cluster")),
        [row for row in run_sql(data_dir, city_means_sql) if None not in row],
    )

    clusters_pdf = clusters.toPandas()
    profiles = clusters_pdf[list(climate.PROFILE_COLUMNS.values())]
    scaled_features = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = scaled_features.groupby(clusters_pdf.cluster).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster).all()
    assert squared_distances.min(axis=1).sum() < 0.35 * scaled_features.size


def test_saved_model_assigns_new_cities_to_clusters(spark, root):
    def make_profiles(*temperatures):
        df = spark.createDataFrame(
            [(value,) for value in temperatures], "avg_temp double"
        )
        return df.withColumns(
            dict.fromkeys(["avg_humidity", "avg_wind", "avg_cloud"], F.lit(1.0))
        )

    climate.train(make_profiles(0.0, 1.0, 30.0, 31.0), root, types=2)
    assignments = climate.assign(make_profiles(0.0, 5.0, 25.0, 31.0), root)
    cold, new_cold, new_hot, hot = (
        cluster for _, cluster in rows(assignments, "avg_temp", "cluster")
    )
    assert cold == new_cold != new_hot == hot


@pytest.mark.parametrize("cities", [0, 1])
def test_cluster_count_does_not_exceed_city_count(spark, tmp_path, cities):
    facts = [
        make_fact(temperature=1.0, humidity=2, wind_speed=3.0, cloud_coverage=4)
    ] * cities
    data_dir = write_dataset(tmp_path, fact_weather_readings=facts)
    assert rows(queries.climate_clusters(spark, data_dir), "cluster") == [(0,)] * cities
