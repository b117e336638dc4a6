"""Queries that train and apply models on a data folder's warehouse tables. Models are saved to scratch space."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.models import climate, temperature, visibility
from meteolake.models.evaluation import TEST_START
from meteolake.models.gusts import impute_gusts
from meteolake.sources.dataset import read_table
from meteolake.sources.scratch import materialise, scratch_folder
from meteolake.warehouse.star import read_facts


def temperature_forecast(
    spark: SparkSession, data_dir: str, test_start: datetime = TEST_START
) -> DataFrame:
    """Train a model of each city's temperature six hours ahead, and return its forecasts for the test period."""
    facts = read_facts(spark, data_dir)
    cities = read_table(spark, data_dir, "dim_city")
    return temperature.backtest(
        facts, cities, scratch_folder(spark, "temperature-model"), test_start
    )


def low_visibility_forecast(
    spark: SparkSession, data_dir: str, test_start: datetime = TEST_START
) -> DataFrame:
    """Train a model of low-visibility risk six hours ahead, and return its forecasts for the test period."""
    facts = read_facts(spark, data_dir)
    cities = read_table(spark, data_dir, "dim_city")
    return visibility.backtest(
        facts, cities, scratch_folder(spark, "visibility-model"), test_start
    )


def gust_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing gusts from wind speed with a per-city linear regression."""
    return impute_gusts(read_facts(spark, data_dir))


def climate_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = climate.NUM_CLIMATE_CLUSTERS
) -> DataFrame:
    """Cluster cities with similar weather, so that operations can plan for a few climate types."""
    profiles = materialise(climate.profiles(read_facts(spark, data_dir)), "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(None).cast("int"))
    model_path = scratch_folder(spark, "climate-model")
    climate.train(profiles, model_path, num_clusters)
    return climate.assign(profiles, model_path)
