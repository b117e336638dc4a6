"""Forecast evaluation on a held-out time period."""

import json
import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.times import HOUR, time_literal
from meteolake.models.features import HORIZON_HOURS
from meteolake.sources import files
from meteolake.sources.scratch import materialise

log = logging.getLogger(__name__)

# Default train/test cutoff: models are trained on earlier readings and tested on the rest.
TEST_START = datetime(2024, 3, 8)


def split(examples: DataFrame, test_start: datetime) -> tuple[DataFrame, DataFrame]:
    """Materialise a train/test split of city-hours, dropping training rows whose target leaks into the test period."""
    hour_start = F.col("hour_start")
    is_training = hour_start <= time_literal(test_start - (HORIZON_HOURS + 1) * HOUR)
    role = F.when(is_training, "training").when(
        hour_start >= time_literal(test_start), "test"
    )
    materialised = materialise(
        examples.withColumn("role", role).dropna(subset="role"),
        "examples",
        partition_by="role",
    )
    return materialised.filter(F.col("role") == "training"), materialised.filter(
        F.col("role") == "test"
    )


def save_metrics(spark: SparkSession, model_dir: str, metrics: dict) -> None:
    """Log a model's evaluation metrics and save them in `model_dir`."""
    log.info("Test of the model in %s: %s", model_dir, metrics)
    files.create_text_atomically(
        spark, f"{model_dir}/evaluation.json", json.dumps(metrics)
    )


def read_metrics(spark: SparkSession, model_dir: str) -> dict:
    """Read a model's saved evaluation metrics."""
    return json.loads(files.read_text(spark, f"{model_dir}/evaluation.json"))
