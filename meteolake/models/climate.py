"""K-means clustering of cities into climate types."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.session import run_concurrently

NUM_CLIMATE_CLUSTERS = 5

# Maps each measure to the city profile column that holds its mean.
PROFILE_COLUMNS = {
    "temperature": "avg_temp",
    "humidity": "avg_humidity",
    "wind_speed": "avg_wind",
    "cloud_coverage": "avg_cloud",
}


def profiles(facts: DataFrame) -> DataFrame:
    """Compute each city's climate profile, dropping cities that lack any of the four means."""
    return (
        facts.groupBy("city_id")
        .agg(*[F.avg(measure).alias(name) for measure, name in PROFILE_COLUMNS.items()])
        .dropna()
    )


def train(
    city_profiles: DataFrame,
    model_path: str,
    types: int = NUM_CLIMATE_CLUSTERS,
    num_runs: int = 3,
) -> None:
    """Fit at most `types` clusters to standardised profiles, and save the scaler and model to a new folder.

    K-means can reach a poor local optimum, so it is run to convergence from several seeds and the lowest-cost model
    is kept.
    """
    scaling_stages = [
        VectorAssembler(inputCols=list(PROFILE_COLUMNS.values()), outputCol="means"),
        StandardScaler(inputCol="means", outputCol="features", withMean=True),
    ]
    scaling_model = Pipeline(stages=scaling_stages).fit(city_profiles)
    scaled = scaling_model.transform(city_profiles)
    # The block solver fails when there are fewer distinct profiles than clusters.
    kmeans = partial(
        KMeans, k=types, tol=0, maxIter=300, solver="row", predictionCol="cluster"
    )
    models = run_concurrently(
        scaled.sparkSession,
        [partial(kmeans(seed=seed).fit, scaled) for seed in range(num_runs)],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    PipelineModel([*scaling_model.stages, best_model]).save(model_path)


def assign(city_profiles: DataFrame, model_path: str) -> DataFrame:
    """Add the `cluster` of the nearest saved centroid to each profile, including cities unseen in training."""
    return (
        PipelineModel.load(model_path)
        .transform(city_profiles)
        .select(*city_profiles.columns, "cluster")
    )
