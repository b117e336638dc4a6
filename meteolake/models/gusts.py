"""Imputation of missing gusts by linear regression on wind speed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.operators.balance import lookup_join, materialise_unless_small

MIN_PAIRS_PER_CITY = 10


def _linear_fit(min_pairs: int = 0) -> Column:
    """Build a least-squares fit aggregate, which is null if there are too few pairs or wind speed is constant."""
    gust, speed = "wind_gust", "wind_speed"
    coefficients = F.struct(
        F.regr_intercept(gust, speed).alias("intercept"),
        F.regr_slope(gust, speed).alias("slope"),
    )
    return F.when(
        (F.count("*") >= min_pairs) & (F.min(speed) < F.max(speed)), coefficients
    )


def impute_gusts(facts: DataFrame, min_pairs: int = MIN_PAIRS_PER_CITY) -> DataFrame:
    """Impute missing gusts with a per-city regression, falling back to a global one if a city has too few pairs."""
    valid_readings = facts.filter(
        F.col("city_id").isNotNull() & (F.col("wind_speed") >= 0)
    )
    train_df = valid_readings.dropna(subset="wind_gust")
    city_fits = materialise_unless_small(
        train_df.groupBy("city_id").agg(_linear_fit(min_pairs).alias("city_line")),
        "gust-lines",
    )

    missing_gusts = valid_readings.filter(F.col("wind_gust").isNull()).select(
        "reading_id", "city_id", "wind_speed"
    )
    with_coefficients = lookup_join(
        missing_gusts, city_fits, ["city_id"], "left"
    ).select(
        *missing_gusts.columns,
        F.when(F.col("city_line").isNull(), "global").otherwise("city").alias("model"),
        F.coalesce("city_line", train_df.agg(_linear_fit()).scalar()).alias("line"),
    )
    estimate = F.col("line.intercept") + F.col("line.slope") * F.col("wind_speed")
    return with_coefficients.select(
        *missing_gusts.columns, "model", "line.*", estimate.alias("imputed_gust")
    )
