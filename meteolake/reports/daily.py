"""Daily weather reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.times import local_time
from meteolake.operators.rows import explode_variants
from meteolake.rules import DEFAULT_THRESHOLDS, EXTREME_MEASURES, Thresholds, severity


def summarise_by_local_day(readings: DataFrame) -> DataFrame:
    """Aggregate readings by city and local date, including the most frequent weather description."""
    local_date = (
        local_time(F.col("reading_time"), F.col("timezone_offset"))
        .cast("date")
        .alias("local_date")
    )
    description_stats = (
        readings.filter(F.col("reading_time").isNotNull())
        .groupBy("city_id", local_date, "condition_desc")
        .agg(
            F.count("*").alias("readings"),
            F.sum("temperature").alias("temp_sum"),
            F.count("temperature").alias("temp_count"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
            F.max("wind_speed").alias("max_wind"),
            F.min("visibility").alias("min_visibility"),
        )
    )
    sort_key = F.when(
        F.col("condition_desc").isNotNull(),
        F.struct(-F.col("readings"), "condition_desc"),
    )
    return description_stats.groupBy("city_id", "local_date").agg(
        F.sum("readings").alias("readings"),
        F.try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("avg_temp"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.max("max_wind").alias("max_wind"),
        F.min("min_visibility").alias("min_visibility"),
        F.min(sort_key)["condition_desc"].alias("prevailing_desc"),
    )


def rollup_extremes_by_country_day(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Roll up extreme-weather counts by country and UTC date, with subtotals for each and a grand total.

    The `level` column identifies the aggregation level. Dates are rolled up within each city before aggregating
    across cities. Each city then appears at most once per group, so plain counts are exact distinct counts and the
    raw readings are aggregated only once.
    """
    city_days = readings.groupBy(
        "city_id", "country", F.col("reading_time").cast("date").alias("reading_date")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(thresholds.any_breached(EXTREME_MEASURES)).alias("extreme_readings"),
        F.sum("temperature").alias("temp_sum"),
        F.count("temperature").alias("temp_count"),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("readings", "extreme_readings", "temp_sum", "temp_count")
    ]
    city_keys = ["city_id", "country"]
    period_keys = ["all_days", "reading_date"]
    city_rollup = city_days.groupingSets(
        [[*city_keys, "reading_date"], city_keys], *city_keys, "reading_date"
    ).agg((F.grouping("reading_date") == 1).alias("all_days"), *sum_exprs)
    country_rollup = city_rollup.groupingSets(
        [[*period_keys, "country"], period_keys], *period_keys, "country"
    ).agg(
        (F.grouping("country") == 1).alias("all_countries"),
        F.count("*").alias("cities"),
        F.count_if(F.col("extreme_readings") > 0).alias("extreme_cities"),
        *sum_exprs,
    )
    all_days = F.col("all_days")
    all_countries = F.col("all_countries")
    level = (
        F.when(all_days & all_countries, "all")
        .when(all_days, "country")
        .when(all_countries, "day")
    )
    return country_rollup.select(
        level.otherwise("country_day").alias("level"),
        "country",
        "reading_date",
        "readings",
        "cities",
        "extreme_readings",
        "extreme_cities",
        F.try_divide("temp_sum", "temp_count").alias("avg_temp"),
    )


def rank_worst_cities(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` cities by worst value per UTC date and measure, with the time that value first occurred."""

    def aggregate_worst(measure: str) -> Column:
        value = F.col(measure).cast("double")
        candidate = F.struct(
            (-severity(measure, value)).alias("mildness"),
            "reading_time",
            value.alias("value"),
        )
        return F.min(F.when(value.isNotNull(), candidate)).alias(measure)

    group_keys = ["reading_date", "city_id", "city_name"]
    dated = readings.withColumn(
        "reading_date", F.col("reading_time").cast("date")
    ).dropna(subset="reading_time")
    per_measure = explode_variants(
        {"measure": F.lit(measure), "worst": F.col(measure)}
        for measure in EXTREME_MEASURES
    )
    candidates = (
        dated.groupBy(group_keys)
        .agg(*map(aggregate_worst, EXTREME_MEASURES))
        .select(*group_keys, per_measure)
    )

    # Spark also applies the `position` limit before the shuffle, so each map task emits at most `top_n` rows per group.
    window = Window.partitionBy("reading_date", "measure").orderBy(
        "worst.mildness", "city_id"
    )
    ranked = candidates.filter(F.col("worst").isNotNull()).withColumn(
        "position", F.row_number().over(window)
    )
    return ranked.filter(F.col("position") <= top_n).select(
        "reading_date",
        "measure",
        "position",
        "city_id",
        "city_name",
        "worst.value",
        "worst.reading_time",
    )
