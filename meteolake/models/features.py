"""Point-in-time forecast features for each city, as of the end of each hour.

Windows run over one row per city and hour, so a city's poll rate does not affect their size. All are backward-looking
except for `value_at_horizon`, which provides the label.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meteolake.functions.times import HOUR
from meteolake.operators.balance import broadcast_if_small

HORIZON_HOURS = 6

_DAY_HOURS = 24
_WEEK_HOURS = 7 * _DAY_HOURS


def _hour_range_window(start: int, end: int, *partition_cols: Column) -> WindowSpec:
    return (
        Window.partitionBy("city_id", *partition_cols)
        .orderBy("hour")
        .rangeBetween(start, end)
    )


def value_at_horizon(measure: str) -> Column:
    """Return the value of `measure` exactly `HORIZON_HOURS` after each city-hour."""
    return F.max(measure).over(_hour_range_window(HORIZON_HOURS, HORIZON_HOURS))


def with_rolling_means(city_hours: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add rolling means of each measure to city-hours.

    `<measure>_day` and `<measure>_week` cover the trailing day and week. `<measure>_usual` and `<measure>_usual_ahead`
    cover the trailing week at the current hour of day and the target's hour of day, respectively.
    """
    target_lag_offset = HORIZON_HOURS - _DAY_HOURS
    same_hour_window = _hour_range_window(
        -_WEEK_HOURS + 1, 0, F.pmod("hour", F.lit(_DAY_HOURS))
    )
    daily_cols, weekly_cols = {}, {}
    for measure in measures:
        daily_cols[f"{measure}_day"] = F.avg(measure).over(
            _hour_range_window(-_DAY_HOURS + 1, 0)
        )
        daily_cols[f"{measure}_yesterday"] = F.max(measure).over(
            _hour_range_window(target_lag_offset, target_lag_offset)
        )
        weekly_cols[f"{measure}_week"] = F.avg(f"{measure}_day").over(same_hour_window)
        weekly_cols[f"{measure}_usual"] = F.avg(measure).over(same_hour_window)
        weekly_cols[f"{measure}_usual_ahead"] = F.avg(f"{measure}_yesterday").over(
            same_hour_window
        )
    return city_hours.withColumns(daily_cols).withColumns(weekly_cols)


def with_solar_time_features(city_hours: DataFrame, cities: DataFrame) -> DataFrame:
    """Add `sun_sin` and `sun_cos`, a cyclical encoding of local time of day (longitude, else UTC offset, else UTC)."""
    solar_offset = F.when(
        F.col("longitude").between(-180, 180), F.col("longitude") / 360 * _DAY_HOURS
    )
    offsets = cities.select(
        "city_id",
        F.coalesce(solar_offset, F.col("timezone_offset") / HOUR.seconds).alias(
            "ahead"
        ),
    )
    angle = (F.col("hour") + F.coalesce("ahead", F.lit(0.0))) * (
        2 * math.pi / _DAY_HOURS
    )
    with_offsets = city_hours.join(broadcast_if_small(offsets), "city_id", "left")
    return with_offsets.withColumns(
        {"sun_sin": F.sin(angle), "sun_cos": F.cos(angle)}
    ).drop("ahead")


def feature_array(features: Sequence[Column]) -> Column:
    """Assemble features into an array column. Nulls are filled with 0, so 0 must be neutral for every feature."""
    return F.array(
        [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    ).alias("features")
