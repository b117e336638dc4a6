"""Alert status reporting for the locations on each deployment's list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.ingest.locations import get_first_geocode_matches, explode_location_lists
from meteolake.ingest.responses import RESPONSE_ORDER, accepted, validate_responses
from meteolake.operators.balance import lookup_join
from meteolake.operators.keyed import max_row_per_key
from meteolake.rules import ALERT_MEASURES, DEFAULT_THRESHOLDS, Thresholds
from meteolake.sources.scratch import materialise_all, tidy
from meteolake.sources.tables import AtomicTableSet
from meteolake.warehouse.newest import get_current_values
from meteolake.warehouse.star import StarSchema


@tidy()
def publish_deployment_alerts(
    folder: str,
    star: StarSchema,
    location_lists: DataFrame,
    geocode_responses: DataFrame,
    weather_responses: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish and return one row per list and distinct location name, with its `city_id`, `state` and `alerts`.

    Each name is geocoded, then mapped to a city by the latest valid weather response for its coordinates. The state is
    `unresolved` if that fails, `no_data` if the city has none of the alert measures, and otherwise `alert` or `clear`.
    """
    valid_responses = accepted(validate_responses(weather_responses)).select(
        "lat", "lon", "city_id", *RESPONSE_ORDER
    )
    locations, cities, alert_states = materialise_all(
        places=get_first_geocode_matches(geocode_responses).select(
            "city", "lat", "lon"
        ),
        cities=max_row_per_key(valid_responses, ["lat", "lon"], RESPONSE_ORDER).drop(
            *RESPONSE_ORDER
        ),
        states=_get_city_alert_states(star, thresholds),
    )
    entries = (
        explode_location_lists(location_lists).select("list_id", "city").distinct()
    )
    resolved = lookup_join(
        lookup_join(entries, locations, ["city"], "left"),
        cities,
        ["lat", "lon"],
        "left",
    )
    fallback_state = F.when(F.col("city_id").isNull(), "unresolved").otherwise(
        "no_data"
    )
    report = lookup_join(resolved, alert_states, ["city_id"], "left").select(
        "list_id",
        "city",
        "city_id",
        F.coalesce("state", fallback_state).alias("state"),
        "alerts",
    )
    return AtomicTableSet(report.sparkSession, folder).publish(
        {"places": report.fillna({"alerts": ""})}
    )["places"]


def _get_city_alert_states(star: StarSchema, thresholds: Thresholds) -> DataFrame:
    """Return `state` and `alerts` per `city_id` with a non-null alert measure. Cities sharing a name are not merged."""
    current_values = get_current_values(
        star.readings(), ALERT_MEASURES, by="city_id"
    ).dropna(how="all", subset=ALERT_MEASURES)
    alerts = F.concat_ws(
        ",",
        *[F.when(thresholds.breached(measure), measure) for measure in ALERT_MEASURES]
    )
    state = F.when(alerts == "", "clear").otherwise("alert")
    return current_values.select(
        "city_id", state.alias("state"), alerts.alias("alerts")
    )
