import io
import json
import urllib.error
import urllib.request
from datetime import timedelta
from urllib.parse import parse_qsl, urlsplit

import pytest

from meteolake.functions.times import utc_now
from meteolake.ingest.jobs import (
    INGEST_INPUTS,
    get_failure_log,
    route_responses,
    run_ingest,
    upsert_staging,
)
from meteolake.ingest.polling import (
    WeatherService,
    landed_geocodes,
    landed_weather,
    poll_locations,
)
from meteolake.ingest.responses import accepted, validate_responses, stamp
from meteolake.ingest.staging import staging_table
from meteolake.sources.web import Client, http_get
from tests.comparing import rows
from tests.samples import (
    EDGE_CASE_JSON,
    at,
    make_document,
    parse_json_exact,
    make_dataframe,
    geocode,
    response,
)


def merge(spark, root, *responses) -> dict[int, dict]:
    merged = upsert_staging(
        staging_table(spark, root),
        accepted(
            validate_responses(
                make_dataframe(spark, "weather_responses", list(responses))
            )
        ),
    )
    return {
        city_id: parse_json_exact(text) for city_id, text in rows(merged, "id", "doc")
    }


def test_merge_keeps_absent_keys_and_fully_replaces_present_keys(spark, root):
    merge(
        spark,
        root,
        response(
            make_document(1, visibility=900, wind={"speed": 1, "gust": 2}, name="Arvo"),
            at(1),
        ),
    )
    merged = merge(
        spark,
        root,
        response(make_document(1, at(-9), wind={"speed": 3}, name=None), at(2)),
    )
    updated_at = "2024-03-10T02:00:00.000000Z"
    assert merged == {
        1: {
            "id": 1,
            "visibility": 900,
            "wind": {"speed": 3},
            "name": None,
            "updatedAt": updated_at,
        }
    }


def test_late_arriving_response_overwrites_only_older_fields(spark, root):
    merge(
        spark,
        root,
        response(make_document(1, rain=1, name="first"), at(1)),
        response(make_document(1, name="third"), at(3)),
    )
    (merged,) = merge(
        spark, root, response(make_document(1, rain=2, name="second"), at(2))
    ).values()
    assert (merged["rain"], merged["name"]) == (2, "third")


def test_timestamping_and_merging_are_lossless(spark, root):
    expected = {
        **parse_json_exact(EDGE_CASE_JSON),
        "updatedAt": "2024-03-10T00:00:00.000000Z",
    }
    ((timestamped_doc,),) = rows(
        stamp(
            accepted(
                validate_responses(
                    make_dataframe(
                        spark, "weather_responses", [response(EDGE_CASE_JSON)]
                    )
                )
            )
        ),
        "doc",
    )
    assert parse_json_exact(timestamped_doc) == expected
    merge(spark, root, response(EDGE_CASE_JSON))
    assert merge(spark, root, response(make_document(1, name="Arvo"), at(-1))) == {
        1: {**expected, "name": "Arvo"}
    }


def test_ingest_logs_and_skips_failures_and_is_idempotent(spark, root):
    tables = (
        [{"list_id": 1, "city_list": "Arvo, Arvo, Empty, Unasked"}],
        [geocode("Arvo"), geocode("Empty", body="[]")],
        [
            response(make_document(1)),
            response("busy", status_code=429),
            response(make_document("x")),
            response(make_document(2), lat=9.0),
        ],
    )
    inputs = [
        make_dataframe(spark, name, records)
        for name, records in zip(INGEST_INPUTS, tables)
    ]
    assert rows(run_ingest(root, *inputs)) == [(1, 1)]
    first_run_rows = rows(staging_table(spark, root).read(), "id", "updated_at", "doc")
    run_ingest(root, *inputs)
    assert (
        rows(staging_table(spark, root).read(), "id", "updated_at", "doc")
        == first_run_rows
    )
    assert rows(get_failure_log(spark, root).read(), "stage", "reason", "city") == [
        ("fetch", "http_error", None),
        ("geocode", "no_match", "Empty"),
        ("geocode", "not_asked", "Unasked"),
        ("upsert", "bad_id", None),
    ]


def test_failed_responses_are_stored_separately_with_their_bodies(spark, root):
    valid_response = response(make_document(1))
    routed = route_responses(
        make_dataframe(
            spark,
            "weather_responses",
            [valid_response, valid_response, response("<html>", status_code=502)],
        ),
        root,
    )
    assert rows(routed["documents"], "city_id") == [(1,)]
    assert rows(routed["failures"], "status_code", "body", "reason") == [
        (502, "<html>", "http_error")
    ]


def test_polling_lands_each_response_once_and_redacts_api_key(spark, root, tmp_path):
    # Dummy value, not a real credential.
    api_key = "made up/key"
    call_log_path = tmp_path / "calls"

    def fake_transport(url: str, timeout: float) -> tuple[int, str]:
        params = dict(parse_qsl(urlsplit(url).query))
        with call_log_path.open("a") as log:
            log.write("call\n")
        if params["appid"] != api_key or params.get("q") == "Denied":
            return 401, f"no access with {params['appid']} to {url}"
        if params.get("q") == "Slow" or params.get("lat") == "6.0":
            raise TimeoutError(url)
        if "q" in params:
            return 200, json.dumps([{"lat": len(params["q"]), "lon": 0.5}])
        return 200, json.dumps(
            {"id": 1, "main": {"temp": 21.5 if params["units"] == "metric" else 294.65}}
        )

    location_lists = make_dataframe(
        spark,
        "location_lists",
        [{"list_id": 1, "city_list": "A&é, A&é, Denied, Slow, Silent"}],
    )
    client = Client(
        lambda: api_key,
        transport=fake_transport,
        tasks=2,
        requests_per_task=1,
        attempts=1,
    )
    service = WeatherService("https://a.invalid/geo", "https://a.invalid/now", client)
    outcomes = poll_locations(root, location_lists, service)
    assert rows(outcomes, "position", "outcome", "temperature") == [
        (0, "ok", 21.5),
        (1, "ok", 21.5),
        (2, "geocode_failed", None),
        (3, "geocode_failed", None),
        (4, "weather_failed", None),
    ]
    landed = (
        landed_geocodes(spark, root).read().collect()
        + landed_weather(spark, root).read().collect()
    )
    assert (
        len({row.response_id for row in landed})
        == len(call_log_path.read_text().split())
        == 6
    )
    assert all(
        "made" not in (row.body or "")
        and abs(row.fetched_at - utc_now()) < timedelta(minutes=5)
        for row in landed
    )


@pytest.mark.parametrize(
    ("statuses", "final", "calls"),
    [([429, 200], 200, 2), ([503] * 9, 503, 3), ([404], 404, 1)],
)
def test_client_retries_only_transient_errors_up_to_max_attempts(
    statuses, final, calls
):
    remaining_statuses = list(statuses)
    client = Client(
        lambda: "",
        transport=lambda url, timeout: (remaining_statuses.pop(0), ""),
        pause=0,
    )
    assert (
        client.get("https://a.invalid/now", {})[2],
        len(statuses) - len(remaining_statuses),
    ) == (final, calls)


def test_default_transport_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://a.invalid/now", 1) == (429, "slow down")
