import json

import pytest

from meteolake.schemas import ENVELOPE_ID, PAYLOAD, RAW_ENVELOPES
from meteolake.sync.replication import (
    append_deduped,
    full_refresh,
    incremental_append,
    raw_table,
    unkeyed_table,
)
from tests.comparing import rows
from tests.samples import (
    at,
    make_document,
    envelope,
    make_dataframe,
    make_staged_record,
)


@pytest.fixture
def raw(spark, root):
    return raw_table(spark, root)


@pytest.fixture
def staging(spark):
    return make_dataframe(
        spark,
        "staged_documents",
        [
            make_staged_record(1, at(5)),
            make_staged_record(2, at(5)),
            make_staged_record(3, at(5)),
        ],
    )


def test_full_refresh_overwrites_raw_table_with_staged_documents(spark, raw, staging):
    for hour in (6, 7):
        full_refresh(raw, staging, at(hour))
        assert rows(raw.read(), PAYLOAD) == rows(staging, "doc")
    full_refresh(raw, staging.limit(0), at(8))
    assert (raw.find().schema, raw.find().count()) == (RAW_ENVELOPES, 0)


def test_incremental_sync_is_idempotent(raw, staging):
    assert [incremental_append(raw, staging, at(hour)).count() for hour in (6, 7)] == [
        3,
        0,
    ]
    assert raw.head().version == 1


def test_full_refresh_resets_incremental_cursors(raw, staging):
    appended_counts = [
        incremental_append(raw, staging.filter(f"id <= {max_id}"), at(6)).count()
        for max_id in (1, 2, 3)
    ]
    full_refresh(raw, staging.filter("id = 2"), at(7))
    assert appended_counts == [1, 1, 1]
    assert rows(incremental_append(raw, staging, at(8)), "id") == [(1,), (3,)]


def test_incremental_sync_preserves_existing_envelopes(spark, raw, staging):
    # The first document is deliberately truncated to simulate corrupt JSON.
    existing = [
        envelope('{"id": 3, "upd'),
        envelope(make_document(1, at(5))),
        *[envelope(make_document(2, at(4)))] * 2,
    ]
    rows_before = rows(raw.append(make_dataframe(spark, "raw_envelopes", existing)))
    appended = incremental_append(raw, staging, at(6))
    assert rows(appended, "id", "previous_cursor") == [(2, at(4)), (3, None)]
    assert rows(raw.read()) == sorted(
        rows_before + rows(appended, *RAW_ENVELOPES.names)
    )


def test_deduplicating_sync_accepts_custom_key_and_cursor(spark, root, raw, staging):
    def make_version(hour, emitted_hour):
        return envelope(
            json.dumps({"station": "north", "seen": str(at(hour))}), at(emitted_hour)
        )

    latest = make_version(2, emitted_hour=3)
    raw.append(
        make_dataframe(
            spark, "raw_envelopes", [latest, make_version(1, emitted_hour=9)]
        )
    )
    for _ in range(2):
        append_deduped(
            raw,
            unkeyed_table(spark, root),
            staging,
            at(10),
            key="station",
            cursor="seen",
        )
        assert rows(raw.read(), ENVELOPE_ID) == [(latest[ENVELOPE_ID],)]
        assert rows(unkeyed_table(spark, root).read(), PAYLOAD) == rows(staging, "doc")


def test_deduplicating_sync_keeps_latest_version_regardless_of_other_fields(
    spark, root, raw, staging
):
    versions = [
        make_document(1, at(hour), _id="a", _seal=value)
        for hour, value in enumerate([None, [{}], "x"])
    ]
    raw.append(make_dataframe(spark, "raw_envelopes", list(map(envelope, versions))))
    deduped_df = append_deduped(
        raw, unkeyed_table(spark, root), staging.limit(0), at(10)
    )
    assert rows(deduped_df, PAYLOAD, "versions") == [(versions[-1], 3)]
