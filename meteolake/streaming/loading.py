"""Streaming ingest, sync and load jobs. Each stores its checkpoint under `<root>/streams`.

A job processes all available input and stops or, if `every` is set, triggers at that interval until it is stopped.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.dashboard.watch import refresh_watch
from meteolake.functions.identifiers import sortable_id
from meteolake.functions.times import current_time, time_literal
from meteolake.ingest.responses import (
    RESPONSE_ORDER,
    accepted,
    validate_responses,
    stamp,
)
from meteolake.ingest.staging import contenders, build_merged_documents, staging_table
from meteolake.rules import Thresholds
from meteolake.sources.scratch import materialise
from meteolake.streaming.batches import MicroBatch, run_stream
from meteolake.sync.replication import envelope_columns, raw_table
from meteolake.warehouse.dimensions import upsert_unless_stale
from meteolake.warehouse.envelopes import parse_for_loading
from meteolake.warehouse.load import load_parsed
from meteolake.warehouse.store import Warehouse


def keep_staging_current(
    root: str, responses: DataFrame, every: timedelta | None = None
) -> None:
    """Upsert valid responses into the staging table, writing only the affected documents.

    The result is independent of arrival order, batch boundaries and duplicates.
    """
    staging = staging_table(responses.sparkSession, root)

    def upsert_batch(batch: MicroBatch) -> None:
        staging.add(
            build_merged_documents(
                staging, materialise(contenders(batch.rows), "contenders")
            ),
            batch.receipt,
        )

    valid_responses = accepted(validate_responses(responses)).select(
        "city_id", *RESPONSE_ORDER, "body"
    )
    run_stream(valid_responses, f"{root}/streams/staging", upsert_batch, every, staging)


def append_to_raw(
    root: str,
    responses: DataFrame,
    every: timedelta | None = None,
    synced_at: datetime | None = None,
) -> None:
    """Append one envelope per valid response to the raw table. This bypasses staging, so no poll is lost.

    The emit time is `synced_at`, defaulting to the batch start time. Envelope ids sort in response id order, so a load
    resolves conflicting responses within a batch in favour of the earlier call.
    """
    raw = raw_table(responses.sparkSession, root)

    def commit_batch(batch: MicroBatch) -> None:
        raw.append_streamed(batch.file_names, batch.receipt)

    emitted_at = time_literal(synced_at) if synced_at else current_time()
    envelope_id = sortable_id("response", F.col("response_id"))
    envelopes = stamp(accepted(validate_responses(responses))).select(
        envelope_columns(envelope_id, emitted_at)
    )
    run_stream(
        envelopes, f"{root}/streams/raw", commit_batch, every, raw, raw.stream_folder
    )


def keep_warehouse_loaded(
    root: str,
    envelopes: DataFrame,
    every: timedelta | None = None,
    watch: Thresholds | None = None,
) -> None:
    """Load each micro-batch of envelopes, then refresh current conditions and alerts if `watch` thresholds are given.

    Facts are deduplicated against the fact table itself, so duplicates are detected however late they arrive.
    Dimensions keep the most recently fetched version across all batches, so batch boundaries do not affect the result.
    """
    warehouse = Warehouse(envelopes.sparkSession, root)
    warehouse.index_adopted_facts()

    def load_batch(batch: MicroBatch) -> None:
        load_parsed(warehouse, batch.rows, apply=upsert_unless_stale)
        if watch:
            refresh_watch(warehouse, watch)

    run_stream(parse_for_loading(envelopes), f"{root}/streams/load", load_batch, every)
