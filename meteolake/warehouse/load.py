"""Load raw envelopes into the star schema tables.

Every step is idempotent, and facts are committed last. A load interrupted at any point therefore leaves the tables
readable, and rerunning it completes the load.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.frames import collect_distinct_dates, empty_frame, count_rows
from meteolake.schemas import EMITTED_AT, ENVELOPE_ID, RAW_ENVELOPES
from meteolake.session import run_concurrently
from meteolake.sources.scratch import materialise, tidy
from meteolake.sources.tables import PendingChanges, AtomicTableSet, Table
from meteolake.warehouse.dimensions import find_changed_rows, upsert
from meteolake.warehouse.envelopes import (
    REJECTS,
    get_latest_versions,
    parse_envelopes,
    parse_for_loading,
    get_rejected_envelopes,
    get_new_facts,
    valid,
)
from meteolake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# A function that upserts incoming rows into a dimension table.
Upsert = Callable[[Table, DataFrame], None]


def get_facts_to_append(warehouse: Warehouse, envelopes: DataFrame) -> DataFrame:
    """Return deduplicated readings from valid envelopes that are not in the fact table, including late arrivals."""
    return get_new_facts(
        envelopes, warehouse.fact_keys(collect_distinct_dates(envelopes, "updated_at"))
    )


def load_dimensions_and_rejects(
    warehouse: Warehouse, parsed: DataFrame, apply: Upsert = upsert
) -> None:
    """Upsert both dimensions and append invalid envelopes to the rejects table."""
    dimensions = (warehouse.cities, warehouse.conditions)
    upserts = [
        partial(apply, table, get_latest_versions(valid(parsed), table.schema))
        for table in dimensions
    ]
    append_rejects = partial(
        warehouse.rejects.append_unseen, get_rejected_envelopes(parsed), ENVELOPE_ID
    )
    run_concurrently(warehouse.spark, [*upserts, append_rejects])


def load_parsed(
    warehouse: Warehouse,
    parsed: DataFrame,
    progress: Mapping | None = None,
    apply: Upsert = upsert,
) -> None:
    """Load one batch of parsed envelopes. The batch is read several times, so it should be materialised first."""
    commit_facts, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.facts.prepare_append(
                get_facts_to_append(warehouse, valid(parsed)), progress
            ),
            lambda: load_dimensions_and_rejects(warehouse, parsed, apply),
        ],
    )
    commit_facts()


def _get_unloaded_changes(
    warehouse: Warehouse, raw: Table | DataFrame | None
) -> PendingChanges | None:
    """Return a Table's rows committed since the last load, regardless of emit time, or all rows of a DataFrame."""
    if raw is None or (isinstance(raw, Table) and not raw.exists()):
        log.warning("There is no raw table to load. Run a sync first.")
        return None
    return (
        raw.news_for(warehouse.facts)
        if isinstance(raw, Table)
        else PendingChanges(raw, whole=True, progress={})
    )


@tidy()
def load(warehouse: Warehouse, raw: Table | DataFrame | None) -> None:
    """Load raw envelopes, creating any missing tables. If there is no raw table, log a warning and write nothing."""
    if changes := _get_unloaded_changes(warehouse, raw):
        load_parsed(
            warehouse,
            materialise(parse_for_loading(changes.rows), "parsed"),
            changes.progress,
        )


@tidy()
def catch_up(
    warehouse: Warehouse,
    raw: Table | DataFrame | None,
    before_facts: Callable[[date], None] | None = None,
) -> None:
    """Like `load`, but backfill in one batch per sync day, oldest first.

    Each batch checkpoints its sync day and the raw table version in its fact commit. A restart skips completed days
    only if the raw table is still at that version; reloading a day is idempotent. `before_facts` is called with each
    batch's day after its dimensions are committed.
    """
    if not (changes := _get_unloaded_changes(warehouse, raw)):
        return
    warehouse.index_adopted_facts()
    sync_day = F.col(EMITTED_AT).cast("date")
    envelopes = changes.rows
    saved_progress, last_day = warehouse.facts.head().progress.get(
        "caught_up", (None, None)
    )
    if saved_progress and saved_progress == changes.progress:
        envelopes = envelopes.filter(sync_day > date.fromisoformat(last_day))

    parsed = materialise(
        parse_for_loading(envelopes).withColumn("sync_day", sync_day),
        "parsed",
        "sync_day",
    )
    for day in collect_distinct_dates(parsed, "sync_day"):
        batch = parsed.filter(F.col("sync_day") == day)
        load_dimensions_and_rejects(warehouse, batch)
        if before_facts:
            before_facts(day)
        progress = {"caught_up": [changes.progress, day.isoformat()]}
        warehouse.facts.append(get_facts_to_append(warehouse, valid(batch)), progress)
    warehouse.facts.note(changes.progress)


def build_table_report(stats_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table statistics into one report, with `table_name` as the first column."""
    report_rows = [
        stats.select(F.lit(name).alias("table_name"), "*")
        for name, stats in stats_by_table.items()
    ]
    return reduce(DataFrame.unionByName, report_rows)


def load_and_count(warehouse: Warehouse, raw: DataFrame | None) -> DataFrame:
    """Run a load and return the before, after and changed row counts for the raw table and each warehouse table."""
    empty_df = empty_frame(warehouse.spark, RAW_ENVELOPES)

    def snapshot_tables() -> dict[str, DataFrame]:
        snapshots = {name: table.read() for name, table in warehouse.tables.items()}
        return {"raw": empty_df if raw is None else raw, **snapshots}

    before = snapshot_tables()
    load(warehouse, raw)
    after = snapshot_tables()
    changed = {
        name: find_changed_rows(before[name], after[name])
        for name in ("dim_city", "dim_weather_condition")
    }
    stats_by_table = {
        name: count_rows(
            rows_before=before[name],
            rows_after=after[name],
            rows_changed=changed.get(name, empty_df),
        )
        for name in after
    }
    return build_table_report(stats_by_table)


@tidy()
def quarantine(raw: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Publish separate `valid` and `rejects` tables. Rejects are deduplicated, with their count in `copies`."""
    validated = materialise(parse_envelopes(raw).select(REJECTS.names), "checked")
    rejects = (
        get_rejected_envelopes(validated)
        .groupBy(REJECTS.names)
        .agg(F.count("*").alias("copies"))
    )
    tables = {"valid": valid(validated).select(raw.columns), "rejects": rejects}
    return AtomicTableSet(raw.sparkSession, folder).publish(tables)
