"""Keep the raw table small by archiving envelopes that loads and syncs no longer need."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators.balance import lookup_join, materialise_unless_small
from meteolake.operators.frames import collect_distinct_dates
from meteolake.schemas import EMITTED_AT, ENVELOPE_ID, FACT_KEY, RAW_ENVELOPES
from meteolake.sources.scratch import materialise, tidy
from meteolake.sources.tables import DatePartitioning, Table
from meteolake.warehouse.envelopes import parse_envelopes, valid
from meteolake.warehouse.store import Warehouse

ARCHIVED = "archived"

_ARCHIVED_VERSION_KEY = "archived_version"


def archive_table(spark: SparkSession, root: str) -> Table:
    """Return the table of archived envelopes under `root`."""
    return Table(
        spark,
        f"{root}/archived_envelopes",
        RAW_ENVELOPES,
        DatePartitioning("sync_date", EMITTED_AT),
    )


def with_archive_status(envelopes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a `status` column with the reason to retain an envelope: `invalid`, `unloaded` or `cursor` (its city's latest).

    All other envelopes get the status `archived`.
    """
    parsed = materialise(
        parse_envelopes(envelopes).select(*RAW_ENVELOPES.names, *FACT_KEY, "reason"),
        "parsed",
    )
    keys = valid(parsed).select(FACT_KEY).distinct()
    cursors = materialise_unless_small(
        keys.groupBy("city_id").agg(F.max("updated_at").alias("cursor")), "cursors"
    )
    fact_keys = warehouse.fact_keys(collect_distinct_dates(valid(parsed), "updated_at"))
    loaded_keys = keys.join(fact_keys.distinct(), FACT_KEY, "left_semi")
    joined = lookup_join(
        parsed,
        materialise(lookup_join(loaded_keys, cursors, ["city_id"]), "loaded-keys"),
        FACT_KEY,
        "left",
    )
    status = (
        F.when(F.col("reason").isNotNull(), "invalid")
        .when(F.col("cursor").isNull(), "unloaded")
        .when(F.col("cursor") == F.col("updated_at"), "cursor")
        .otherwise(ARCHIVED)
    )
    return joined.select(*RAW_ENVELOPES.names, status.alias("status"))


@tidy()
def archive_loaded(raw: Table, archive: Table, warehouse: Warehouse) -> None:
    """Move envelopes that are no longer needed, including their duplicates, from the raw table to the archive.

    The archive commits first, and both tables record the raw table version the envelopes were read from. If only the
    archive has recorded it, the move was interrupted, and the next run completes it before doing anything else.

    The move is invisible to loads and syncs, so they neither reprocess the remaining envelopes nor revert to the
    stale city and condition versions in them.
    """
    _resume_interrupted_archive(raw, archive)
    source_commit = raw.head()
    envelopes = with_archive_status(raw.read(source_commit), warehouse)
    to_archive = envelopes.filter(F.col("status") == ARCHIVED)
    if to_archive.isEmpty():
        archive.note({})
    else:
        archive.append(to_archive, source_commit.as_source)
        raw.thin(
            envelopes.filter(F.col("status") != ARCHIVED),
            {_ARCHIVED_VERSION_KEY: source_commit.version},
        )


def _resume_interrupted_archive(raw: Table, archive: Table) -> None:
    source_commit = raw.state_seen_by(archive)
    raw_head = raw.head()
    if (
        not source_commit
        or raw_head.progress.get(_ARCHIVED_VERSION_KEY) == source_commit.version
    ):
        return
    if (appended := raw.read_appended(source_commit, raw_head)) is not None:
        archive_head = archive.head()
        archived_ids = (
            archive.read_appended(
                archive.commit_at(archive_head.version - 1), archive_head
            )
            .select(ENVELOPE_ID)
            .distinct()
        )
        retained = lookup_join(
            raw.read(source_commit), archived_ids, [ENVELOPE_ID], "left_anti"
        ).unionByName(appended)
        raw.thin(retained, {_ARCHIVED_VERSION_KEY: source_commit.version})
