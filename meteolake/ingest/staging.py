"""The staging table: one current document per city, merged key by key.

The merge is shallow. Each top-level key takes its entire value, even a null, from the latest version containing it,
so a key missing from the latest poll keeps its previous value. On timestamp ties, a response takes precedence over a
staged document, and a higher response id over a lower one.

The `suppliers` column tracks lineage: the source version of each key. This makes the merge idempotent and independent
of arrival order. If a city has several stored rows, the one with the highest `revision` is current.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from meteolake.functions.strict_json import join_members, member_key, split_members
from meteolake.ingest.responses import RESPONSE_ORDER, stamp
from meteolake.operators.balance import lookup_join
from meteolake.operators.keyed import max_row_per_key
from meteolake.schemas import BIGINT, STAGED_DOCUMENTS, STRING, TIME, schema_of
from meteolake.sources.tables import MergeOnReadTable

_LINEAGE_SCHEMA = schema_of(supplied_at=TIME, response_id=BIGINT)

STAGING_SCHEMA = StructType(
    [
        *STAGED_DOCUMENTS,
        *schema_of(suppliers=MapType(STRING, _LINEAGE_SCHEMA), revision=BIGINT),
    ]
)


def staging_table(spark: SparkSession, root: str) -> MergeOnReadTable:
    """Return the staging table under `root`."""
    return MergeOnReadTable(
        spark, f"{root}/staged_documents", STAGING_SCHEMA, _get_latest_revisions
    )


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    latest_row = F.max_by(
        F.struct(*STAGING_SCHEMA.names), F.coalesce("revision", F.lit(-1))
    )
    return rows.groupBy("id").agg(latest_row.alias("last")).select("last.*")


def _explode_fields(documents: DataFrame) -> DataFrame:
    """Explode `doc` into one row per top-level key, with its name in `field` and raw key-value text in `member`."""
    members = documents.withColumn("member", F.explode(split_members(F.col("doc"))))
    return members.withColumn("field", member_key(F.col("member")))


def explode_response_fields(accepted_responses: DataFrame) -> DataFrame:
    """Timestamp each response's document and explode it into `field` and `member` rows with city `id` and lineage."""
    return _explode_fields(stamp(accepted_responses)).select(
        F.col("city_id").alias("id"),
        "field",
        "member",
        F.col("updated_at").alias("supplied_at"),
        "response_id",
    )


def explode_staged_fields(staged_documents: DataFrame) -> DataFrame:
    """Explode staged documents like `explode_response_fields`. `carried` flags keys missing from the latest version."""
    lineage = F.try_element_at("suppliers", "field")
    return _explode_fields(
        staged_documents.withColumn("newest", F.array_max(F.map_values("suppliers")))
    ).select(
        "id",
        "field",
        "member",
        F.coalesce(lineage["supplied_at"], "updated_at").alias("supplied_at"),
        lineage["response_id"].alias("response_id"),
        (~lineage.eqNullSafe(F.col("newest"))).alias("carried"),
    )


def contenders(accepted_responses: DataFrame) -> DataFrame:
    """Keep the latest response per city and set of JSON keys, since older ones cannot affect the merge.

    Each city has few distinct key sets, so this drops most responses before they are exploded into fields.
    """
    json_keys = F.array_sort(F.json_object_keys("body")).alias("keys")
    responses_with_keys = accepted_responses.select(
        "city_id", *RESPONSE_ORDER, "body", json_keys
    )
    return max_row_per_key(
        responses_with_keys, ["city_id", "keys"], RESPONSE_ORDER
    ).drop("keys")


def _get_affected_ids(accepted_responses: DataFrame) -> DataFrame:
    return accepted_responses.select(F.col("city_id").alias("id")).distinct()


def build_merged_documents(
    staging: MergeOnReadTable, accepted_responses: DataFrame
) -> DataFrame:
    """Build the next revision of each document affected by the given materialised responses."""
    existing_documents = staging.merge(
        lookup_join(
            staging.read_parts(),
            _get_affected_ids(accepted_responses),
            ["id"],
            "left_semi",
        )
    )
    field_versions = explode_response_fields(accepted_responses).unionByName(
        explode_staged_fields(existing_documents).drop("carried")
    )
    latest_fields = max_row_per_key(
        field_versions, ["id", "field"], _LINEAGE_SCHEMA.names
    )

    # One entry per top-level key, so the list is bounded by document size regardless of how often the city was polled.
    fields = F.sort_array(
        F.collect_list(
            F.struct(
                "field", "member", F.struct(*_LINEAGE_SCHEMA.names).alias("supplier")
            )
        )
    )
    fields_by_city = latest_fields.groupBy("id").agg(
        F.max("supplied_at").alias("updated_at"), fields.alias("fields")
    )
    return fields_by_city.select(
        "id",
        "updated_at",
        join_members(F.col("fields.member")).alias("doc"),
        F.map_from_arrays("fields.field", "fields.supplier").alias("suppliers"),
        F.lit(staging.head().version).cast("long").alias("revision"),
    )


def merge_responses(
    staging: MergeOnReadTable, accepted_responses: DataFrame
) -> DataFrame:
    """Return the full contents of the staging table after a merge. Unaffected documents keep their exact text."""
    unaffected_documents = lookup_join(
        staging.read(), _get_affected_ids(accepted_responses), ["id"], "left_anti"
    )
    return unaffected_documents.unionByName(
        build_merged_documents(staging, accepted_responses)
    )
