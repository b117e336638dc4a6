"""Join the stream of API polls with the stream of replication envelopes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.ingest.responses import accepted, validate_responses
from meteolake.operators.balance import lookup_join
from meteolake.operators.frames import collect_distinct_dates
from meteolake.operators.keyed import combine
from meteolake.schemas import BIGINT, EMITTED_AT, TIME, schema_of
from meteolake.sources.scratch import materialise
from meteolake.sources.tables import DatePartitioning, MergeOnReadTable
from meteolake.streaming.batches import MicroBatch, run_stream
from meteolake.sync.replication import SYNC_INTERVAL, extract_replicated_keys

_POLL_KEY = ["city_id", "fetched_at"]
_SCHEMA = schema_of(
    response_id=BIGINT, city_id=BIGINT, fetched_at=TIME, delivered_at=TIME
)
_MERGE_AGGREGATES = {"delivered_at": F.min}
_PARTITIONING = DatePartitioning("fetch_date", "fetched_at")


def _keep_earliest_delivery(rows: DataFrame) -> DataFrame:
    return combine(rows, ["response_id", *_POLL_KEY], _MERGE_AGGREGATES)


class DeliveriesTable:
    """A table of successful polls with the time each was replicated to the raw table, if it arrived on time.

    Either side may arrive first, with unbounded delay, which a watermarked stream-stream join cannot support. Each
    delivery is therefore also stored as a separate row with a null response id, so late-arriving polls can match it.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_delay: timedelta = SYNC_INTERVAL
    ):
        self.root = root
        self.within = max_delay
        self.table = MergeOnReadTable(
            spark, f"{root}/deliveries", _SCHEMA, _keep_earliest_delivery, _PARTITIONING
        )

    def follow(
        self, responses: DataFrame, envelopes: DataFrame, every: timedelta | None = None
    ) -> None:
        """Match each micro-batch of both streams against existing rows for the same polls, and upsert the result."""
        polls = accepted(validate_responses(responses)).select(
            "response_id", *_POLL_KEY
        )
        deliveries = extract_replicated_keys(envelopes).withColumnsRenamed(
            {"updated_at": "fetched_at", EMITTED_AT: "delivered_at"}
        )
        on_time = deliveries.filter(
            F.col("delivered_at").between(
                F.col("fetched_at"), F.col("fetched_at") + self.within
            )
        )
        events = polls.unionByName(on_time, allowMissingColumns=True)
        run_stream(
            events, f"{self.root}/streams/deliveries", self._fold, every, self.table
        )

    def read(self) -> DataFrame:
        """Return all polls so far, with `on_time` indicating whether each has a matching delivery."""
        return (
            self.table.read()
            .dropna(subset="response_id")
            .withColumn("on_time", F.col("delivered_at").isNotNull())
        )

    def _fold(self, batch: MicroBatch) -> None:
        existing_df = self.table.read_days(
            collect_distinct_dates(batch.rows, "fetched_at")
        )
        affected_df = lookup_join(
            existing_df, batch.rows.select(_POLL_KEY).distinct(), _POLL_KEY, "left_semi"
        )
        merged_df = materialise(
            _keep_earliest_delivery(affected_df.unionByName(batch.rows)), "polls"
        )
        deliveries = combine(
            merged_df.dropna(subset="delivered_at"), _POLL_KEY, _MERGE_AGGREGATES
        )
        polls = lookup_join(
            merged_df.select("response_id", *_POLL_KEY).dropna(),
            deliveries,
            _POLL_KEY,
            "left",
        )
        self.table.add(
            polls.unionByName(deliveries, allowMissingColumns=True), batch.receipt
        )
