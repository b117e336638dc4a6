"""Current conditions from a stream of readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from meteolake.dashboard.alerts import open_alerts
from meteolake.dashboard.panels import CURRENT_COLUMNS
from meteolake.rules import ALERT_MEASURES, DEFAULT_THRESHOLDS, Thresholds
from meteolake.streaming.batches import MicroBatch, run_stream
from meteolake.warehouse.current import newest_facts, latest_facts_table
from meteolake.warehouse.newest import get_latest_from_candidates, drop_sources
from meteolake.warehouse.star import StarSchema
from meteolake.warehouse.store import Warehouse


class CurrentConditionsTable:
    """A table of the streamed readings that supply the current values. Older readings never overwrite newer ones.

    Warehouse dimensions are joined at read time, so new and renamed cities appear immediately.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = latest_facts_table(
            warehouse.spark, f"{warehouse.root}/current_conditions"
        )

    def follow(self, facts: DataFrame, every: timedelta | None = None) -> None:
        """Consume a stream of facts, updating the table after each micro-batch."""
        run_stream(
            facts,
            f"{self.warehouse.root}/streams/current",
            self._fold,
            every,
            self.table,
        )

    def read(self) -> DataFrame:
        """Return the current conditions."""
        return drop_sources(self._newest(CURRENT_COLUMNS))

    def alerts(self, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
        """Return the currently open alerts."""
        return open_alerts(self._newest(ALERT_MEASURES), thresholds)

    def _newest(self, columns: Sequence[str]) -> DataFrame:
        star = StarSchema(
            self.table.read_parts(),
            self.warehouse.cities.read(),
            self.warehouse.conditions.read(),
        )
        return get_latest_from_candidates(star.readings(), columns)

    def _fold(self, batch: MicroBatch) -> None:
        self.table.add(newest_facts(batch.rows), batch.receipt)
