"""Weather thresholds for road operations, and the status, extreme-weather and alert rule sets that use them.

The rule sets intentionally differ: a city can have a green status and still have open alerts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.operators.rows import explode_variants

STATUS_MEASURES = ("temperature", "wind_speed")
EXTREME_MEASURES = (*STATUS_MEASURES, "visibility")
ALERT_MEASURES = (*EXTREME_MEASURES, "humidity")

# Output column name for the breach count of each extreme-weather rule.
EXTREME_COUNT_COLUMNS = {
    "temperature": "high_temp",
    "wind_speed": "high_wind",
    "visibility": "low_visibility",
}

LOWER_IS_WORSE = frozenset({"visibility"})


@dataclass(frozen=True)
class Thresholds:
    """Thresholds in degrees Celsius, m/s, metres and per cent. A value equal to its threshold is not a breach."""

    temperature: float = 35
    wind_speed: float = 10
    visibility: float = 3000
    humidity: float = 85

    def breached(self, measure: str, value: Column | None = None) -> Column:
        """Return whether `value` (default: the `measure` column) breaches the threshold, or null for null input."""
        value = F.col(measure) if value is None else value
        threshold = getattr(self, measure)
        return value < threshold if measure in LOWER_IS_WORSE else value > threshold

    def any_breached(self, measures: Sequence[str]) -> Column:
        """Return a predicate that is true if any measure breaches its threshold, and false or null otherwise."""
        return reduce(or_, (self.breached(measure) for measure in measures))

    def breaches(
        self, df: DataFrame, measures: Sequence[str], *passthrough_columns: str
    ) -> DataFrame:
        """Return one row per threshold breach, with the measure as `rule`, its `value` and `passthrough_columns`."""
        checks = explode_variants(
            {
                "rule": F.lit(measure),
                "value": F.when(self.breached(measure), F.col(measure).cast("double")),
            }
            for measure in measures
        )
        return df.select(*passthrough_columns, checks).filter(
            F.col("value").isNotNull()
        )

    def extreme_counts(self) -> list[Column]:
        """Return aggregate expressions that count the rows breaching each extreme-weather rule."""
        return [
            F.count_if(self.breached(measure)).alias(name)
            for measure, name in EXTREME_COUNT_COLUMNS.items()
        ]


DEFAULT_THRESHOLDS = Thresholds()


def severity(measure: str, value: Column) -> Column:
    """Convert `value` to a severity score where higher is always worse."""
    value = value.cast("double")
    return -value if measure in LOWER_IS_WORSE else value
