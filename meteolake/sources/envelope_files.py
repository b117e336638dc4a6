"""Read and write raw envelopes as JSON Lines, a common output format of replication tools."""

from pyspark.sql import DataFrame, SparkSession

from meteolake.schemas import RAW_ENVELOPES
from meteolake.sources import files

# Spark's default format would truncate emit timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_envelope_files(envelopes: DataFrame, folder: str) -> None:
    """Write envelopes as JSON Lines to `folder`, which must not already exist."""
    envelopes.select(RAW_ENVELOPES.names).write.option(
        "timestampNTZFormat", _TIME_FORMAT
    ).json(folder)


def read_envelope_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read envelopes from `folder`, or return None if it does not exist. Malformed lines yield a null payload."""
    return (
        spark.read.schema(RAW_ENVELOPES).json(folder)
        if files.exists(spark, folder)
        else None
    )
