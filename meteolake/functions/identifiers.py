"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_id(*key_cols: Column) -> Column:
    """Hash non-null values into a UUID-formatted ID. Unlike `uuid()`, it is stable across task retries and reruns."""
    digest = F.md5(F.concat_ws("|", *[col.cast("string") for col in key_cols]))
    return F.regexp_replace(
        digest, r"(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )


def sortable_id(prefix: str, number: Column) -> Column:
    """Encode a signed 64-bit integer as a string ID. IDs with the same prefix sort in numeric order."""
    return F.concat(
        F.lit(f"{prefix}-"), F.lpad(F.hex(number.bitwiseXOR(-(2**63))), 16, "0")
    )
