"""Observation document parsing: maps JSON paths to warehouse columns and converts their values."""

import math
from collections.abc import Callable, Iterable, Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from meteolake.functions.conversions import (
    epoch_to_time,
    iso_to_time,
    to_bigint,
    to_double,
    to_int,
)
from meteolake.functions.strict_json import parse_with_schema, parse_as_strings
from meteolake.operators.balance import repartition_if_small
from meteolake.operators.rows import add_optimiser_barrier, named_struct
from meteolake.schemas import BIGINT, DOUBLE, INT, STRING, schema_of

# Top-level JSON key that holds the fetch timestamp.
UPDATED_AT_KEY = "updatedAt"

# Conversions the JSON parser handles natively for plain numbers, mapped to the equivalent schema type.
_CONVERTER_TYPES = {to_bigint: BIGINT, to_int: INT, to_double: DOUBLE}

Path = tuple[str | int, ...]


class FieldSpec(NamedTuple):
    """A column's JSON path and converter. String columns need no converter."""

    path: Path
    convert: Callable[[Column], Column] | None = None


# Warehouse columns, mapped to their JSON paths in the weather service's documents.
FIELDS = {
    "city_id": FieldSpec(("id",), to_bigint),
    "city_name": FieldSpec(("name",)),
    "country": FieldSpec(("sys", "country")),
    "latitude": FieldSpec(("coord", "lat"), to_double),
    "longitude": FieldSpec(("coord", "lon"), to_double),
    "timezone_offset": FieldSpec(("timezone",), to_int),
    "reading_time": FieldSpec(("dt",), epoch_to_time),
    "updated_at": FieldSpec((UPDATED_AT_KEY,), iso_to_time),
    "condition_id": FieldSpec(("weather", 0, "id"), to_bigint),
    "main": FieldSpec(("weather", 0, "main")),
    "description": FieldSpec(("weather", 0, "description")),
    "icon": FieldSpec(("weather", 0, "icon")),
    "temperature": FieldSpec(("main", "temp"), to_double),
    "feels_like": FieldSpec(("main", "feels_like"), to_double),
    "temp_min": FieldSpec(("main", "temp_min"), to_double),
    "temp_max": FieldSpec(("main", "temp_max"), to_double),
    "humidity": FieldSpec(("main", "humidity"), to_int),
    "pressure": FieldSpec(("main", "pressure"), to_int),
    "sea_level": FieldSpec(("main", "sea_level"), to_int),
    "ground_level": FieldSpec(("main", "grnd_level"), to_int),
    "wind_speed": FieldSpec(("wind", "speed"), to_double),
    "wind_deg": FieldSpec(("wind", "deg"), to_int),
    "wind_gust": FieldSpec(("wind", "gust"), to_double),
    "visibility": FieldSpec(("visibility",), to_int),
    "cloud_coverage": FieldSpec(("clouds", "all"), to_int),
}


def with_parsed_fields(
    df: DataFrame, document: str, columns: Iterable[str] = FIELDS
) -> DataFrame:
    """Parse the JSON string in `document` once and add the typed `columns`. Never fails on malformed input.

    Missing, null and unconvertible values become null. Two diagnostic columns are added: `is_object` is true only for
    a single strictly valid JSON object, and `unconvertible` lists the failed columns, sorted and comma-separated.
    """
    typed_parse_expr, result_expr = _build_parse_expressions(document, tuple(columns))
    parsed = add_optimiser_barrier(
        repartition_if_small(df).withColumn("_parsed", typed_parse_expr)
    )
    return add_optimiser_barrier(parsed.withColumn("_parsed", result_expr)).select(
        *df.columns, "_parsed.*"
    )


@cache
def _build_parse_expressions(
    document: str, columns: tuple[str, ...]
) -> tuple[Column, Column]:
    """Build the typed parse, which handles most documents, and a result expression with a per-field fallback."""
    json_col = F.col(document)
    fields = {name: FIELDS[name] for name in sorted(columns)}
    typed_schema = _build_nested_schema(
        {
            path: _CONVERTER_TYPES.get(convert, STRING)
            for path, convert in fields.values()
        }
    )
    string_schema = _build_nested_schema({path: STRING for path, _ in fields.values()})
    # The single-element array binds the parsed strings to a lambda variable, so all conversions share one parse.
    fallback = F.transform(
        F.array(parse_as_strings(json_col, string_schema)),
        lambda parsed: _build_fallback_result(parsed, fields),
    )[0]
    return parse_with_schema(json_col, typed_schema), F.coalesce(
        _build_fast_path_result(F.col("_parsed"), fields), fallback
    )


def _build_fast_path_result(parsed: Column, fields: Mapping[str, FieldSpec]) -> Column:
    """Build the result for a schema-conforming document, or null if it has an infinite number or invalid timestamp."""
    values, is_valid = {}, parsed.isNotNull()
    for name, (path, convert) in fields.items():
        values[name] = raw_value = _get_nested_field(parsed, path)
        if convert is to_double:
            is_valid &= ~F.abs(raw_value).eqNullSafe(math.inf)
        elif convert and convert not in _CONVERTER_TYPES:
            values[name] = convert(raw_value)
            is_valid &= values[name].isNull() == raw_value.isNull()
    return F.when(is_valid, _build_result_struct(values, F.lit(True), F.lit("")))


def _build_fallback_result(parsed: Column, fields: Mapping[str, FieldSpec]) -> Column:
    """Build the result for arbitrary input by converting each field from its string value."""
    values, failed_columns = {}, []
    for name, (path, convert) in fields.items():
        values[name] = raw_value = _get_nested_field(parsed, path)
        if convert:
            values[name] = convert(raw_value)
            # Sensors send "NaN" for a measurement they did not take; treat it as missing, not as a conversion error.
            is_present = (
                raw_value != "NaN" if convert is to_double else raw_value.isNotNull()
            )
            failed_columns.append(
                F.when(is_present & values[name].isNull(), F.lit(name))
            )
    return _build_result_struct(
        values, parsed.isNotNull(), F.concat_ws(",", *failed_columns)
    )


def _build_result_struct(
    values: Mapping[str, Column], is_object: Column, unconvertible: Column
) -> Column:
    return named_struct(
        {**values, "is_object": is_object, "unconvertible": unconvertible}
    )


def _get_nested_field(value: Column, path: Path) -> Column:
    for key in path:
        value = F.get(value, key) if isinstance(key, int) else value[key]
    return value


def _build_nested_schema(leaf_types: Mapping[Path, DataType]) -> DataType:
    """Build a nested schema from a mapping of paths to leaf types."""
    if () in leaf_types:
        return leaf_types[()]
    child_types = {
        key: _build_nested_schema(
            {path[1:]: dtype for path, dtype in leaf_types.items() if path[0] == key}
        )
        for key, *_ in leaf_types
    }
    return ArrayType(child_types[0]) if 0 in child_types else schema_of(**child_types)
