"""Rounding and display formatting. Null input always returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int) -> Column:
    """Round `value` to `decimals` places using half-to-even rounding, matching NumPy."""
    return F.rint(value * 10**decimals) / 10**decimals


def _format_with_unit(value: Column, pattern: str, unit: str) -> Column:
    formatted = F.call_function("format_number", value.cast("double"), F.lit(pattern))
    return F.concat(F.replace(formatted, F.lit("∞"), F.lit("inf")), F.lit(unit))


def format_one_decimal(value: Column, unit: str) -> Column:
    """Format to one decimal, e.g. `21.5°C`, rounding the exact double half to even like Python's `.1f`."""
    return _format_with_unit(value, "0.0", unit)


def format_full_precision(value: Column, unit: str) -> Column:
    """Format using the shortest representation with at least one decimal, e.g. `10.25 m/s`."""
    return _format_with_unit(value, "0.0" + "#" * 20, unit)


def celsius(temperature: Column) -> Column:
    """Format a Celsius temperature, e.g. `21.5°C`."""
    return format_one_decimal(temperature, "°C")


def kilometres(metres: Column) -> Column:
    """Format a distance in metres as kilometres, e.g. `2.9 km`."""
    return format_one_decimal(metres / 1000, " km")


def title_case(text: Column) -> Column:
    """Capitalise every sequence of letters, e.g. `Rain/Snow Mix`; `initcap` alone only splits words on spaces."""
    return F.array_join(
        F.transform(
            F.split(text, r"(?<=\P{L})(?=\p{L})"), lambda word: F.initcap(word)
        ),
        "",
    )


def utc_minute(time: Column) -> Column:
    """Text like `2024-03-10 02:30 UTC`."""
    return F.concat(time.cast("string").substr(1, 16), F.lit(" UTC"))
