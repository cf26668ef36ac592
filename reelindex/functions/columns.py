"""General column helpers for subexpression reuse, finite numbers and UTC timestamps."""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a select expression that is evaluated once per row.

    The optimizer inlines a regular column's expression into every downstream filter on it. A generator acts as an
    optimization barrier, which matters for expensive expressions such as JSON parsing or text analysis.
    """
    return F.explode(F.array(value))


def lookup(mapping: Mapping[str, str], key: Column | str) -> Column:
    """Look up ``key`` in a literal map, returning null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def instant(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal that is independent of time zone settings."""
    return F.timestamp_micros(F.lit((dt - EPOCH) // MICROSECOND))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), duration // MICROSECOND)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    return F.timestamp_micros(
        period_number(timestamp, duration) * (duration // MICROSECOND)
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )
