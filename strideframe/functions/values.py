"""Numeric helpers: finiteness checks, exact integer arithmetic and time conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AXES = ("acc_x", "acc_y", "acc_z")


def is_finite(value: Column) -> Column:
    """True when a double is neither null, NaN nor infinite."""
    return (
        value.isNotNull()
        & ~F.isnan(value)
        & (value != F.lit(float("inf")))
        & (value != F.lit(float("-inf")))
    )


def axes_finite(axes=AXES) -> Column:
    """True when every axis column is finite."""
    cond = F.lit(True)
    for a in axes:
        cond = cond & is_finite(F.col(a))
    return cond


def int_div(a: Column, b) -> Column:
    """Integral division truncating toward zero, exact for 64-bit values."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def floor_div(a: Column, b: int) -> Column:
    """Floor division by a positive constant, exact for 64-bit values, also below zero."""
    return int_div(a - F.pmod(a, F.lit(b)), b)


def trunc_to_long(value: Column) -> Column:
    """Truncate a finite double toward zero (1.9 -> 1, -5.9 -> -5); null when a BIGINT can't hold it."""
    return value.try_cast("long")


def truncated(value: Column) -> Column:
    """Truncate a finite double toward zero as a double; one beyond the range of BIGINT is whole already."""
    return F.coalesce(trunc_to_long(value).cast("double"), value)


def epoch_ns_to_timestamp(ns: Column) -> Column:
    """Timestamp of epoch nanoseconds, truncated to microseconds."""
    return F.timestamp_micros(floor_div(ns, 1000))


def timestamp_to_epoch_ns(ts: Column) -> Column:
    """Epoch nanoseconds of a timestamp."""
    return F.unix_micros(ts) * F.lit(1000)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), 86_400_000_000).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour, independent of the session time zone."""
    hour_us = 3_600_000_000
    return F.timestamp_micros(floor_div(F.unix_micros(ts), hour_us) * F.lit(hour_us))
