"""Column expressions used across jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.schemas import ADD_TO_CART, PURCHASE, VIEW

SECONDS_PER_DAY = 86400


def _type_is(value: str, event_type: str) -> Column:
    return F.col(event_type) == F.lit(value)


def is_view(event_type: str = "event_type") -> Column:
    """The event is a product view (exact match)."""
    return _type_is(VIEW, event_type)


def is_cart(event_type: str = "event_type") -> Column:
    """The event adds a product to the cart (exact match)."""
    return _type_is(ADD_TO_CART, event_type)


def is_purchase(event_type: str = "event_type") -> Column:
    """The event is a purchase (exact match)."""
    return _type_is(PURCHASE, event_type)


def is_known_type(event_type: str = "event_type") -> Column:
    """The event type is one the funnel counts; other values count only as activity."""
    return F.col(event_type).isin(VIEW, ADD_TO_CART, PURCHASE)


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even (100.125 -> 100.12).

    Scales first and rounds the scaled double with ``rint``, the rule used for
    the shop's reported percentages and average checks.
    """
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def percent(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """100 * numerator / denominator rounded half to even; NULL when the denominator is 0."""
    return round_half_even(F.try_divide(F.lit(100) * numerator, denominator), digits)


def ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """numerator / denominator in double precision, rounded half to even; NULL on a zero denominator."""
    return round_half_even(F.try_divide(numerator.cast("double"), denominator), digits)


def uuid_text(hex32: Column) -> Column:
    """Format 32 hex digits as a UUID string (8-4-4-4-12)."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def day_start_seconds(event_date: Column) -> Column:
    """Epoch seconds of the UTC midnight that starts ``event_date``."""
    return F.unix_date(event_date).cast("long") * F.lit(SECONDS_PER_DAY)


def utc_day_of(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))
