"""Per-flight derivations: departure hour, part of day, weather category,
elapsed time, cancellation reason and the delay flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.codes import _col

# Upper WMO code bound of weather categories 1..12; category 0 is code 0 alone.
WMO_CATEGORY_UPPER_BOUNDS = (3, 48, 55, 57, 65, 67, 75, 77, 82, 86, 95, 99)

# Cancellation codes and their reasons.
CANCELLATION_REASONS = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}

DELAY_THRESHOLD_MINUTES = 15


def nan_to_null(c: Column | str) -> Column:
    """Floating-point NaN becomes SQL NULL (pandas treats both as missing)."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def hhmm_to_hour(c: Column | str) -> Column:
    """Scheduled HHMM to an hour 0-23: NULL -> 0, floor(HHMM / 100), 24 -> 0 on
    the same date, then clamped (2500 -> 23, negatives -> 0)."""
    h = F.floor(F.coalesce(_col(c).cast("double"), F.lit(0.0)) / 100)
    h = F.when(h == 24, F.lit(0)).otherwise(h)
    return F.least(F.greatest(h, F.lit(0)), F.lit(23)).cast("int")


def time_block(hour: Column | str) -> Column:
    """0-5 Night, 6-11 Morning, 12-17 Afternoon, 18-23 Evening."""
    h = _col(hour)
    return (F.when(h <= 5, "Night").when(h <= 11, "Morning")
            .when(h <= 17, "Afternoon").otherwise("Evening"))


def weather_category_id(code: Column | str) -> Column:
    """WMO code to category id, as the fact loader assigns it.

    The code is truncated toward zero to c; c = 0 gives 0, otherwise the first
    upper bound with c <= bound gives ids 1..12 (so negatives give 1 and the
    gap 4-44 gives 2); NULL, NaN or c > 99 give NULL. Comparing the double
    with bound + 1 is the same as comparing its truncation with bound, and
    cannot overflow on odd values.
    """
    x = _col(code)
    expr = F.when(x.isNull() | F.isnan(x) | (x >= WMO_CATEGORY_UPPER_BOUNDS[-1] + 1),
                  F.lit(None))
    expr = expr.when((x > -1) & (x < 1), F.lit(0))
    for category, bound in enumerate(WMO_CATEGORY_UPPER_BOUNDS, start=1):
        expr = expr.when(x < bound + 1, F.lit(category))
    return expr.cast("int")


def elapsed_minutes(arr_delay: Column | str, crs_elapsed: Column | str,
                    dep_delay: Column | str) -> Column:
    """Arrival delay + scheduled duration - departure delay; NULL if any is NULL."""
    return _col(arr_delay) + _col(crs_elapsed) - _col(dep_delay)


def cancellation_reason(code: Column | str) -> Column:
    """Reason text for the exact (untrimmed, case-sensitive) code, else NULL."""
    c = _col(code)
    expr = None
    for k, v in CANCELLATION_REASONS.items():
        expr = F.when(c == k, v) if expr is None else expr.when(c == k, v)
    return expr.otherwise(F.lit(None).cast("string"))


def is_delayed(arr_delay: Column | str, cancelled: Column | str) -> Column:
    """NULL for a cancelled flight, else arrival delay strictly above 15
    minutes; a missing delay counts as not delayed."""
    return (F.when(_col(cancelled), F.lit(None).cast("boolean"))
            .otherwise(F.coalesce(_col(arr_delay) > DELAY_THRESHOLD_MINUTES, F.lit(False))))


def flag(c: Column | str) -> Column:
    """0/1 double (NULL or NaN as 0) to boolean."""
    return F.coalesce(nan_to_null(c), F.lit(0.0)) == 1.0
