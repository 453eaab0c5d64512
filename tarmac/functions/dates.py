"""Date parsing and calendar attributes.

The US federal holiday flag is a pure expression of the date, so the date
dimension needs no calendar table, no join and no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.codes import _col, strip

# Accepted flight-date layouts, month first, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")
DATETIME_FORMATS = ("M/d/yyyy h:mm:ss a",)


def parse_mixed_date(c: Column | str,
                     date_formats: tuple[str, ...] = DATE_FORMATS,
                     datetime_formats: tuple[str, ...] = DATETIME_FORMATS) -> Column:
    """Parse text in any of the given layouts into a date, dropping a time part.

    Outer white space is ignored. NULL, empty or unreadable text (month 13,
    30 February, words) gives NULL instead of failing the job.
    """
    text = strip(c)
    tries = [F.try_to_date(text, fmt) for fmt in date_formats]
    tries += [F.to_date(F.try_to_timestamp(text, F.lit(fmt))) for fmt in datetime_formats]
    if (tuple(date_formats), tuple(datetime_formats)) == (DATE_FORMATS, DATETIME_FORMATS):
        # Only one default layout can match a given shape of text, so each
        # value is parsed once instead of failing through the others.
        iso, us_date, us_datetime = tries
        slash, space = text.contains("/"), text.contains(" ")
        return F.when(slash & space, us_datetime).when(slash, us_date).otherwise(iso)
    return F.coalesce(*tries)


def day_name(d: Column | str) -> Column:
    """Full English day name, 'Monday' ... 'Sunday'."""
    return F.date_format(_col(d), "EEEE")


def is_weekend(d: Column | str) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)


def _fixed_date_holiday(d: Column) -> Column:
    """The day itself is a fixed-date federal holiday (Juneteenth from 2021)."""
    m, day = F.month(d), F.dayofmonth(d)
    return (
        ((m == 1) & (day == 1))
        | ((m == 6) & (day == 19) & (F.year(d) >= 2021))
        | ((m == 7) & (day == 4))
        | ((m == 11) & (day == 11))
        | ((m == 12) & (day == 25))
    )


def is_us_holiday(d: Column | str) -> Column:
    """US federal holiday or its observed day.

    Fixed dates (1 January, 19 June from 2021, 4 July, 11 November,
    25 December) flag the day itself, the Friday before when they fall on a
    Saturday and the Monday after when they fall on a Sunday. Weekday rules:
    third Monday of January and of February, last Monday of May, first Monday
    of September, second Monday of October, fourth Thursday of November.
    """
    d = _col(d)
    m, day, dow = F.month(d), F.dayofmonth(d), F.dayofweek(d)
    monday, thursday, friday = 2, 5, 6
    observed = (
        _fixed_date_holiday(d)
        | ((dow == friday) & _fixed_date_holiday(F.date_add(d, 1)))
        | ((dow == monday) & _fixed_date_holiday(F.date_sub(d, 1)))
    )
    weekday_rule = (
        ((m == 1) & (dow == monday) & day.between(15, 21))
        | ((m == 2) & (dow == monday) & day.between(15, 21))
        | ((m == 5) & (dow == monday) & (day >= 25))
        | ((m == 9) & (dow == monday) & (day <= 7))
        | ((m == 10) & (dow == monday) & day.between(8, 14))
        | ((m == 11) & (dow == thursday) & day.between(22, 28))
    )
    return F.when(d.isNull(), F.lit(None)).otherwise(observed | weekday_rule)


def calendar_attributes(d: Column | str) -> list[Column]:
    """year, quarter, month, day_of_week, is_weekend, is_us_holiday of a date."""
    d = _col(d)
    return [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        day_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
        is_us_holiday(d).alias("is_us_holiday"),
    ]
