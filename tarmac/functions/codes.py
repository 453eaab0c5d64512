"""Text clean-up for codes, names, cities and regions.

All functions map a Column to a Column and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() treats as white space (Unicode
# White_Space plus the four ASCII separators U+001C..U+001F), so stripping in
# Spark gives exactly what the pandas loaders produced.
WHITESPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, keeping inner white space.

    Trimming against the full Unicode set is costly per value, so it runs
    only when the first or last character is white space; other values pass
    through unchanged.
    """
    c = _col(c)
    edge = F.substring(c, 1, 1).isin(*WHITESPACE) | F.substring(c, -1, 1).isin(*WHITESPACE)
    return F.when(edge, F.btrim(c, F.lit(WHITESPACE))).otherwise(c)


def normalize_code(c: Column | str) -> Column:
    """Strip outer white space and upper-case; NULL stays NULL, blank becomes ''."""
    return F.upper(strip(c))


def city_name(c: Column | str) -> Column:
    """'Dallas/Fort Worth, TX' -> 'Dallas/Fort Worth': text before the first comma, stripped."""
    return strip(F.substring_index(_col(c), ",", 1))


def state_from_region(c: Column | str) -> Column:
    """ISO region to state: 'US-CA' -> 'CA', 'US' -> NULL, any other prefix kept ('PR-U-A' -> 'PR')."""
    parts = F.split(_col(c), "-")
    prefix = F.get(parts, 0)
    return F.when(prefix == "US", F.get(parts, 1)).otherwise(prefix)


def strip_country_prefix(c: Column | str) -> Column:
    """Remove every literal 'US-' ('US-CA' -> 'CA'; 'PR-U-A' is unchanged)."""
    return F.replace(_col(c), F.lit("US-"), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for an empty or all-white-space string (NULL for NULL)."""
    return strip(c) == ""
