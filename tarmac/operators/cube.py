"""Cube queries over the star schema, as DataFrame joins and groupings.

The cube has five dimension roles (airline, origin airport, destination
airport, date, weather), sixteen summed measures and a flight count. Queries
join only the roles they name, with broadcast dimensions; rollups and cubes
use Spark's grouping sets, and `grouping()` tells an "All" subtotal from a
NULL member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tarmac.functions.dates import calendar_attributes
from tarmac.schemas import MEASURES

KEYS = ("airline_code", "origin_airport_code", "dest_airport_code", "flight_date",
        "weather_category_id")

AIRPORT_ATTRIBUTES = ("airport_name", "city", "state", "latitude", "longitude", "timezone", "type")
DATE_ATTRIBUTES = ("year", "quarter", "month", "day_of_week", "is_weekend", "is_us_holiday")
WEATHER_ATTRIBUTES = ("wmo_code_from", "wmo_code_to", "wmo_description", "weather_category",
                      "is_adverse")

# Attribute name in a star row -> the role that provides it.
ATTRIBUTE_ROLE = {
    "airline_name": "airline",
    **{f"origin_{a}": "origin" for a in AIRPORT_ATTRIBUTES},
    **{f"dest_{a}": "dest" for a in AIRPORT_ATTRIBUTES},
    **{a: "date" for a in DATE_ATTRIBUTES},
    **{a: "weather" for a in WEATHER_ATTRIBUTES},
}

STAR_MEASURES = ("arr_delay", "cancelled", "is_delayed")


def measure_sum(fact: DataFrame, m: str) -> Column:
    """Sum of a measure with NULLs skipped, 0 (of the sum's type) when all are NULL."""
    dtype = fact.schema[m].dataType
    if isinstance(dtype, DecimalType):
        out = DecimalType(min(38, dtype.precision + 10), dtype.scale)
        return F.coalesce(F.sum(m), F.lit(0).cast(out)).cast(out).alias(m)
    return F.coalesce(F.sum(m), F.lit(0.0)).alias(m)


def star_join(fact: DataFrame, dim_airline: DataFrame | None = None,
              dim_airport: DataFrame | None = None, dim_weather: DataFrame | None = None,
              roles: tuple[str, ...] = ("airline", "origin", "dest", "date", "weather"),
              airline_attrs: tuple[str, ...] = ("airline_name",),
              airport_attrs: tuple[str, ...] = ("city", "state", "timezone"),
              weather_attrs: tuple[str, ...] = ("weather_category", "is_adverse"),
              measures: tuple[str, ...] = STAR_MEASURES) -> DataFrame:
    """Each fact row with the attributes of the roles asked for.

    Left joins on keys that are unique in each dimension, so a fact row is
    never dropped or repeated and a missing key gives NULL attributes. A fact
    without flight_id gives star rows without it. Date
    attributes are computed from the date, which is what the date dimension
    holds for every date it lists.
    """
    df = fact
    if "airline" in roles:
        df = df.join(dim_airline.select("airline_code", *airline_attrs), "airline_code", "left")
    for role in ("origin", "dest"):
        if role in roles:
            side = dim_airport.select(
                F.col("airport_code").alias(f"{role}_airport_code"),
                *[F.col(a).alias(f"{role}_{a}") for a in airport_attrs])
            df = df.join(side, f"{role}_airport_code", "left")
    if "weather" in roles:
        side = F.broadcast(dim_weather.select(F.col("category_id").alias("weather_category_id"),
                                              *weather_attrs))
        df = df.join(side, "weather_category_id", "left")
    if "date" in roles:
        df = df.select("*", *calendar_attributes("flight_date"))
    cols = [c for c in ("flight_id",) if c in fact.columns]
    cols += ["airline_code", *(airline_attrs if "airline" in roles else ())]
    for role in ("origin", "dest"):
        cols += [f"{role}_airport_code"] + ([f"{role}_{a}" for a in airport_attrs]
                                            if role in roles else [])
    cols += ["flight_date"] + (list(DATE_ATTRIBUTES) if "date" in roles else [])
    cols += ["dep_hour", "time_block", "weather_category_id"]
    if "weather" in roles:
        cols += list(weather_attrs)
    cols += [m for m in measures if m not in cols]
    return df.select(*cols)


def measure_totals(fact: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Grand totals: flights and the sixteen summed measures.

    Takes fact rows, or sums of them with their count in `flights`.
    """
    if "flights" in fact.columns:
        return fact.agg(F.coalesce(F.sum("flights"), F.lit(0)).alias("flights"), *[
            F.coalesce(F.sum(m), F.lit(0)).cast(fact.schema[m].dataType).alias(m) for m in measures])
    return fact.agg(F.count(F.lit(1)).alias("flights"), *[measure_sum(fact, m) for m in measures])


def roles_for(columns: list[str]) -> tuple[str, ...]:
    return tuple(sorted({ATTRIBUTE_ROLE[c] for c in columns if c in ATTRIBUTE_ROLE}))


def slice_and_dice(fact: DataFrame, dims: dict[str, DataFrame], by: list[str],
                   where: dict[str, object] | None = None,
                   aggregates: dict[str, Column] | None = None) -> DataFrame:
    """Measures grouped by any star attributes, filtered on others.

    `where` maps attributes to required values (NULL never matches). Only
    the roles that `by` and `where` name are joined. `aggregates` maps output
    names to aggregate columns over star rows; by default the flight count,
    arrival-delay and distance sums and delayed flights.
    """
    where = where or {}
    needed = list(by) + list(where)
    roles = roles_for(needed)
    airport_attrs = tuple(sorted({c.split("_", 1)[1] for c in needed
                                  if c.startswith(("origin_", "dest_")) and c in ATTRIBUTE_ROLE}))
    weather_attrs = tuple(c for c in WEATHER_ATTRIBUTES if c in needed)
    star = star_join(fact, dims.get("airline"), dims.get("airport"), dims.get("weather"),
                     roles=roles, airport_attrs=airport_attrs or ("city",),
                     weather_attrs=weather_attrs or ("weather_category",),
                     measures=("arr_delay", "distance", "is_delayed", "cancelled"))
    for col, value in where.items():
        star = star.filter(F.col(col) == F.lit(value))
    aggregates = aggregates or {
        "flights": F.count(F.lit(1)),
        "arr_delay_sum": F.coalesce(F.sum("arr_delay"), F.lit(0.0)),
        "distance_sum": F.coalesce(F.sum("distance"), F.lit(0.0)),
        "delayed": F.count_if(F.col("is_delayed")),
    }
    return star.groupBy(*by).agg(*[c.alias(n) for n, c in aggregates.items()])


def _basic_measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("flights"),
            F.coalesce(F.sum("arr_delay"), F.lit(0.0)).alias("arr_delay_sum")]


def _or_empty_total(totals: DataFrame, **labels) -> DataFrame:
    """`totals`, or a total row with `labels` if there are none.

    The test uses every column, so that both branches share one aggregation.
    """
    nothing = totals.agg(F.max(F.struct("*")).alias("_any")).where("_any is null")
    row = nothing.select(*[
        F.lit(labels.get(f.name, 0 if f.dataType.typeName() in ("long", "double") else None)).cast(f.dataType).alias(f.name)
        for f in totals.schema.fields])
    return totals.unionByName(row)


def date_hierarchy_rollup(fact: DataFrame) -> DataFrame:
    """Month, quarter, year and grand-total rows along year > quarter > month.

    Months are always under their year, so July 2022 and July 2023 differ.
    Takes fact rows, or the stored aggregate of `plans.cube_store`.
    """
    if "flights" in fact.columns:
        counts = [F.sum(c).alias(c) for c in ("flights", "delayed", "flagged")]
        source = ["flights", "arr_delay", "delayed", "flagged"]
    else:
        counts = [F.count(F.lit(1)).alias("flights"), F.count_if(F.col("is_delayed")).alias("delayed"),
                  F.count("is_delayed").alias("flagged")]
        source = ["arr_delay", "is_delayed"]
    level = (F.when(F.grouping_id() == 0, "month").when(F.grouping_id() == 1, "quarter")
             .when(F.grouping_id() == 3, "year").otherwise("all"))
    totals = (fact.select(F.year("flight_date").alias("year"), F.quarter("flight_date").alias("quarter"),
                        F.month("flight_date").alias("month"), *source)
            .rollup("year", "quarter", "month")
            .agg(*counts, F.coalesce(F.sum("arr_delay"), F.lit(0.0)).alias("arr_delay_sum"), level.alias("level"))
            .select("level", "year", "quarter", "month", "flights", "arr_delay_sum",
                    "delayed", "flagged"))
    return _or_empty_total(totals, level="all")


def cross_totals(fact: DataFrame, a: str = "airline_code", b: str = "time_block") -> DataFrame:
    """All four grouping combinations of two attributes, with flags telling
    each attribute's All level from a NULL member."""
    totals = (fact.cube(a, b)
            .agg(*_basic_measures(), F.count_if(F.col("cancelled")).alias("cancelled_flights"),
                 (F.grouping(a) == 1).alias("_all_a"), (F.grouping(b) == 1).alias("_all_b"))
            .select(a, b, F.col("_all_a").alias("all_airlines"), F.col("_all_b").alias("all_blocks"),
                    "flights", "arr_delay_sum", "cancelled_flights"))
    return _or_empty_total(totals, all_airlines=True, all_blocks=True)


def weather_unknown_member(fact: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Totals per weather category, flights without weather kept under a
    visible 'Unknown' member, plus the 'All' total."""
    w = F.broadcast(dim_weather.select(F.col("category_id").alias("weather_category_id"),
                                       "weather_category"))
    member = F.coalesce(F.col("weather_category"), F.lit("Unknown")).alias("member")
    totals = (fact.join(w, "weather_category_id", "left").select(member, "arr_delay", "is_delayed")
            .rollup("member")
            .agg(*_basic_measures(), F.count_if(F.col("is_delayed")).alias("delayed"),
                 (F.grouping("member") == 1).alias("is_total"))
            .select(F.when(F.col("is_total"), F.lit("All")).otherwise(F.col("member"))
                    .alias("weather_category"), "is_total", "flights", "arr_delay_sum", "delayed"))
    return _or_empty_total(totals, weather_category="All", is_total=True)


def key_grain_aggregate(fact: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """All measures by the five dimension keys (NULL keys group together);
    coarser queries re-aggregate it by summing sums and counts."""
    return fact.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("flights"),
                                   *[measure_sum(fact, m) for m in measures])


class DuplicateKeyError(ValueError):
    """A dimension holds a key more than once."""


def assert_unique_key(dim: DataFrame, key: str, name: str) -> None:
    dup = dim.groupBy(key).count().filter("count > 1").limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{name}: key {key}={dup[0][key]!r} occurs {dup[0]['count']} times")


def _key_text(c: Column, dtype) -> Column:
    if dtype.typeName() == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def dimension_members(dims: dict[str, tuple[DataFrame, str, tuple[str, ...]]]) -> DataFrame:
    """Members of browsable attributes: one row per dimension, attribute and
    distinct non-NULL value, with how many keys carry it and the smallest.

    `dims` maps a dimension name to (table, key column, attributes). A
    dimension holding a key twice is refused before anything is listed.
    """
    parts = []
    for name, (dim, key, attrs) in dims.items():
        assert_unique_key(dim, key, name)
        key_type = dim.schema[key].dataType
        long = dim.select(key, F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("member"))
            for a in attrs])).alias("m")).select(key, "m.*").filter(F.col("member").isNotNull())
        parts.append(long.groupBy("attribute", "member")
                     .agg(F.count(F.lit(1)).alias("key_count"), F.min(key).alias("_k"))
                     .select(F.lit(name).alias("dimension"), "attribute", "member", "key_count",
                             _key_text(F.col("_k"), key_type).alias("first_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
