"""Delay, traffic and weather analyses over the fact table.

Each function takes the fact (and small dimensions where needed) and returns
a lazy aggregate. Every grouping is a hash aggregate with map-side partial
aggregation, so a carrier or hub holding a large share of flights is reduced
before the shuffle; results are small and rate columns are computed on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.dates import is_us_holiday, is_weekend
from tarmac.schemas import DELAY_CAUSES


def _count_true(c: str) -> Column:
    return F.count_if(F.col(c))


def _pct(num: Column, den: Column) -> Column:
    """100 * num / den as a double, NULL when den is 0."""
    return F.try_divide(num * 100.0, den.cast("double"))


def pct_2dp(num: Column, den: Column) -> Column:
    """100 * num / den rounded half up to two decimals, exact (decimal
    arithmetic), NULL when den is 0."""
    ratio = F.try_divide(num.cast("decimal(38,6)") * 100, den.cast("decimal(38,0)"))
    return F.round(ratio, 2).cast("decimal(5,2)")


def delay_counts() -> list[Column]:
    """flights, flagged (non-NULL is_delayed) and delayed (true) counts."""
    return [F.count(F.lit(1)).alias("flights"),
            F.count("is_delayed").alias("flagged"),
            _count_true("is_delayed").alias("delayed")]


def route_delay_stats(fact: DataFrame) -> DataFrame:
    """Per directed route: flights, cancellations, mean arrival delay,
    delay rate and mean distance."""
    return (fact.groupBy("origin_airport_code", "dest_airport_code")
            .agg(*delay_counts(), _count_true("cancelled").alias("cancelled"),
                 F.avg("arr_delay").alias("mean_arr_delay"),
                 F.avg("distance").alias("mean_distance"))
            .select("origin_airport_code", "dest_airport_code", "flights", "cancelled",
                    "mean_arr_delay", "delayed",
                    _pct(F.col("delayed"), F.col("flagged")).alias("delay_rate_pct"),
                    "mean_distance"))


def _airport_roles(fact: DataFrame, *extra: str) -> DataFrame:
    """Each fact row twice: as a departure of its origin and an arrival at
    its destination (one scan, one shuffle for the aggregate after it)."""
    return fact.select(F.explode(F.array(
        F.struct(F.col("origin_airport_code").alias("airport_code"), F.lit(True).alias("is_dep"),
                 *[F.col(c) for c in extra]),
        F.struct(F.col("dest_airport_code").alias("airport_code"), F.lit(False).alias("is_dep"),
                 *[F.col(c) for c in extra]),
    )).alias("r")).select("r.*")


def airport_daily_traffic(fact: DataFrame) -> DataFrame:
    """Departures, arrivals and cancelled departures per airport and day."""
    roles = _airport_roles(fact, "flight_date", "cancelled")
    return (roles.groupBy("airport_code", "flight_date")
            .agg(F.count_if(F.col("is_dep")).alias("departures"),
                 F.count_if(~F.col("is_dep")).alias("arrivals"),
                 F.count_if(F.col("is_dep") & F.col("cancelled")).alias("cancelled_departures")))


def taxi_time_by_airport(fact: DataFrame) -> DataFrame:
    """Mean taxi-out of departures and taxi-in of arrivals per airport."""
    roles = _airport_roles(fact, "taxi_out", "taxi_in")
    out = F.when(F.col("is_dep"), F.col("taxi_out"))
    inn = F.when(~F.col("is_dep"), F.col("taxi_in"))
    return (roles.groupBy("airport_code")
            .agg(F.count(out).alias("n_out"), F.avg(out).alias("mean_taxi_out"),
                 F.count(inn).alias("n_in"), F.avg(inn).alias("mean_taxi_in")))


def delay_cause_breakdown(fact: DataFrame) -> DataFrame:
    """Delay minutes per airline and cause, with each cause's share of the
    airline's cause minutes (NULL when the airline has none)."""
    sums = fact.groupBy("airline_code").agg(*[
        F.sum(col).alias(cause) for cause, col in DELAY_CAUSES])
    total = sum((F.col(cause) for cause, _ in DELAY_CAUSES[1:]), F.col(DELAY_CAUSES[0][0]))
    long = sums.select("airline_code", total.alias("_total"), F.explode(F.array(*[
        F.struct(F.lit(cause).alias("cause"), F.col(cause).alias("minutes"))
        for cause, _ in DELAY_CAUSES])).alias("c"))
    return long.select("airline_code", "c.cause", F.coalesce("c.minutes", F.lit(0.0)).alias("minutes"),
                       F.when(F.col("_total") != 0, F.col("c.minutes") / F.col("_total"))
                       .alias("share"))


def cancellation_by_month(fact: DataFrame) -> DataFrame:
    """Cancelled flights per year, month and reason ('Unknown' for NULL),
    with their share of all the month's flights."""
    dated = fact.select(F.year("flight_date").alias("year"), F.month("flight_date").alias("month"),
                        "cancelled",
                        F.coalesce("cancellation_reason", F.lit("Unknown")).alias("reason"))
    per_reason = (dated.filter("cancelled").groupBy("year", "month", "reason")
                  .agg(F.count(F.lit(1)).alias("cancelled_flights")))
    per_month = dated.groupBy("year", "month").agg(F.count(F.lit(1)).alias("_month_flights"))
    return (per_reason.join(per_month, ["year", "month"])
            .select("year", "month", F.col("reason").alias("cancellation_reason"),
                    "cancelled_flights",
                    (F.col("cancelled_flights") / F.col("_month_flights")).alias("share")))


def holiday_delay_comparison(fact: DataFrame) -> DataFrame:
    """Delays on US holidays, weekends and ordinary weekdays.

    The date dimension's attributes are pure functions of the date, so they
    are computed on the fact's date instead of joining the dimension.
    """
    dated = fact.select("is_delayed", "arr_delay",
                        is_us_holiday("flight_date").alias("is_us_holiday"),
                        is_weekend("flight_date").alias("is_weekend"))
    return (dated.groupBy("is_us_holiday", "is_weekend")
            .agg(*delay_counts(), F.avg("arr_delay").alias("mean_arr_delay"))
            .select("is_us_holiday", "is_weekend", "flights", "flagged", "delayed",
                    _pct(F.col("delayed"), F.col("flagged")).alias("delay_rate_pct"),
                    "mean_arr_delay"))


def adverse_weather_impact(fact: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Cancellation and delay rates and mean departure delay by weather
    condition at departure (adverse, benign, unknown) and part of day."""
    w = F.broadcast(dim_weather.select(F.col("category_id").alias("weather_category_id"),
                                       "is_adverse"))
    cond = (F.when(F.col("is_adverse").isNull(), "unknown")
            .when(F.col("is_adverse"), "adverse").otherwise("benign"))
    return (fact.join(w, "weather_category_id", "left")
            .groupBy(cond.alias("condition"), "time_block")
            .agg(*delay_counts(), _count_true("cancelled").alias("_cancelled"),
                 F.avg("dep_delay").alias("mean_dep_delay"))
            .select("condition", "time_block", "flights",
                    (F.col("_cancelled") / F.col("flights")).alias("cancel_rate"),
                    F.try_divide(F.col("delayed").cast("double"), F.col("flagged")).alias("delay_rate"),
                    "mean_dep_delay"))


def carrier_monthly_trend(fact: DataFrame) -> DataFrame:
    """Monthly delay rate per airline with the change from the previous
    month of the same year (NULL when that month has no row)."""
    monthly = (fact.filter(F.col("airline_code").isNotNull())
               .groupBy("airline_code", F.year("flight_date").alias("year"),
                        F.month("flight_date").alias("month"))
               .agg(*delay_counts())
               .withColumn("delay_rate_pct", _pct(F.col("delayed"), F.col("flagged"))))
    # A range frame of exactly one month back: an absent month gives NULL.
    prev = Window.partitionBy("airline_code", "year").orderBy("month").rangeBetween(-1, -1)
    return (monthly.withColumn("prev_delay_rate_pct", F.first("delay_rate_pct").over(prev))
            .select("airline_code", "year", "month", "flights", "delay_rate_pct",
                    "prev_delay_rate_pct",
                    (F.col("delay_rate_pct") - F.col("prev_delay_rate_pct")).alias("change_pct")))


def worst_routes_top_k(fact: DataFrame, k: int = 10, min_flagged: int = 50) -> DataFrame:
    """The k routes with the highest delay rate among routes with at least
    `min_flagged` flights that have a delay flag; ties by origin, dest."""
    routes = (fact.groupBy("origin_airport_code", "dest_airport_code")
              .agg(F.count("is_delayed").alias("flagged"), _count_true("is_delayed").alias("delayed"))
              .filter(F.col("flagged") >= min_flagged)
              .withColumn("delay_rate_pct", _pct(F.col("delayed"), F.col("flagged"))))
    order = [F.col("delay_rate_pct").desc(), F.col("origin_airport_code").asc(),
             F.col("dest_airport_code").asc()]
    # orderBy + limit plans a per-partition top-k; the rank window then runs over k rows.
    top = routes.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "origin_airport_code", "dest_airport_code", "flagged", "delayed",
                      "delay_rate_pct")


def hourly_departure_profile(fact: DataFrame) -> DataFrame:
    """Flights, mean departure delay and delay rate by scheduled hour."""
    return (fact.groupBy("dep_hour")
            .agg(*delay_counts(), F.avg("dep_delay").alias("mean_dep_delay"))
            .select("dep_hour", "flights", "mean_dep_delay",
                    _pct(F.col("delayed"), F.col("flagged")).alias("delay_rate_pct")))


def weather_coverage_by_airport(fact: DataFrame) -> DataFrame:
    """Per origin: flights, flights without weather, and coverage percent."""
    return (fact.groupBy("origin_airport_code")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("weather_category_id").isNull()).alias("without_weather"))
            .withColumn("coverage_pct",
                        (F.col("flights") - F.col("without_weather")) * 100.0 / F.col("flights")))


def weather_coverage(fact: DataFrame) -> DataFrame:
    """Share of fact flights carrying a weather category."""
    return (fact.agg(F.count(F.lit(1)).alias("fact_rows"),
                     F.count("weather_category_id").alias("with_weather"))
            .withColumn("coverage_pct", _pct(F.col("with_weather"), F.col("fact_rows"))))


def delay_rate(fact: DataFrame) -> DataFrame:
    """Overall delay rate of non-cancelled flights, two decimals."""
    return (fact.agg(F.count("is_delayed").alias("flagged"), _count_true("is_delayed").alias("delayed"))
            .withColumn("delay_rate_pct", pct_2dp(F.col("delayed"), F.col("flagged"))))


def delay_by_airline_weather(fact: DataFrame, dim_airline: DataFrame,
                             dim_weather: DataFrame) -> DataFrame:
    """Flights, total arrival delay and delay rate by airline and weather
    category; missing members show as 'Unknown'."""
    w = F.broadcast(dim_weather.select(F.col("category_id").alias("weather_category_id"),
                                       "weather_category"))
    joined = fact.join(dim_airline, "airline_code", "left").join(w, "weather_category_id", "left")
    return (joined.groupBy("airline_code",
                           F.coalesce("airline_name", F.lit("Unknown")).alias("airline_name"),
                           F.coalesce("weather_category", F.lit("Unknown")).alias("weather_category"))
            .agg(*delay_counts(), F.sum("arr_delay").alias("_arr"))
            .select("airline_code", "airline_name", "weather_category", "flights",
                    F.coalesce("_arr", F.lit(0.0)).alias("total_arr_delay"), "delayed",
                    pct_2dp(F.col("delayed"), F.col("flagged")).alias("delay_rate_pct")))


# ------------------------------------------------------------ approximate

def approx_distinct_routes(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per airline: exact flight count and a HyperLogLog++ estimate of the
    distinct routes it flies (relative standard deviation `rsd`)."""
    route = F.struct("origin_airport_code", "dest_airport_code")
    return fact.groupBy("airline_code").agg(
        F.count(F.lit(1)).alias("exact_flights"),
        F.approx_count_distinct(route, rsd).alias("est_routes"))


def approx_delay_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per airline: median, 90th and 99th percentile of arrival delay from
    Spark's mergeable quantile sketch (rank error about 1/accuracy)."""
    q = F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], accuracy)
    return (fact.filter(F.col("arr_delay").isNotNull()).groupBy("airline_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("airline_code", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_origins(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Origins with at least `min_share` of all fact flights.

    Airports are few, so per-origin counts from a partially aggregated
    group-by are exact and cheap; the share test runs on that small table.
    """
    counts = fact.groupBy("origin_airport_code").agg(F.count(F.lit(1)).alias("est_flights"))
    total = F.sum("est_flights").over(Window.partitionBy())
    return (counts.withColumn("_n", total)
            .filter(F.col("est_flights") >= F.col("_n") * min_share)
            .select("origin_airport_code", "est_flights"))


def airport_hour_congestion(fact: DataFrame) -> DataFrame:
    """Per origin airport and scheduled hour: departures, that hour's share
    of the airport's departures, and its delay rate, to show where banks of
    departures go with delays. The share is a window over the small
    per-airport-hour result, never over flight rows."""
    per_hour = (fact.groupBy("origin_airport_code", "dep_hour")
                .agg(F.count(F.lit(1)).alias("departures"), F.count("is_delayed").alias("_flagged"),
                     _count_true("is_delayed").alias("_delayed"),
                     F.avg("dep_delay").alias("mean_dep_delay")))
    airport_total = F.sum("departures").over(Window.partitionBy("origin_airport_code"))
    return per_hour.select(
        "origin_airport_code", "dep_hour", "departures",
        (F.col("departures") / airport_total).alias("share_of_airport"),
        _pct(F.col("_delayed"), F.col("_flagged")).alias("delay_rate_pct"), "mean_dep_delay")


def route_weather_sensitivity(fact: DataFrame, dim_weather: DataFrame, min_flagged: int = 20) -> DataFrame:
    """Per route: delay rate under adverse and under benign origin weather
    and their difference, for routes with at least `min_flagged` flagged
    flights in each condition. Flights without weather are left out."""
    w = F.broadcast(dim_weather.select(F.col("category_id").alias("weather_category_id"), "is_adverse"))
    joined = fact.join(w, "weather_category_id", "inner")
    adverse, benign = F.col("is_adverse"), ~F.col("is_adverse")
    per_route = joined.groupBy("origin_airport_code", "dest_airport_code").agg(
        F.count(F.when(adverse, F.col("is_delayed"))).alias("adverse_flagged"),
        F.count_if(adverse & F.col("is_delayed")).alias("adverse_delayed"),
        F.count(F.when(benign, F.col("is_delayed"))).alias("benign_flagged"),
        F.count_if(benign & F.col("is_delayed")).alias("benign_delayed"))
    adverse_rate = _pct(F.col("adverse_delayed"), F.col("adverse_flagged"))
    benign_rate = _pct(F.col("benign_delayed"), F.col("benign_flagged"))
    return (per_route
            .filter((F.col("adverse_flagged") >= min_flagged) & (F.col("benign_flagged") >= min_flagged))
            .select("origin_airport_code", "dest_airport_code", "adverse_flagged",
                    adverse_rate.alias("adverse_delay_rate_pct"), "benign_flagged",
                    benign_rate.alias("benign_delay_rate_pct"),
                    (adverse_rate - benign_rate).alias("difference_pct")))


def delay_change(fact: DataFrame, before: int, after: int) -> DataFrame:
    """Split each airline's change in delay rate between two years into the effect
    of flying other routes and that of punctuality on its routes.

    A route flown in one year only has no share in the other and the same rate in
    both. The two effects add up to the change of the rate.
    """
    year = F.year("flight_date")
    late = F.col("is_delayed").cast("int")
    routes = fact.where("is_delayed is not null and airline_code is not null").where(year.isin(before, after)).groupBy(
        "airline_code", "origin_airport_code", "dest_airport_code").agg(*[
            c.alias(f"{n}_{when}") for when, y in (("before", before), ("after", after))
            for n, c in (("flights", F.count_if(year == y)), ("delayed", F.coalesce(F.sum(F.when(year == y, late)), F.lit(0))))])
    totals = routes.groupBy("airline_code").agg(*[
        F.sum(f"{n}_{when}").alias(f"all_{n}_{when}") for n in ("flights", "delayed") for when in ("before", "after")])

    def ratio(part: str, whole: str) -> Column:
        return F.try_divide(F.col(part).cast("double"), F.col(whole))

    rates = [100 * ratio(f"delayed_{when}", f"flights_{when}") for when in ("before", "after")]
    rate_before, rate_after = F.coalesce(*rates), F.coalesce(*rates[::-1])
    share_before, share_after = (ratio(f"flights_{when}", f"all_flights_{when}") for when in ("before", "after"))
    keys = ["airline_code", *totals.columns[1:]]
    return routes.join(totals, "airline_code").groupBy(*keys).agg(
        F.count_if(F.col("flights_before") == 0).alias("routes_added"), F.count_if(F.col("flights_after") == 0).alias("routes_dropped"),
        F.round(F.sum((share_after - share_before) * (rate_before + rate_after) / 2), 6).alias("mix_effect"),
        F.round(F.sum((rate_after - rate_before) * (share_before + share_after) / 2), 6).alias("punctuality_effect")).select(
        "airline_code", F.col("all_flights_before").alias("flights_before"), F.col("all_flights_after").alias("flights_after"),
        (100 * ratio("all_delayed_before", "all_flights_before")).alias("rate_before_pct"),
        (100 * ratio("all_delayed_after", "all_flights_after")).alias("rate_after_pct"),
        "routes_added", "routes_dropped", "mix_effect", "punctuality_effect")
