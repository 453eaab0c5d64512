import math

import pandas as pd
import pytest

from tarmac.operators import cube
from tarmac.plans import analytics
from tarmac.plans.dimensions import WEATHER_CATEGORIES
from tarmac.plans.model import FlightModel
from tests import brute_force_model as ref


@pytest.fixture(scope="module")
def both(spark, request, data_root):
    folder = f"{data_root}/sf0.001"
    m = FlightModel(spark, folder)
    fact = m.fact().cache()
    pdf = pd.DataFrame(ref.fact(folder))
    return m, fact, pdf


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, (int, float)) or hasattr(a, "as_tuple"):
        return abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(b)))
    return a == b


def as_map(rows, keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def assert_same(spark_df, expected: pd.DataFrame, keys):
    got = as_map([r.asDict() for r in spark_df.collect()], keys)
    exp_rows = [{k: (None if (isinstance(v, float) and math.isnan(v)) else v) for k, v in r.items()}
                for r in expected.to_dict("records")]
    exp = as_map(exp_rows, keys)
    assert set(got) == set(exp)
    for k, e in exp.items():
        for col, v in e.items():
            assert close(got[k][col], v), (k, col, got[k][col], v)


def count_true(series) -> int:
    """Rows whose flag is true (NULL and false are not)."""
    return sum(1 for v in series if v is not None and not (isinstance(v, float) and math.isnan(v)) and bool(v))


def rate(delayed, flagged):
    return None if flagged == 0 else 100.0 * delayed / flagged


def grouped(pdf, keys):
    return pdf.groupby(keys, dropna=False)


def test_route_delay_stats(both):
    _, fact, pdf = both
    rows = []
    for (o, d), g in grouped(pdf, ["origin_airport_code", "dest_airport_code"]):
        flagged = g["is_delayed"].notna().sum()
        delayed = count_true(g["is_delayed"])
        rows.append({"origin_airport_code": o, "dest_airport_code": d, "flights": len(g),
                     "cancelled": int(g["cancelled"].sum()),
                     "mean_arr_delay": g["arr_delay"].mean() if g["arr_delay"].notna().any() else None,
                     "delayed": int(delayed), "delay_rate_pct": rate(delayed, flagged),
                     "mean_distance": g["distance"].mean() if g["distance"].notna().any() else None})
    assert_same(analytics.route_delay_stats(fact), pd.DataFrame(rows),
                ["origin_airport_code", "dest_airport_code"])


def test_airport_daily_traffic_law_and_values(both):
    _, fact, pdf = both
    got = analytics.airport_daily_traffic(fact).toPandas()
    assert got["departures"].sum() == got["arrivals"].sum() == len(pdf)
    dep = pdf.groupby(["origin_airport_code", "flight_date"]).size()
    for (a, d), n in dep.items():
        row = got[(got.airport_code == a) & (got.flight_date == d)]
        assert int(row.departures.iloc[0]) == n


def test_delay_cause_breakdown(both):
    _, fact, pdf = both
    got = {(r.airline_code, r.cause): r for r in analytics.delay_cause_breakdown(fact).collect()}
    causes = {"carrier": "carrier_delay", "weather": "weather_delay", "nas": "nas_delay",
              "security": "security_delay", "late_aircraft": "late_aircraft_delay"}
    for code, g in grouped(pdf, ["airline_code"]):
        code = code[0] if isinstance(code, tuple) else code
        code = None if (isinstance(code, float) and math.isnan(code)) else code
        total = sum(g[c].sum() for c in causes.values())
        for cause, col in causes.items():
            r = got[(code, cause)]
            assert close(r.minutes, g[col].sum())
            assert close(r.share, None if total == 0 else g[col].sum() / total)
    assert len(got) == 5 * pdf["airline_code"].nunique(dropna=False)


def test_cancellation_by_month(both):
    _, fact, pdf = both
    pdf = pdf.assign(year=pd.to_datetime(pdf.flight_date).dt.year, month=pd.to_datetime(pdf.flight_date).dt.month)
    month_total = pdf.groupby(["year", "month"]).size()
    c = pdf[pdf.cancelled].assign(reason=lambda x: x.cancellation_reason.fillna("Unknown"))
    rows = [{"year": y, "month": mth, "cancellation_reason": r, "cancelled_flights": len(g),
             "share": len(g) / month_total[(y, mth)]}
            for (y, mth, r), g in c.groupby(["year", "month", "reason"])]
    assert_same(analytics.cancellation_by_month(fact), pd.DataFrame(rows),
                ["year", "month", "cancellation_reason"])


def test_carrier_monthly_trend_previous_month_only(both):
    _, fact, pdf = both
    got = {(r.airline_code, r.year, r.month): r for r in analytics.carrier_monthly_trend(fact).collect()}
    for (code, y, mth), r in got.items():
        prev = got.get((code, y, mth - 1))
        want = prev.delay_rate_pct if prev else None
        assert close(r.prev_delay_rate_pct, want)
        if r.prev_delay_rate_pct is not None and r.delay_rate_pct is not None:
            assert close(r.change_pct, r.delay_rate_pct - r.prev_delay_rate_pct)
    assert all(code is not None for code, _, _ in got)


def test_worst_routes_top_k(both):
    _, fact, pdf = both
    got = analytics.worst_routes_top_k(fact, k=5, min_flagged=20).collect()
    stats = []
    for (o, d), g in grouped(pdf, ["origin_airport_code", "dest_airport_code"]):
        flagged = g["is_delayed"].notna().sum()
        if flagged >= 20:
            delayed = count_true(g["is_delayed"])
            stats.append((-100.0 * delayed / flagged, o, d, flagged, delayed))
    stats.sort()
    assert [(r.origin_airport_code, r.dest_airport_code) for r in got] == [(s[1], s[2]) for s in stats[:5]]
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_delay_by_airline_weather(both):
    m, fact, pdf = both
    names = ref.dim_airline(m.raw.folder)
    cats = {c[0]: c[4] for c in WEATHER_CATEGORIES}
    pdf = pdf.assign(wc=pdf.weather_category_id.map(lambda v: cats.get(v, "Unknown") if v == v and v is not None else "Unknown"))
    rows = []
    for (code, wc), g in grouped(pdf, ["airline_code", "wc"]):
        code = None if (isinstance(code, float) and math.isnan(code)) else code
        flagged = g["is_delayed"].notna().sum()
        delayed = count_true(g["is_delayed"])
        pct = ref.pct_half_up(delayed, flagged)
        rows.append({"airline_code": code, "weather_category": wc,
                     "airline_name": names.get(code, "Unknown"), "flights": len(g),
                     "total_arr_delay": g["arr_delay"].sum(), "delayed": delayed, "delay_rate_pct": pct})
    assert_same(analytics.delay_by_airline_weather(fact, m.dim_airline(), m.dim_weather()),
                pd.DataFrame(rows), ["airline_code", "weather_category"])


def test_cube_laws(both):
    m, fact, pdf = both
    totals = cube.measure_totals(fact).first()
    assert totals.flights == len(pdf)
    assert close(totals.arr_delay, pdf.arr_delay.sum())
    grain = cube.key_grain_aggregate(fact)
    sums = grain.groupBy().sum("flights", "arr_delay", "distance").first()
    assert sums[0] == len(pdf) and close(sums[1], totals.arr_delay) and close(sums[2], totals.distance)

    roll = cube.date_hierarchy_rollup(fact).toPandas()
    by_level = roll.groupby("level").flights.sum()
    assert by_level["month"] == by_level["quarter"] == by_level["year"] == by_level["all"] == len(pdf)

    ct = cube.cross_totals(fact).toPandas()
    grand = ct[ct.all_airlines & ct.all_blocks].flights.iloc[0]
    assert grand == len(pdf)
    assert ct[~ct.all_airlines & ct.all_blocks].flights.sum() == grand
    assert ct[ct.all_airlines & ~ct.all_blocks].flights.sum() == grand
    if pdf.airline_code.isna().any():
        assert ((~ct.all_airlines) & ct.airline_code.isna()).any()

    wu = cube.weather_unknown_member(fact, m.dim_weather()).toPandas()
    assert wu[wu.is_total].flights.iloc[0] == wu[~wu.is_total].flights.sum() == len(pdf)
    unknown = wu[(wu.weather_category == "Unknown") & ~wu.is_total]
    assert unknown.flights.sum() == pdf.weather_category_id.isna().sum()


def test_approximations_within_their_bounds(both):
    _, fact, pdf = both
    for r in analytics.approx_distinct_routes(fact).collect():
        g = pdf[pdf.airline_code.isna()] if r.airline_code is None else pdf[pdf.airline_code == r.airline_code]
        exact = len(g.groupby(["origin_airport_code", "dest_airport_code"]))
        assert r.exact_flights == len(g)
        assert abs(r.est_routes - exact) <= 0.05 * exact
    for r in analytics.approx_delay_quantiles(fact).collect():
        g = pdf[pdf.airline_code.isna()] if r.airline_code is None else pdf[pdf.airline_code == r.airline_code]
        vals = g.arr_delay.dropna()
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (vals < v).mean() <= q + 0.01 and (vals <= v).mean() >= q - 0.01
    n = len(pdf)
    got = {r.origin_airport_code: r.est_flights for r in analytics.approx_top_origins(fact).collect()}
    exact = pdf.groupby("origin_airport_code").size()
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got and abs(got[code] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert code not in got


def test_star_sides_from_directories_equal_the_dimensions(both):
    m, fact, _ = both
    by, where = ["origin_state", "time_block"], {"year": 2023, "is_adverse": True}
    full = {"airline": m.dim_airline(), "airport": m.dim_airport(), "weather": m.dim_weather()}
    lean = {"airline": m.airline_side(), "airport": m.airport_side(with_city=False),
            "weather": m.dim_weather()}
    a = cube.slice_and_dice(fact, full, by, where).collect()
    b = cube.slice_and_dice(fact, lean, by, where).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    names = cube.star_join(fact, m.dim_airline(), m.dim_airport(), m.dim_weather()).select("flight_id", "airline_name")
    lean_names = cube.star_join(fact, m.airline_side(), m.dim_airport(), m.dim_weather()).select("flight_id", "airline_name")
    assert sorted(names.collect()) == sorted(lean_names.collect())


def test_airport_hour_congestion_and_weather_sensitivity(both):
    m, fact, pdf = both
    got = {(r.origin_airport_code, r.dep_hour): r for r in analytics.airport_hour_congestion(fact).collect()}
    totals = pdf.groupby("origin_airport_code").size()
    for (o, h), g in grouped(pdf, ["origin_airport_code", "dep_hour"]):
        r = got[(o, h)]
        assert r.departures == len(g) and close(r.share_of_airport, len(g) / totals[o])
        assert close(r.delay_rate_pct, rate(count_true(g["is_delayed"]), g["is_delayed"].notna().sum()))
    adverse_ids = {c[0] for c in WEATHER_CATEGORIES if c[5]}
    rows = {(r.origin_airport_code, r.dest_airport_code): r
            for r in analytics.route_weather_sensitivity(fact, m.dim_weather(), 5).collect()}
    known = pdf[pdf.weather_category_id.notna()]
    for (o, d), g in grouped(known, ["origin_airport_code", "dest_airport_code"]):
        adv = g[g.weather_category_id.isin(adverse_ids)]
        ben = g[~g.weather_category_id.isin(adverse_ids)]
        fa, fb = adv.is_delayed.notna().sum(), ben.is_delayed.notna().sum()
        if fa >= 5 and fb >= 5:
            r = rows.pop((o, d))
            want = rate(count_true(adv.is_delayed), fa) - rate(count_true(ben.is_delayed), fb)
            assert close(r.difference_pct, want)
    assert rows == {}
