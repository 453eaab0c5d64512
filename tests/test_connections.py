"""Connections and changes of delay rates against plain loops."""

import datetime as dt
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from tarmac.jobs.analytics import connection_reliability, explain_delay_change
from tarmac.plans.model import FlightModel
from tests import brute_force_model as ref


def plain_connections(folder, zones):
    flights = {}
    for r in sorted(ref.rows(ref.read(folder, "flight_records")), key=lambda r: (r["source_file"], r["row_num"])):
        carrier, origin, dest = (ref.norm(r[c]) for c in ("op_unique_carrier", "origin", "dest"))
        date, hhmm, minutes = ref.parse_date(r["fl_date"]), r["crs_dep_time"], r["crs_elapsed_time"]
        if not carrier or not dest or date is None or hhmm is None or not minutes or minutes <= 0 or not zones.get(origin):
            continue
        hour, minute = divmod(0 if hhmm == 2400 else int(hhmm), 100)
        if hour > 23 or minute > 59:
            continue
        start = dt.datetime(date.year, date.month, date.day, hour, minute, tzinfo=ZoneInfo(zones[origin])).timestamp() / 60
        flights.setdefault((carrier, r["op_carrier_fl_num"], origin, dest, start), (start + minutes, r))
    leaving = defaultdict(list)
    for (carrier, _, origin, dest, start), (_, r) in flights.items():
        leaving[carrier, origin].append((start, dest, r))
    found = defaultdict(lambda: [0, 0, 0])
    for (carrier, _, origin, dest, _), (arrives, a) in flights.items():
        for start, onward, b in leaving[carrier, dest]:
            if 30 <= start - arrives <= 180 and onward != origin:
                total = found[dest, carrier]
                total[0] += 1
                if 1.0 in (a["cancelled"], a["diverted"], b["cancelled"]):
                    total[1] += 1
                elif start - arrives - (a["arr_delay"] or 0) + (b["dep_delay"] or 0) < 30:
                    total[2] += 1
    return {(*key, n, broken, missed, round(100 * (broken + missed) / n, 9)) for key, (n, broken, missed) in found.items()}


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_connections_equal_a_plain_loop(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    zones = {r.airport_code: r.timezone for r in FlightModel(spark, folder).dim_airport().collect()}
    got = {(*r[:5], round(r[5], 9)) for r in connection_reliability(spark, folder).collect()}
    assert got == plain_connections(folder, zones)


def test_both_effects_add_up_to_the_change(spark, small):
    flights = defaultdict(lambda: ([], []))
    for r in ref.fact(small):
        if r["is_delayed"] is not None and r["airline_code"] is not None:
            flights[r["airline_code"]][r["flight_date"].year - 2022].append((r["origin_airport_code"], r["dest_airport_code"], r["is_delayed"]))
    got = {r.airline_code: r for r in explain_delay_change(spark, small).collect()}
    assert set(got) == set(flights)
    for airline, (before, after) in flights.items():
        row, routes = got[airline], [{f[:2] for f in year} for year in (before, after)]
        rates = [100 * sum(f[2] for f in year) / len(year) if year else None for year in (before, after)]
        assert (row.flights_before, row.flights_after) == (len(before), len(after))
        assert (row.rate_before_pct, row.rate_after_pct) == (pytest.approx(rates[0]), pytest.approx(rates[1]))
        assert (row.routes_added, row.routes_dropped) == (len(routes[1] - routes[0]), len(routes[0] - routes[1]))
        if None in rates:
            assert row.mix_effect is row.punctuality_effect is None
            continue
        assert row.mix_effect + row.punctuality_effect == pytest.approx(rates[1] - rates[0], abs=1e-5)
        punctuality = 0.0
        for route in routes[0] & routes[1]:
            own = [[f[2] for f in year if f[:2] == route] for year in (before, after)]
            change = 100 * (sum(own[1]) / len(own[1]) - sum(own[0]) / len(own[0]))
            punctuality += change * (len(own[0]) / len(before) + len(own[1]) / len(after)) / 2
        assert row.punctuality_effect == pytest.approx(punctuality, abs=1e-5)
