"""Delay carried from one flight of an aircraft to the next, against a plain loop."""

import datetime as dt
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from tarmac.jobs.analytics import aircraft_delay_propagation
from tarmac.plans.model import FlightModel
from tests.brute_force_model import none, norm, parse_date, read, rows


def plain_propagation(folder, zones):
    legs = {}
    flights = rows(read(folder, "flight_records"))
    for r in sorted(flights, key=lambda r: (r["source_file"], r["row_num"])):
        tail, date, hhmm, origin = norm(r["tail_num"]), parse_date(r["fl_date"]), none(r["crs_dep_time"]), norm(r["origin"])
        if 1.0 in (r["cancelled"], r["diverted"]) or not tail or date is None or hhmm is None or not zones.get(origin):
            continue
        hour, minute = divmod(0 if hhmm == 2400 else int(hhmm), 100)
        if hour > 23 or minute > 59:
            continue
        instant = dt.datetime(date.year, date.month, date.day, hour, minute, tzinfo=ZoneInfo(zones[origin])).timestamp()
        legs.setdefault((tail, instant, origin, norm(r["dest"])), (date, r))
    days = defaultdict(list)
    for (tail, instant, origin, dest), (date, r) in legs.items():
        days[tail, date].append((instant, r["source_file"], r["row_num"], origin, dest, r["arr_delay"] or 0.0, r["dep_delay"] or 0.0))
    found = defaultdict(lambda: [0, 0, 0, 0.0, 0.0])
    for day in days.values():
        day.sort(key=lambda leg: leg[:3])
        for (*_, dest, arrived, _), (_, _, _, origin, _, _, left) in zip(day, day[1:]):
            if dest == origin:
                total = found[dest]
                total[0] += 1
                total[1] += arrived > 15
                total[2] += arrived > 15 and left > 15
                total[3] += max(min(arrived, left), 0.0)
                total[4] += max(left, 0.0)
    return {(a, n, late, both, carried, round(100 * carried / left, 9) if left else None)
            for a, (n, late, both, carried, left) in found.items()}


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_equals_a_plain_loop(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    zones = {r.airport_code: r.timezone for r in FlightModel(spark, folder).dim_airport().collect()}
    got = {(*r[:5], None if r[5] is None else round(r[5], 9)) for r in aircraft_delay_propagation(spark, folder).collect()}
    assert got == plain_propagation(folder, zones)
