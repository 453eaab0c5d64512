"""Jobs as they are called, against plain Python over the same tables."""

import math
from collections import Counter, defaultdict

import pytest

from tarmac.jobs import build, cube, loads, quality, weather
from tarmac.plans.dimensions import WEATHER_CATEGORIES
from tarmac.plans.model import FlightModel
from tarmac.plans.weather import DEFAULT_RANGES
from tests import brute_force_model as ref


@pytest.fixture(scope="module")
def fact(small):
    return ref.fact(small)


@pytest.fixture(scope="module")
def airports(spark, small):
    return {r.airport_code: r for r in FlightModel(spark, small).dim_airport().collect()}


def tuples(frame):
    rows = [tuple(r) for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_unmatched_codes_and_airline_warnings(spark, small):
    airlines, known = ref.dim_airline(small), ref.dim_airport_codes(small)
    seen = Counter()
    for r in ref.rows(ref.read(small, "flight_records")):
        for role, column, codes in (("carrier", "op_unique_carrier", airlines), ("origin", "origin", known), ("dest", "dest", known)):
            code = ref.norm(r[column])
            if code is not None and code not in codes:
                seen[role, code] += 1
    assert tuples(build.unmatched_codes(spark, small)) == {(*key, n) for key, n in seen.items()}
    warned = {r.code: r.problem for r in build.airline_dimension_warnings(spark, small).collect()}
    assert set(warned) == {code for role, code in seen if role == "carrier"}
    assert set(warned.values()) <= {"no directory name", "blank first name", "code too long"}


def test_star_join_and_slice(spark, small, fact, airports):
    names = ref.dim_airline(small)
    bands = {c[0]: c for c in WEATHER_CATEGORIES}
    star = {r.flight_id: r for r in cube.star_join(spark, small).collect()}
    assert set(star) == {r["flight_id"] for r in fact}
    groups = defaultdict(lambda: [0, 0.0, 0.0, 0])
    for r in fact:
        got, origin, dest = star[r["flight_id"]], airports[r["origin_airport_code"]], airports[r["dest_airport_code"]]
        band = bands.get(r["weather_category_id"])
        assert (got.airline_name, got.origin_city, got.origin_state, got.origin_timezone, got.dest_city, got.dest_timezone) == (
            names.get(r["airline_code"]), origin.city, origin.state, origin.timezone, dest.city, dest.timezone)
        assert (got.year, got.month, got.weather_category, got.is_adverse) == (
            r["flight_date"].year, r["flight_date"].month, band and band[4], band and band[5])
        if got.year == 2023 and got.is_adverse:
            total = groups[origin.state, r["time_block"]]
            total[0] += 1
            total[1] += r["arr_delay"] or 0.0
            total[2] += r["distance"] or 0.0
            total[3] += r["is_delayed"] is True
    assert tuples(cube.slice_and_dice(spark, small)) == {(*key, *total) for key, total in groups.items()}


def test_file_audit(spark, small, fact):
    files = defaultdict(list)
    for r in fact:
        files[r["source_file"]].append(r)
    got = {r.source_file: r for r in quality.audit_fact_batch(spark, small).collect()}
    assert set(got) == set(files)
    for name, rows in files.items():
        covered = 100 * sum(r["weather_category_id"] is not None for r in rows) / len(rows)
        flags = [r["is_delayed"] for r in rows if r["is_delayed"] is not None]
        late = 100 * sum(flags) / len(flags)
        missing = sum(r["arr_delay"] is None and not r["cancelled"] and not r["diverted"] for r in rows)
        a = got[name]
        assert (a.fact_rows, a.null_arrival_flown) == (len(rows), missing)
        assert math.isclose(a.weather_coverage_pct, covered) and math.isclose(a.delay_rate_pct, late)
        assert (a.weather_ok, a.delay_rate_ok, a.arrival_ok) == (covered >= 99, 20 <= late <= 40, missing == 0)


def test_matched_airports_and_their_requests(spark, small, airports):
    used = {r[c] for r in ref.rows(ref.read(small, "flight_records")) for c in ("origin", "dest")} - {None}
    first = {}
    for r in sorted(ref.rows(ref.read(small, "airport_directory")), key=lambda r: r["airport_id"]):
        if r["iso_country"] in ref.US and r["iata_code"] and r["iata_code"] in used:
            first.setdefault(r["iata_code"], r)
    matched = {r.iata_code: r for r in weather.match_airports(spark, small).collect()}
    assert set(matched) == set(first)
    for code, r in first.items():
        got = matched[code]
        assert (got.name, got.municipality, got.iso_region, got.latitude_deg, got.longitude_deg, got.type) == tuple(
            r[c] for c in ("name", "municipality", "iso_region", "latitude_deg", "longitude_deg", "type"))
        assert got.state == (r["iso_region"] or "").replace("US-", "")
        if code in airports and airports[code].latitude is not None:
            assert got.timezone == airports[code].timezone
    requests = weather.weather_requests(spark, small).collect()
    assert {(r.airport_iata, str(r.start_date), str(r.end_date), r.timezone) for r in requests} == {
        (code, *days, r.timezone or "America/New_York") for code, r in matched.items() for days in DEFAULT_RANGES}
    local = weather.weather_requests(spark, small, fallback=False)
    assert {r.airport_iata for r in local.collect()} == {code for code, r in matched.items() if r.timezone}


def test_recorded_results(spark, small, fact):
    got = loads.record_load_results(spark, small)
    assert got.columns == ["file_name", "loaded_at", "records_loaded", "status", "error"]
    counts = Counter(r["source_file"] for r in fact)
    earlier = {r["file_name"]: r["status"] for r in ref.rows(ref.read(small, "load_ledger"))}
    outcomes = {r.file_name: r for r in got.collect()}
    delivered = {r["source_file"] for r in ref.rows(ref.read(small, "flight_records"))}
    pending = {name for name in delivered if earlier.get(name) != "SUCCESS"}
    assert set(outcomes) == delivered | set(earlier)
    assert {name: outcomes[name].records_loaded for name in pending} == {name: counts.get(name, 0) for name in pending}
    refused = [outcomes[name] for name in pending if name not in counts]
    assert refused and all(r.status == "ERROR" and r.error for r in refused)
    assert all(outcomes[name].error is None for name in set(outcomes) - {r.file_name for r in refused})


def test_stored_tables_are_replaced(spark, small, fact, tmp_path):
    assert tuples(loads.overwrite_dimension(spark, small, str(tmp_path / "dimension"))) == set(ref.dim_airline(small).items())
    ids = defaultdict(list)
    for r in fact:
        ids[r["source_file"]].append(r["flight_id"])
    assert tuples(loads.append_fact_file(spark, small, str(tmp_path / "fact"))) == {
        (name, len(own), min(own), max(own)) for name, own in ids.items()}
