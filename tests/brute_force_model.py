"""A brute-force, single-process model of the warehouse rules, used only to
check the Spark plans on small inputs. It loops over plain Python rows and
follows the rules literally, with no shared code path."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

US = {"US", "PR", "VI", "MP"}
BOUNDS = [3, 48, 55, 57, 65, 67, 75, 77, 82, 86, 95, 99]
REASONS = {"A": "Carrier", "B": "Weather", "C": "National Air System", "D": "Security"}


def none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or (not isinstance(v, (str, bytes)) and pd.isna(v)):
        return None
    return v


def norm(s):
    s = none(s)
    return None if s is None else s.strip().upper()


def parse_date(s):
    s = none(s)
    if s is None:
        return None
    t = s.strip()
    for fmt in ("%Y-%m-%d", "%m/%d/%Y", "%m/%d/%Y %I:%M:%S %p"):
        try:
            return dt.datetime.strptime(t, fmt).date()
        except ValueError:
            pass
    return None


def dep_hour(v):
    v = none(v)
    h = math.floor((0 if v is None else v) / 100)
    h = 0 if h == 24 else h
    return min(max(h, 0), 23)


def block(h):
    return "Night" if h <= 5 else "Morning" if h <= 11 else "Afternoon" if h <= 17 else "Evening"


def category(code):
    code = none(code)
    if code is None:
        return None
    c = int(code)
    if c == 0:
        return 0
    for i, b in enumerate(BOUNDS, start=1):
        if c <= b:
            return i
    return None


def dec(v, places):
    v = none(v)
    if v is None:
        return None
    return float(Decimal(repr(float(v))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def pct_half_up(num, den):
    """100 * num / den rounded half up to two decimals, exactly."""
    if den == 0:
        return None
    q = Decimal(100 * int(num)) / Decimal(int(den))
    return float(q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def rows(df):
    return [{k: none(v) for k, v in r.items()} for r in df.to_dict("records")]


def dim_airline(folder):
    flights = rows(read(folder, "flight_records"))
    observed = {norm(r["op_unique_carrier"]) for r in flights} - {None}
    first = {}
    for r in sorted(rows(read(folder, "airline_directory")), key=lambda r: r["line_no"]):
        if r["iata_code"] is None or r["name"] is None:
            continue
        first.setdefault(norm(r["iata_code"]), r["name"].strip())
    return {c: first[c] for c in observed if c in first and first[c] != "" and len(c) <= 2}


def dim_airport_codes(folder):
    flights = sorted(rows(read(folder, "flight_records")), key=lambda r: (r["source_file"], r["row_num"]))
    seen = {}
    for r in flights:
        if norm(r["origin"]) is not None:
            seen.setdefault(norm(r["origin"]), r["origin_city_name"])
    for r in flights:
        if norm(r["dest"]) is not None:
            seen.setdefault(norm(r["dest"]), None)
    directory = {}
    for r in sorted(rows(read(folder, "airport_directory")), key=lambda r: r["airport_id"]):
        if r["iso_country"] in US and r["iata_code"] is not None and r["iata_code"].strip() != "":
            directory.setdefault(norm(r["iata_code"]), r)
    out = {}
    for code, city in seen.items():
        d = directory.get(code)
        if d and d["latitude_deg"] is not None and d["longitude_deg"] is not None:
            out[code] = (d, None if city is None else city.split(",")[0].strip())
    return out


def fact(folder):
    airlines = dim_airline(folder)
    airports = dim_airport_codes(folder)
    flights = sorted(rows(read(folder, "flight_records")), key=lambda r: (r["source_file"], r["row_num"]))
    weather = {}
    for w in sorted(rows(read(folder, "weather_hourly")), key=lambda r: r["line_no"]):
        weather.setdefault((norm(w["airport_iata"]), w["date"], w["hour"]), w)
    prepared, bad_files = [], set()
    for r in flights:
        p = dict(r, airline=norm(r["op_unique_carrier"]), o=norm(r["origin"]), d=norm(r["dest"]),
                 date=parse_date(r["fl_date"]), hour=dep_hour(r["crs_dep_time"]))
        p["kept"] = p["o"] in airports and p["d"] in airports
        if p["date"] is None:
            bad_files.add(r["source_file"])
        if p["kept"] and p["airline"] is not None and p["airline"] not in airlines:
            bad_files.add(r["source_file"])
        prepared.append(p)
    out, next_id = [], 1
    for p in prepared:
        if not p["kept"] or p["source_file"] in bad_files:
            continue
        w = weather.get((p["o"], pd.Timestamp(p["date"]).date(), p["hour"])) or \
            weather.get((p["o"], p["date"], p["hour"]))
        cancelled = (p["cancelled"] or 0.0) == 1.0
        arr = p["arr_delay"]
        code = p["cancellation_code"]
        out.append({
            "flight_id": next_id, "airline_code": p["airline"], "origin_airport_code": p["o"],
            "dest_airport_code": p["d"], "flight_date": p["date"],
            "weather_category_id": category(w["weathercode"]) if w else None,
            "arr_delay": arr, "dep_delay": p["dep_delay"],
            **{c: (p[c] if p[c] is not None else 0.0) for c in
               ("carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay")},
            "taxi_out": p["taxi_out"], "taxi_in": p["taxi_in"],
            "elapsed_time": None if None in (arr, p["crs_elapsed_time"], p["dep_delay"])
            else arr + p["crs_elapsed_time"] - p["dep_delay"],
            "crs_elapsed_time": p["crs_elapsed_time"], "air_time": p["air_time"], "distance": p["distance"],
            "dep_hour": p["hour"], "time_block": block(p["hour"]), "cancelled": cancelled,
            "cancellation_code": None if code is None else code.strip(),
            "cancellation_reason": REASONS.get(code) if code is not None else None,
            "diverted": (p["diverted"] or 0.0) == 1.0,
            "is_delayed": None if cancelled else (arr is not None and arr > 15),
            "temperature_c": dec(w["temperature_2m"], 1) if w else None,
            "precipitation_mm": dec(w["precipitation"], 2) if w else None,
            "windspeed_kmh": dec(w["windspeed_10m"], 2) if w else None,
            "source_file": p["source_file"],
        })
        next_id += 1
    return out
