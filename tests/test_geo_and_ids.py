import random

from pyspark.sql import functions as F

from tarmac.operators.geo import assign_timezone
from tarmac.operators.ids import assign_ids
from tarmac.schemas import ZONE_SHAPES
from tarmac.sources.tables import RawTables


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"lon": float(x), "lat": float(y)} for x, y in pts]


# Made-up zones: a concave C shape, a square with a square hole, and two
# overlapping squares to exercise the smallest-name rule.
ZONES = [
    ("Zone/C", 1, [ring((0, 0), (6, 0), (6, 2), (2, 2), (2, 4), (6, 4), (6, 6), (0, 6))]),
    ("Zone/Holed", 2, [ring((10, 0), (16, 0), (16, 6), (10, 6)), ring((12, 2), (14, 2), (14, 4), (12, 4))]),
    ("Zone/B", 3, [ring((20, 0), (26, 0), (26, 6), (20, 6))]),
    ("Zone/A", 4, [ring((23, 3), (29, 3), (29, 9), (23, 9)), []]),
]


def inside(x, y, rings):
    crossings = 0
    for r in rings:
        for a, b in zip(r, r[1:]):
            (x1, y1), (x2, y2) = (a["lon"], a["lat"]), (b["lon"], b["lat"])
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                crossings += 1
    return crossings % 2 == 1


def brute_zone(x, y):
    hits = sorted(tz for tz, _, rings in ZONES if inside(x, y, rings))
    return hits[0] if hits else None


def test_every_directory_airport_gets_the_zone_around_it(spark, data_root):
    raw = RawTables(spark, f"{data_root}/sf0.01")
    polygons = [(r.timezone, [[p.asDict() for p in ring] for ring in r.rings]) for r in raw.zone_shapes().collect()]
    airports = raw.airport_directory().where("latitude_deg is not null and longitude_deg is not null").collect()
    want = {a.airport_id: min((zone for zone, rings in polygons if inside(a.longitude_deg, a.latitude_deg, rings)), default=None)
            for a in airports}
    for size in (0.5, 3.0):
        got = assign_timezone(raw.airport_directory(), raw.zone_shapes(), "airport_id", cell_degrees=size)
        assert {r.airport_id: r.timezone for r in got.collect()} == want


def test_point_in_polygon_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = [(i, rnd.uniform(-2, 31) + 0.0137, rnd.uniform(-2, 11) + 0.0071) for i in range(400)]
    pts += [(1000, None, 3.0), (1001, 5.0, None)]
    points = spark.createDataFrame(pts, "airport_id long, longitude_deg double, latitude_deg double")
    zones = spark.createDataFrame(ZONES, ZONE_SHAPES)
    got = {r.airport_id: r.timezone for r in assign_timezone(points, zones, "airport_id", cell_degrees=0.7).collect()}
    want = {i: brute_zone(x, y) for i, x, y in pts if x is not None and y is not None}
    assert got == want
    assert got[0] is not None or any(v for v in got.values())
    # The C's notch, the hole and the overlap are all exercised.
    assert {"Zone/C", "Zone/Holed", "Zone/A", "Zone/B", None} <= set(got.values())


def test_ids_gap_free_and_independent_of_partitioning(spark):
    rows = [(f"f{f}", r, f"x{f}-{r}") for f in (3, 1, 2) for r in range(1, 40) if (f * r) % 5 != 0]
    df = spark.createDataFrame(rows, "source_file string, row_num int, payload string")
    expected = {(f, r): i for i, (f, r) in enumerate(sorted((f, r) for f, r, _ in rows), start=7)}
    for parts in (1, 3, 11):
        shuffled = df.repartition(parts, F.rand(parts))
        got = assign_ids(shuffled, start=7, chunk_rows=4)
        assert {(r.source_file, r.row_num): r.flight_id for r in got.collect()} == expected
