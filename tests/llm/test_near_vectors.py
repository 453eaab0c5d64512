"""Groups of near vectors against all pairs in double precision."""

import numpy as np

from tarmac.llm import near_vectors
from tarmac.llm.near_vectors import near_vector_components


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 40)
    draw = np.random.default_rng(3)
    rows = []
    for i in range(300):
        base = rows[draw.integers(len(rows))][1] if rows and i % 3 else draw.normal(size=16)
        spread = draw.choice([0, 0.05, 0.1, 0.2])
        vector = np.float32(np.array(base) * draw.choice([1, 3]) + spread * draw.normal(size=16))
        rows.append((i * 2, [float(x) for x in vector], int(i % 2)))
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(1001 + i, v, 1) for i, v in enumerate(odd)] + [(2001, rows[0][1], None)]
    data = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, kept string")
    got = {tuple(r) for r in near_vector_components(data).collect()}

    unit = np.array([r[1] for r in rows[:300]], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:300]])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(300, dtype=bool)
    group = np.arange(300)
    for _ in range(300):
        group = np.minimum(group, np.where(near, group, 300).min(1))
    expected = {(2 * i, int(near[i].sum()), int(2 * group[i]), bool(group[i] == i)) for i in range(300)}
    expected |= {(r[0], 0, r[0], True) for r in rows[300:]}
    assert got == expected


def test_no_vectors(spark):
    assert near_vector_components(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
