"""The stored aggregate equals one made from all facts at once."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import cube
from tarmac.plans import cube_store
from tarmac.plans.cube_store import CubeStore, monthly_totals
from tarmac.plans.model import FlightModel
from tarmac.session import stored


def canon(frame):
    return sorted(map(str, frame.collect()))


@pytest.fixture(scope="module")
def fact(spark, small):
    return stored(FlightModel(spark, small).fact(), "fact")


def test_refreshes_keep_the_aggregate_equal(spark, fact, tmp_path):
    store = CubeStore(spark, str(tmp_path))
    files = fact.select("source_file").distinct().orderBy("source_file")
    first, second, *_ = [r[0] for r in files.collect()]

    def check(loaded):
        got = store.aggregate()
        assert canon(got.drop("delayed", "flagged")) == canon(cube.key_grain_aggregate(loaded))
        assert canon(cube.measure_totals(got)) == canon(cube.measure_totals(loaded))
        assert canon(cube.date_hierarchy_rollup(got)) == canon(cube.date_hierarchy_rollup(loaded))
        months = monthly_totals(got).agg(F.sum("flights"), F.sum("distance")).first()
        assert tuple(months) == tuple(loaded.agg(F.count("*"), F.sum("distance")).first())

    store.refresh(fact.where(F.col("source_file") != first), files.where(F.col("source_file") != first))
    check(fact.where(F.col("source_file") != first))
    for _ in range(2):
        store.refresh(fact.where(F.col("source_file") == first), files.where(F.col("source_file") == first))
        check(fact)
    # One file is corrected, another comes back empty.
    both = F.col("source_file").isin(first, second)
    corrected = fact.where((F.col("source_file") == first) & ~F.col("cancelled"))
    store.refresh(corrected, files.where(both))
    check(fact.where(~both).unionByName(corrected))


def test_a_refresh_that_was_cut_off_is_repeated(spark, fact, tmp_path, monkeypatch):
    store = CubeStore(spark, str(tmp_path))
    files = fact.select("source_file").distinct()
    store.refresh(fact, files)
    replace = store.months.replace
    monkeypatch.setattr(store.months, "replace", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    one = files.where(F.col("source_file") == files.agg(F.min("source_file")).first()[0])
    with pytest.raises(RuntimeError):
        store.refresh(fact.limit(0), one)
    monkeypatch.setattr(store.months, "replace", replace)
    store.refresh(fact.limit(0), one)
    assert canon(store.aggregate().drop("delayed", "flagged")) == canon(
        cube.key_grain_aggregate(fact.join(one, "source_file", "left_anti")))


def test_partial_sums_are_written_once(spark, fact, tmp_path, monkeypatch):
    scratch = []
    monkeypatch.setattr(cube_store, "stored", lambda rows, purpose: scratch.append(rows.columns) or stored(rows, purpose))
    CubeStore(spark, str(tmp_path)).refresh(fact, fact.select("source_file").distinct())
    assert scratch == [["month"]]
