"""Patches of stored tables: what they change, what they write, and how they are merged."""

import tempfile

import pytest

from boardwalk.plans import store as S

SCHEMA = "id long, name string, score double"


def _store(spark, rows):
    return S.TableStore(spark, tempfile.mkdtemp(prefix="patches-", dir="/tmp"), {"t": spark.createDataFrame(rows, SCHEMA)})


def _rows(store):
    return sorted((tuple(r) for r in store.read("t").collect()), key=repr)


def test_patches_change_named_rows_only(spark):
    store = _store(spark, [(1, "a", 0.1), (2, "b", 0.2), (2, "b", 0.2), (None, "c", 0.3)])
    store.append("t", spark.createDataFrame([(3, "d", 0.4)], SCHEMA), "new")
    scores = "id long, score double"
    store.patch("t", "score", spark.createDataFrame([(1, 0.5), (2, 0.6), (9, 0.7), (None, 0.8)], scores), "r1")
    store.patch("t", "score", spark.createDataFrame([(2, None), (3, 0.9)], scores), "r2")
    store.patch("t", "score", spark.createDataFrame([(1, 0.0)], scores), "r2")  # a rerun changes nothing
    store.patch("t", "name", spark.createDataFrame([(3, "e")], "id long, name string"), "r3")
    assert store.read("t").columns == ["id", "name", "score"]
    want = [(1, "a", 0.5), (2, "b", None), (2, "b", None), (3, "e", 0.9), (None, "c", 0.3)]
    assert _rows(store) == sorted(want, key=repr)


@pytest.mark.parametrize("stored, snapshots", [(5, 1), (500, 0)])
def test_many_patches_are_merged(spark, monkeypatch, stored, snapshots):
    """Into one patch while they touch few rows of the table, else into a new snapshot."""
    monkeypatch.setattr(S, "MERGE_AFTER", 4)
    store = _store(spark, [(i, "x", 0.0) for i in range(stored)])
    want = {i: 0.0 for i in range(stored)}
    for run in range(6):
        changed = {run % 3: float(run), 3: run / 2}
        store.patch("t", "score", spark.createDataFrame(list(changed.items()), "id long, score double"), f"r{run}")
        want |= changed
        assert {r.id: r.score for r in store.read("t").collect()} == want
    assert store._version("t") == snapshots
    assert len(store._patches("t", snapshots, "score")) == 3 - snapshots


def test_a_patch_writes_its_own_rows_only(spark):
    store = _store(spark, [(i, "x", 0.0) for i in range(1000)])
    store.patch("t", "score", spark.createDataFrame([(7, 1.0)], "id long, score double"), "r1")
    written = spark.read.option("recursiveFileLookup", "true").parquet(store.root)
    assert written.count() == 1 and store.read("t").where("score = 1").count() == 1
