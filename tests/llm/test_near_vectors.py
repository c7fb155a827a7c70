"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np

from adtally.llm import near_vectors as module
from adtally.llm.near_vectors import MARGIN, _missed, _partners, _shortened, near_vectors


def _made_up_vectors():
    rng = np.random.default_rng(4)
    rows = [v for v in rng.standard_normal((1500, 32))]
    rows += [rows[i] + rng.standard_normal(32) * rng.uniform(0, 0.5) for i in range(300)]
    centre = rng.standard_normal(32)
    rows += [centre + rng.standard_normal(32) * 0.25 for _ in range(150)] + [centre] * 60
    return np.array(rows)


def test_links_equal_brute_force(spark):
    rows = _made_up_vectors()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors(df.repartition(6)).collect()}
    found = sum(got[i].n_links for i in range(len(rows)))
    assert len(got) == len(rows) and 0.98 * linked.sum() <= found <= linked.sum()
    component = np.arange(len(rows))
    for _ in range(len(rows)):
        least = np.minimum(component, np.where(linked, component, len(rows)).min(axis=1))
        if (least == component).all():
            break
        component = least
    assert np.mean([got[i].component_id == component[i] for i in range(len(rows))]) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0, 2.0]),
            (8, [1.0, 2.0]), (9, [2.0, 4.1]), (10, [1.0, 2.0, 0.0]), (11, [1e-300, 2e-300]), (12, [1e300, -2e300])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(df).collect()}
    assert got == {**{i: (0, i) for i in (1, 2, 3, 4, 5, 6, 10, 12)}, **{i: (3, 7) for i in (7, 8, 9, 11)}}
    assert near_vectors(df.limit(0)).count() == 0


def test_rounds_find_links_that_the_leaves_missed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "run_dir", lambda *_: str(tmp_path))
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((12000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    pairs = rows[:1500] + rng.standard_normal((1500, 64)) * rng.uniform(0.02, 0.058, (1500, 1))
    rows = np.concatenate([rows, pairs / np.linalg.norm(pairs, axis=1, keepdims=True)])
    true = {(i, 12000 + i) for i in range(1500) if rows[i] @ rows[12000 + i] >= 0.9}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.component_id for r in near_vectors(df.repartition(8)).collect()}
    assert np.mean([got[b] == a for a, b in true]) >= 0.99
    assert sum(b != a for b, a in got.items()) <= len(true)  # no other two are linked
    leaves = spark.read.parquet(str(tmp_path / "edges-0")).where(f"cosine >= {0.9 - MARGIN}").select("a", "b").collect()
    assert len(true & {tuple(r) for r in leaves}) < 0.85 * len(true)


def test_partners_are_linked_and_have_ids_of_their_own(spark):
    rows = np.random.default_rng(7).standard_normal((40, 8))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    for start in (-5, -1 << 63):
        points = spark.createDataFrame([(start + i, bytearray(v.tobytes())) for i, v in enumerate(rows)], "id long, unit binary")
        made = _partners(points, 0.9)
        assert len({i for i, _ in made} | {start + i for i in range(40)}) == 80
        assert all(abs((rows @ np.frombuffer(v, np.float64)).max() - 0.9) < 0.1 for _, v in made)


def test_audit_sees_lost_pairs_beside_a_family(spark):
    rng = np.random.default_rng(6)
    family = rng.standard_normal(64) + rng.standard_normal((100, 64)) * 0.05
    singles = rng.standard_normal((100, 64))
    rows = np.concatenate([family, singles, singles + rng.standard_normal((100, 64)) * 0.05])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    points = spark.createDataFrame([(i, bytearray(v.tobytes())) for i, v in enumerate(rows)], "id long, unit binary")
    edges = spark.createDataFrame([(i, j, 1.0) for i in range(100) for j in range(100) if i != j],
                                  "a long, b long, cosine double")
    assert abs(_missed(points, edges, 0.9) - 2 / 3) < 1e-9
    assert _missed(points, edges, 0.9, range(100)) < 2 / 3 + 1e-9


def test_a_dense_family_is_counted_without_listing_its_links(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "run_dir", lambda *_: str(tmp_path))
    monkeypatch.setattr(module, "BLOCK", 1000)
    rng = np.random.default_rng(11)
    rows = np.concatenate([rng.standard_normal(32) + rng.standard_normal((2500, 32)) * rng.uniform(0.1, 0.5, (2500, 1)),
                           rng.standard_normal((1500, 32))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_vectors(df.repartition(4)).collect()}
    assert np.mean([got[i] == n for i, n in enumerate(links)]) > 0.99
    listed = spark.read.parquet(str(tmp_path / "edges-1")).where("cosine >= 0.9").count()
    assert listed < links.sum() / 10


def test_a_large_leaf_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 50)
    rng = np.random.default_rng(12)
    rows = 1 + rng.standard_normal((400, 16)) * 0.01  # so close that every cut leaves most of them together
    points = spark.createDataFrame([(i, bytearray(v.tobytes())) for i, v in enumerate(rows)], "id long, unit binary")
    leaves = module._leaves(_shortened(points), 400, 0).where("cut % 1000003 = 32 and cut < 1000003")
    groups = leaves.groupBy("side", "x", "y").count().collect()
    assert max(g["count"] for g in groups) < 400 / 2
    pairs = leaves.groupBy("cut", "side", "x", "y").applyInArrow(module._compare(-1.0, 0), module._EDGES)
    sizes = [r["count"] for r in leaves.select("side", "id").distinct().groupBy("side").count().collect()]
    assert pairs.count() == pairs.select("a", "b").distinct().count() == sum(n * (n - 1) for n in sizes)


def test_a_list_full_of_links_grows(spark, tmp_path):
    angles = [0.0, *(0.001 * i for i in range(1, 29)), 0.3]
    rows = np.array([[np.cos(x), np.sin(x)] for x in angles])
    points = spark.createDataFrame([(i, bytearray(v.tobytes())) for i, v in enumerate(rows)], "id long, unit binary")
    found = spark.createDataFrame([(0, i, float(np.cos(x))) for i, x in enumerate(angles) if i], module._EDGES)
    none = spark.createDataFrame([], module._EDGES + ", turn int")
    edges = module._merged(none, found, 0, 0.9, str(tmp_path / "edges"))
    seen = [{b for a, b, _ in module._descend(edges, _shortened(points), 0.9, turn).collect()} for turn in (0, 1)]
    assert 29 not in seen[0] and 29 in seen[1]


def test_hubs_bring_isolated_pairs_together_in_few_rounds(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "run_dir", lambda *_: str(tmp_path))
    rng = np.random.default_rng(13)
    rows = rng.standard_normal((8000, 64)) + 0.5  # all lean to one side
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    pairs = rows[:1000] + rng.standard_normal((1000, 64)) * 0.055
    rows = np.concatenate([rows, pairs / np.linalg.norm(pairs, axis=1, keepdims=True)])
    true = [i for i in range(1000) if rows[i] @ rows[8000 + i] >= 0.9]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.component_id for r in near_vectors(df.repartition(8)).collect()}
    assert len(true) > 500 and np.mean([got[8000 + i] == i for i in true]) >= 0.99
    assert len(list(tmp_path.glob("edges-*"))) <= 3
