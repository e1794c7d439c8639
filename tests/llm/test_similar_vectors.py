"""Links between embeddings, against all cosines on small tables."""

import numpy as np
import pytest

from tidewire.llm import similar_vectors as sv


def expected(rows, cosine):
    """(vec_id, n_links, component_id) from all pairs."""
    length = max(len(v) for _, v in rows if v)
    usable = [v is not None and any(v) and all(x is not None and np.isfinite(x) for x in v) for _, v in rows]
    units = [np.array([*v, *[0] * (length - len(v))], np.float64) if ok else np.zeros(length) for (_, v), ok in zip(rows, usable)]
    units = np.array([u / np.linalg.norm(u) if ok else u for u, ok in zip(units, usable)])
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    component = np.arange(len(rows))
    while True:
        least = np.minimum(component, np.where(linked, component, len(rows)).min(axis=1))
        if (least == component).all():
            break
        component = least
    smallest = {c: min((rows[i][0] for i in np.flatnonzero(component == c) if rows[i][0] is not None), default=None) for c in set(component)}
    return sorted(repr((vec_id, int(linked[i].sum()), smallest[component[i]])) for i, (vec_id, _) in enumerate(rows))


def got(spark, rows, kind="float", **settings):
    table = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], f"vec_id bigint, embedding array<{kind}>, node int, key string, n int")
    found = sv.similar_vectors(table.repartition(3), **settings).collect()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    return sorted(repr((r["vec_id"], r["n_links"], r["component_id"])) for r in found)


def clustered(seed, length, kind=np.float32):
    """Groups of vectors around a centre, near the cosine that links them, and others."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(12, length))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    spread = random.uniform(0, 0.35, size=(12, 1, 1)) * random.normal(size=(12, 40, length)) / np.sqrt(length)
    vectors = np.concatenate([(centres[:, None] + spread).reshape(-1, length), random.normal(size=(150, length))])
    vectors *= random.uniform(0.01, 100, size=(len(vectors), 1))
    return [(i, v.tolist()) for i, v in enumerate(vectors.astype(kind))]


@pytest.mark.parametrize("length, blocks, cell_components", [(64, 4, 1 << 21), (16, 4, 800), (10, 3, 400), (2, 4, 100)])
def test_links_match_all_cosines(spark, length, blocks, cell_components):
    rows = clustered(length, length)
    assert got(spark, rows, blocks=blocks, cell_components=cell_components) == expected(rows, sv.COSINE)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    some = [3.0, 4.0, 0.0]
    vectors = [None, [], [0.0, 0.0, 0.0], [nan, 1.0, 1.0], [inf, 1.0, 1.0], [None, 1.0, 1.0], some, some, [3.0, 4.0], [1e300, 0.0, 0.0], [1e-300, 0.0, 0.0], [-3.0, -4.0, 0.0]]
    rows = list(enumerate(vectors)) + [(6, some), (None, some), (None, [0.0, 0.0, 1.0]), (None, None)]
    plain = [(i, [x / 1e300 for x in v] if v == [1e300, 0.0, 0.0] else [x * 1e300 for x in v] if v == [1e-300, 0.0, 0.0] else v) for i, v in rows]
    assert got(spark, rows, "double") == expected(plain, sv.COSINE)


def test_many_equal_vectors(spark):
    vectors = spark.range(20_000).selectExpr("id AS vec_id", "IF(id % 2 = 0, array(1D, 2D), array(cos(id), sin(id))) AS embedding")
    found = {r["vec_id"]: r["n_links"] for r in sv.similar_vectors(vectors).collect()}
    angles = {i: np.arctan2(2, 1) if i % 2 == 0 else i for i in range(20_000)}
    near = sum(np.cos(angles[i] - angles[0]) >= sv.COSINE for i in range(20_000))
    assert found[0] == found[2] == near - 1


def test_connecting_links_are_few_and_enough():
    random = np.random.default_rng(1)
    for _ in range(200):
        linked = random.random((random.integers(1, 12), random.integers(1, 12))) < random.uniform(0, 0.6)
        rows, columns, label = sv.connecting(linked)
        assert linked[rows, columns].all() and len(rows) < sum(linked.shape)
        reach = linked.astype(int) @ linked.T.astype(int) > 0
        for _ in range(5):
            reach = reach.astype(int) @ reach.astype(int) > 0
        some = linked.any(axis=1)
        assert ((label[:, None] == label) == reach)[np.ix_(some, some)].all()


def test_no_vectors(spark):
    assert got(spark, []) == []
