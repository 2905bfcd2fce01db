"""Operators on embedding vectors against brute-force versions, on small rows built here."""

import math

import numpy as np
import pytest

from viewcast.llm import bitcodes, negatives, whitening
from viewcast.llm.vectors import finite, scaled

NAN, INF = math.nan, math.inf


def _rows(count: int, size: int, seed: int = 1) -> list[tuple[int, list[float], int]]:
    """Unit vectors with 32-bit components around five centres, every tenth a copy of another."""
    draw = np.random.default_rng(seed)
    points = draw.standard_normal((count, size)) + 0.7 * draw.standard_normal((5, size))[draw.integers(0, 5, count)]
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    points[9::10] = points[3 : 3 + len(points[9::10])]
    return [(n, [float(x) for x in p], int(draw.integers(0, 4))) for n, p in enumerate(points)]


ODD = [(9001, None, 1), (9002, [0.5, None] * 8, 1), (9003, [NAN] + [0.1] * 15, 1), (9004, [INF] * 16, 1), (9005, [], 1), (9006, [0.0] * 16, 1), (9007, [0.3] * 16, None), (None, [0.2] * 16, 2)]


@pytest.fixture(scope="module")
def points():
    return _rows(700, 16)


@pytest.fixture(scope="module")
def table(spark, points):
    """The vectors among missing and broken ones, with columns whose names the operators use themselves."""
    rows = [(*r, "x", 1, 2.0) for r in points + ODD]
    return spark.createDataFrame(rows, "id long, vector array<double>, label int, bits string, rank int, score double").repartition(4)


@pytest.fixture
def small_blocks(monkeypatch):
    """Lets the searches meet several blocks of rows and queries."""
    for module in (bitcodes, negatives):
        found = module.search_blocks
        monkeypatch.setattr(module, "search_blocks", lambda *a, f=found, **b: f(*a, slice_rows=150, group_queries=20, **b))


def test_codes_find_nearly_all_neighbours(table, points, small_blocks):
    found = {}
    for r in bitcodes.nearest(bitcodes.encode(table), table.where("id % 20 = 0"), k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
    vectors = {i: np.array(v) for i, v, _ in points} | {9007: np.full(16, 0.3)}
    assert set(found) == {i for i in vectors if i % 20 == 0}
    hits = 0
    for query, best in found.items():
        expected = sorted(((-float(np.einsum("i,i->", v, vectors[query])), i) for i, v in vectors.items() if i != query))[:10]
        assert [best[n + 1] for n in range(10)] == sorted(best.values(), key=lambda x: (-x[1], x[0]))
        assert all(score == pytest.approx(float(vectors[i] @ vectors[query]), abs=1e-14) for i, score in best.values())
        hits += len({i for _, i in expected} & {i for i, _ in best.values()})
    assert hits >= 0.97 * 10 * len(found)


def test_codes_with_few_or_no_rows(spark, table):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, -2.0]), (3, [0.0, -3.0]), (4, [1.0, 2.0, 3.0])], "id long, vector array<double>")
    found = {(r.query_id, r["rank"]): (r.id, r.score) for r in bitcodes.nearest(bitcodes.encode(few), few).collect()}
    assert found[1, 1] == (2, 1.0) and found[2, 1] == (1, 1.0)
    assert [found[1, n][0] for n in (2, 3)] == [3, 3] and (1, 4) not in found
    assert {q for q, _ in found} == {1, 2, 3}
    none = table.where("false")
    assert bitcodes.nearest(bitcodes.encode(none), table).count() == bitcodes.nearest(bitcodes.encode(few), none).count() == 0


def test_estimates_stay_within_their_bounds(points):
    """Signs under a random rotation estimate products without bias; few errors exceed the bound."""
    vectors = np.array([v for _, v, _ in _rows(2000, 64)])
    turned = vectors @ bitcodes.rotation(64)
    fit = np.abs(turned).sum(axis=1) / 8
    queries = turned[:50]
    error = (queries @ np.sign(turned).T / 8 / fit - queries @ turned.T)[:, 50:]
    spread = np.sqrt((1 - fit**2) / 63) / fit
    assert abs(error.mean()) < 0.01
    assert (error < -bitcodes.ERROR_BOUND * spread[50:]).mean() < 1 / 40


def test_whitening_matches_the_covariance(table, points):
    usable = table.where(finite(table.vector)).select("id", scaled(table.vector, 256).alias("vector"), "rank")
    found = whitening.whiten(usable).collect()
    vectors = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in points + [(9006, [0.0] * 16, 1), (9007, [0.3] * 16, 1), (None, [0.2] * 16, 2)]}
    distinct = np.unique(np.array(list(vectors.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == 4 * len(vectors)
    signs = {}
    for r in found:
        value, axis = values[-r.component], axes[:, -r.component]
        expected = (vectors[r.id] - sums / n) @ axis / math.sqrt(value)
        sign = signs.setdefault(r.component, math.copysign(1, expected * r.whitened))
        assert r.whitened == pytest.approx(sign * expected, abs=1e-9)
        assert (r.n, r.deviation) == (n, sum((n * int(x) - int(s)) ** 2 for x, s in zip(vectors[r.id], sums)))
        assert r.explained == pytest.approx(value / values.sum(), rel=1e-10)
        assert r.identity_error < 1e-10


def test_whitening_of_flat_and_empty_tables(spark):
    schema = "id long, vector array<long>"
    flat = spark.createDataFrame([(n, [n, 2 * n, 7]) for n in range(5)] + [(8, [1, 1]), (9, None), (10, [None, 1, 1])], schema)
    found = whitening.whiten(flat).collect()
    assert [(r.component, r.explained) for r in found] == [(1, pytest.approx(1.0))] * 5
    for rows in ([], [(1, None)], [(1, [3, 4]), (2, [3, 4])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    huge = whitening.whiten(spark.createDataFrame([(1, [2**40, 0]), (2, [0, 5]), (3, [3, 3])], schema)).collect()
    assert {r.deviation for r in huge} == {None}


@pytest.mark.parametrize("size,rank", [(1, 1), (7, 7), (12, 5), (33, 33)])
def test_factors_and_rotations(size, rank):
    scatter = np.random.default_rng(size).standard_normal((size, rank))
    scatter = scatter @ scatter.T
    factor = whitening.pivoted_cholesky(scatter)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, scatter)
    columns = whitening.jacobi_columns(factor)
    assert np.allclose((columns**2).sum(axis=0), np.linalg.eigvalsh(scatter)[::-1][:rank], rtol=1e-9)
    assert np.allclose(columns @ columns.T, scatter)


def _negatives(rows, anchors, positives, negatives):
    """All pairs, compared one by one."""
    out = set()
    for anchor, point, label in anchors:
        scored = sorted((-int(np.dot(v, point)), i, other == label) for i, v, other in rows if i != anchor)
        for p_score, positive in [(-s, i) for s, i, same in scored if same][:positives]:
            fit = [(-s, i) for s, i, same in scored if not same and 30 * p_score <= -100 * s <= 90 * p_score]
            out |= {(anchor, positive, n + 1, i, p_score, s) for n, (s, i) in enumerate(fit[:negatives])}
    return out


def test_hard_negatives_match_all_pairs(table, points, small_blocks):
    usable = table.where(finite(table.vector)).withColumn("vector", scaled(table.vector, 16))
    found = negatives.hard_negatives(usable, usable.where("id % 10 = 0"), positives=3, negatives=4)
    rows = [(i, np.floor(16 * np.array(v)).astype(int), label) for i, v, label in points + [(9006, [0.0] * 16, 1)]]
    expected = _negatives(rows, [r for r in rows if r[0] % 10 == 0], 3, 4)
    assert expected and {tuple(r) for r in found.collect()} == expected


def test_hard_negatives_of_few_rows(spark, table):
    schema = "id long, vector array<long>, label int"
    rows = [(1, [10, 0], 0), (2, [10, 0], 0), (3, [3, 9], 1), (4, [9, -9], 1), (5, [9, 9], 1), (6, [-5, 0], 2), (7, [-5, 1], 2), (8, None, 0)]
    few = spark.createDataFrame(rows, schema)
    found = {tuple(r) for r in negatives.hard_negatives(few, few.where("id in (1, 6)")).collect()}
    assert found == {(1, 2, 1, 4, 100, 90), (1, 2, 2, 5, 100, 90), (1, 2, 3, 3, 100, 30)}
    assert negatives.hard_negatives(few.where("false"), few).count() == negatives.hard_negatives(few, few.where("false")).count() == 0


def test_search_ends_before_the_lists_do():
    """One row stands out in every list, so that a search need not read them to the end."""
    vectors = np.zeros((4000, 4), np.int64)
    vectors[1234] = 50
    lists = negatives.SortedLists(np.arange(4000), vectors)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            read.append(at)
            return super().__getitem__(at)

    lists.order = lists.order.view(Counted)
    (rows, scores), = lists.best(np.array([1, 2, 1, 1]), np.ones(4000, bool), [(1, 10**6)], 5)
    assert rows.tolist() == [1234] and scores.tolist() == [250] and len(read) == 1
