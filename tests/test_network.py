"""Linked risk against the solution of its equations."""

from __future__ import annotations

import numpy as np

from claimguard.operators.network import linked_risk
from claimguard.plans import investigation


def solved(links, seeds):
    nodes = sorted({("a", a) for a, _, _ in links} | {("b", b) for _, b, _ in links})
    place = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes),) * 2)
    for a, b, weight in links:
        w[place["a", a], place["b", b]] = w[place["b", b], place["a", a]] = weight
    start = np.array([0.15 / len(seeds) if n[0] == "a" and n[1] in seeds else 0.0 for n in nodes])
    x = np.linalg.solve(np.eye(len(nodes)) - 0.85 * (w / w.sum(axis=0)), start)
    return {n[1]: x[i] for n, i in place.items() if n[0] == "a" and x[i] > 1e-15}


def test_scores_solve_the_equations(spark):
    rng = np.random.default_rng(8)
    pairs = {(f"p{rng.integers(0, 25)}", f"d{rng.integers(0, 30)}") for _ in range(60)}
    chain = [(f"q{i}", f"e{j}") for i in range(12) for j in (i, i + 1)]  # a long way from the seed q0
    links = [(a, b, int(rng.integers(1, 400))) for a, b in sorted(pairs) + chain] + [("far", "away", 3)]
    df = spark.createDataFrame(links, "a string, b string, weight long")
    got = {r.a: r.score for r in linked_risk(df, spark.createDataFrame([("p1",), ("q0",), ("q0",)], "a string")).collect()}
    want = solved(links, {"p1", "q0"})
    assert got.keys() == want.keys() and "far" not in got and "q11" in got
    assert all(abs(got[a] - want[a]) <= 0.005 * want[a] for a in want)
    assert linked_risk(df, spark.createDataFrame([], "a string")).count() == 0


def test_every_provider_has_a_row(spark, sf001):
    rows = investigation.linked_provider_risk(spark, sf001).collect()
    assert len({r.Provider for r in rows}) == len(rows) > 0
    assert all(r.score >= 0 for r in rows) and 0 < sum(r.score for r in rows) <= 1
    assert all(r.score > 0 for r in rows if r.PotentialFraud == 1)
