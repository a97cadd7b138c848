"""TreeSHAP: known values, exact Shapley values by brute force, additivity."""

from __future__ import annotations

import itertools
from math import factorial

import numpy as np

from claimguard.operators.shap import Ensemble, Tree, ensemble_shap, tree_predict, tree_shap_values


def _fixture_tree() -> Tree:
    # x0 <= 0.5: leaf 0 (cover 50); else x1 <= 0.5: leaves 0 and 80 (cover 25 each).
    return Tree(left=np.array([1, -1, 3, -1, -1]), right=np.array([2, -1, 4, -1, -1]),
                feature=np.array([0, -1, 1, -1, -1]), threshold=np.array([0.5, 0, 0.5, 0, 0]),
                categories=[None] * 5, value=np.array([20.0, 0, 40, 0, 80]), cover=np.array([100.0, 50, 50, 25, 25]))


def test_fixture_values():
    x = np.array([[1.0, 1.0], [1.0, 0.0]])
    phi = np.zeros(x.shape)
    tree_shap_values(_fixture_tree(), x, phi)
    assert np.allclose(phi, [[30, 30], [10, -30]])
    assert Ensemble([_fixture_tree()], np.array([1.0]), scale=1.0).base_value() == 20.0


def _random_tree(rng, depth, n_features):
    left, right, feat, thr, val, cov = [], [], [], [], [], []

    def make(d, cover):
        i = len(left)
        left.append(-1); right.append(-1); feat.append(-1); thr.append(0.0); val.append(rng.normal()); cov.append(cover)
        if d < depth:
            feat[i] = int(rng.integers(n_features)); thr[i] = rng.normal(); a = rng.uniform(0.1, 0.9)
            left[i] = make(d + 1, cover * a); right[i] = make(d + 1, cover * (1 - a))
        return i

    make(0, 100.0)
    return Tree(np.array(left), np.array(right), np.array(feat), np.array(thr), [None] * len(left),
                np.array(val), np.array(cov))


def _expectation(t, x, known, node=0):
    if t.left[node] < 0:
        return t.value[node]
    d = t.feature[node]
    if d in known:
        return _expectation(t, x, known, t.left[node] if x[d] <= t.threshold[node] else t.right[node])
    l, r = t.left[node], t.right[node]
    return (t.cover[l] * _expectation(t, x, known, l) + t.cover[r] * _expectation(t, x, known, r)) / t.cover[node]


def test_matches_brute_force_shapley_with_repeated_features():
    rng = np.random.default_rng(7)
    nf = 4
    for _ in range(4):
        t = _random_tree(rng, 4, nf)
        x = rng.normal(size=(3, nf))
        phi = np.zeros(x.shape)
        tree_shap_values(t, x, phi)
        for r in range(3):
            exact = np.zeros(nf)
            for f in range(nf):
                others = [g for g in range(nf) if g != f]
                for k in range(nf):
                    for s in itertools.combinations(others, k):
                        w = factorial(k) * factorial(nf - k - 1) / factorial(nf)
                        exact[f] += w * (_expectation(t, x[r], set(s) | {f}) - _expectation(t, x[r], set(s)))
            assert np.allclose(exact, phi[r])


def test_ensemble_adds_up_to_margin():
    rng = np.random.default_rng(3)
    trees = [_random_tree(rng, 3, 5) for _ in range(6)]
    ens = Ensemble(trees, np.array([1.0, 0.1, 0.1, 0.1, 0.1, 0.1]))
    x = rng.normal(size=(20, 5))
    phi = ensemble_shap(ens, x)
    margin = 2.0 * sum(w * tree_predict(t, x) for t, w in zip(trees, ens.weights))
    assert np.allclose(ens.base_value() + phi.sum(axis=1), margin)
