"""Nearest neighbours, hard negatives and resampling against brute force."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimguard.llm import jobs, negatives, neighbours, resampling
from claimguard.llm.text import read_table

VECTORS = "vec_id long, embedding array<float>, label int, leaf int, row string, score int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: two dense groups, scattered ones, many copies of one, and unusable ones."""
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(size=(2, 12))[rng.integers(0, 2, 300)] + 0.1 * rng.normal(size=(300, 12)), rng.normal(size=(300, 12)), np.ones((200, 12))])
    rows = [(i, [float(np.float32(v)) for v in r], int(rng.integers(0, 3))) for i, r in enumerate(x)]
    rows += [(1000, None, 1), (1010, [0.0] * 12, 1), (1020, [None] + [1.0] * 11, 1), (1030, [float("nan")] * 12, 1), (1040, [float("inf")] * 12, 1),
             (None, [1.0] * 12, 1), (1050, [1.0] * 12, None), (800, rows[0][1], 0), (801, rows[0][1], 0)]
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows], VECTORS).cache()


def usable(rows, zero):
    return [r for r in rows if r.vec_id is not None and r.embedding and all(v is not None and math.isfinite(v) for v in r.embedding) and (zero or any(r.embedding))]


def test_neighbours_against_brute_force(vectors):
    rows = usable(vectors.collect(), zero=False)
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    got = neighbours.nearest(vectors, F.col("vec_id") % 10 == 0, leaf_rows=20, recall=0.95).collect()
    true = {(q, int(j)) for q in ids[ids % 10 == 0].tolist() for s in [np.where(ids == q, -9, (x @ x[ids == q][0]).round(9))] for j in ids[np.lexsort((ids, -s))[:5]]}
    assert len(got) == len(true) and len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(true)
    for r in got:
        assert r.score == pytest.approx(float(x[ids == r.query_id][0] @ x[ids == r.vec_id][0]), abs=1e-12)
    # Copies tie, and the smaller ids come first.
    assert [r.vec_id for r in sorted((r for r in got if r.query_id == 700), key=lambda r: r.rank)] == [600, 601, 602, 603, 604]


def mined(rows, every):
    rows = [r for r in usable(rows, zero=True) if r.label is not None]
    ids, labels = np.array([r.vec_id for r in rows]), np.array([r.label for r in rows])
    x, out = np.floor(256 * np.array([r.embedding for r in rows])).astype(int), set()
    for a in np.flatnonzero(ids % every == 0):
        s = x @ x[a]
        order = [i for i in np.lexsort((ids, -s)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            hard = [i for i in order if labels[i] != labels[a] and 50 * s[p] <= 100 * s[i] <= 95 * s[p]][:3]
            out |= {tuple(map(int, (ids[a], ids[p], k, ids[i], s[p], s[i]))) for k, i in enumerate(hard, 1)}
    return out


def test_negatives_against_brute_force(vectors):
    got = [tuple(r) for r in negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, leaf_rows=20).collect()]
    want = mined(vectors.collect(), 10)
    assert len(got) == len(want) > 100 and set(got) == want


def test_siblings_are_dropped_only_when_out_of_reach(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(size=(200, 3)) + c for c in ([0, 0, 0], [50, 0, 0], [0, 50, 0])])
    tree = negatives.SplitTree.fit(x, 4, 20)
    negatives._learn_ranges(tree, spark.createDataFrame([(r.tolist(),) for r in x], "vector array<double>"))
    leaf, dropped = tree.walk(x)[0], 0
    for q in x[::40]:
        d = np.linalg.norm(x - q, axis=1)
        for low, high in ((0, 1), (2, 5), (45, 55), (200, 300)):
            found = tree.between(q, low, high)
            assert set(leaf[(d >= low) & (d <= high)]) <= set(found)
            dropped += len(set(leaf)) - len(found)
    assert dropped > 100


def test_searches_without_rows(vectors):
    none = vectors.filter("false")
    assert neighbours.nearest(none, F.lit(True)).count() == 0 and negatives.hard_negatives(none, F.lit(True)).count() == 0
    assert neighbours.nearest(vectors, F.lit(False)).count() == 0 and negatives.hard_negatives(vectors, F.lit(False)).count() == 0
    few = vectors.filter("vec_id IN (1, 2)")
    assert neighbours.nearest(few, F.lit(True)).count() == 2


def drawn(docs, target):
    """Resampling over plain lists of (id, text), feature by feature."""
    def features(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)

    found = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for _, f, _ in found for b in f), Counter(b for text in target for b in features(text)[0])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for i, f, n in found:
        h = int(sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        w = sum(map(gain, f))
        rows.append((i, len(f), w, w + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    rank = {id(r): k for k, r in enumerate(able[:5 * len(able) // 100], 1)}
    return sorted(((*r[:4], rank.get(id(r))) for r in rows), key=str)


def test_resampling_against_brute_force(spark, folders, odd_docs):
    for folder in folders:
        docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
        want = drawn([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
        assert sorted(map(tuple, jobs.resample_documents(spark, folder).collect()), key=str) == want
    target = spark.createDataFrame([("three one\n two",), (None,)], "text string")
    for docs in (odd_docs, odd_docs.filter("false")):
        want = drawn([(r.doc_id, r.text) for r in docs.collect()], ["three one\n two", None])
        assert sorted(map(tuple, resampling.resample(docs, target).collect()), key=str) == want


def test_runs_over_short_lines():
    lines = [[b"a"], [], [b"b"], [b"c", b"d", b"e", b"f"], [b"g", b"h"]]
    words = [(w, i) for i, line in enumerate(lines) for w in line]
    runs = [words[i:i + n] for n in (2, 3) for i in range(len(words) - n + 1)]
    want = [zlib.crc32(b" ".join(w for w, _ in r)) % 997 for r in runs if r[0][1] != r[-1][1]]
    assert Counter(resampling.spanning_buckets(lines, 997)) == Counter(want)
