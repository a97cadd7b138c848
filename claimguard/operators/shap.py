"""Path-dependent TreeSHAP for Spark boosted-tree models, as a Spark job.

Implements the polynomial-time algorithm of Lundberg, Erion and Lee,
"Consistent Individualized Feature Attribution for Tree Ensembles" (2018),
vectorised over the rows of an Arrow batch: the recursion walks each tree
once per batch, and the per-row quantities (which child a row follows, the
path weights) are NumPy arrays over the batch. The tree arrays are read
from the saved model and shipped with the task; rows are processed by ``mapInPandas``
where they are, with no shuffle.

Spark's logistic GBT scores ``p = sigmoid(2 * sum_t w_t * tree_t(x))``, so
contributions and the base value are reported in log-odds, which is twice
the weighted sum of per-tree values. Node covers are the training weight
counts stored with each node.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from claimguard.functions.workers import ship_by_value
from claimguard.session import shared_dir


@dataclass
class Tree:
    left: np.ndarray       # child index, -1 at leaves
    right: np.ndarray
    feature: np.ndarray    # split feature, -1 at leaves
    threshold: np.ndarray  # continuous split: go left when x <= threshold
    categories: list       # categorical split: set of category values going left, else None
    value: np.ndarray      # node prediction
    cover: np.ndarray      # node training weight


@dataclass
class Ensemble:
    trees: list
    weights: np.ndarray
    scale: float = 2.0     # log-odds per unit of weighted tree output

    def expected_values(self) -> np.ndarray:
        return np.array([_expected(t, 0) for t in self.trees])

    def base_value(self) -> float:
        return float(self.scale * np.dot(self.weights, self.expected_values()))


def _expected(t: Tree, node: int) -> float:
    if t.left[node] < 0:
        return float(t.value[node])
    l, r = t.left[node], t.right[node]
    cl, cr = t.cover[l], t.cover[r]
    tot = cl + cr
    if tot <= 0:
        return float(t.value[node])
    return (cl * _expected(t, l) + cr * _expected(t, r)) / tot


def tree_from_nodes(nodes: list[dict]) -> Tree:
    """Builds a tree from saved node records (id, prediction, impurityStats,
    leftChild, rightChild, split)."""
    n = max(r["id"] for r in nodes) + 1
    left = np.full(n, -1, dtype=np.int64)
    right = np.full(n, -1, dtype=np.int64)
    feature = np.full(n, -1, dtype=np.int64)
    threshold = np.zeros(n)
    value = np.zeros(n)
    cover = np.zeros(n)
    cats = [None] * n
    for r in nodes:
        i = r["id"]
        value[i] = r["prediction"]
        stats = r["impurityStats"]
        cover[i] = float(stats[0]) if stats is not None and len(stats) else float(r.get("rawCount") or 0)
        if r["leftChild"] is not None and r["leftChild"] >= 0:
            left[i], right[i] = r["leftChild"], r["rightChild"]
            s = r["split"]
            feature[i] = s["featureIndex"]
            vals = list(s["leftCategoriesOrThreshold"])
            if s["numCategories"] is not None and s["numCategories"] >= 0:
                cats[i] = np.array(vals, dtype=float)
            else:
                threshold[i] = vals[0]
    return Tree(left, right, feature, threshold, cats, value, cover)


def ensemble_from_model(spark: SparkSession, gbt, folder: str | None = None) -> Ensemble:
    """Reads a fitted ``GBTClassificationModel``'s trees.

    The model is written to the shared folder (or ``folder``) and its node
    table read back; its size is bounded by rounds x nodes per tree.
    """
    path = folder or f"{shared_dir(spark).rstrip('/')}/claimguard/trees/{gbt.uid}-{uuid.uuid4().hex[:8]}"
    gbt.write().overwrite().save(path)
    rows = spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(r.treeID, []).append(r.nodeData.asDict(recursive=True))
    trees = [tree_from_nodes(by_tree[i]) for i in sorted(by_tree)]
    return Ensemble(trees, np.array(gbt.treeWeights, dtype=float))


def _goes_left(t: Tree, node: int, x: np.ndarray) -> np.ndarray:
    col = x[:, t.feature[node]]
    if t.categories[node] is not None:
        return np.isin(col, t.categories[node])
    return col <= t.threshold[node]


def _extend(feats, zs, os_, ws, pz, po, pi):
    l = len(feats)
    feats = feats + [pi]
    zs = zs + [pz]
    os_ = os_ + [po]
    ws = [w.copy() for w in ws] + [np.ones_like(po) if l == 0 else np.zeros_like(po)]
    for i in range(l - 1, -1, -1):
        ws[i + 1] = ws[i + 1] + po * ws[i] * (i + 1) / (l + 1)
        ws[i] = pz * ws[i] * (l - i) / (l + 1)
    return feats, zs, os_, ws


def _unwind(feats, zs, os_, ws, k):
    l = len(feats) - 1
    o, z = os_[k], zs[k]
    nz = o != 0
    o_safe = np.where(nz, o, 1.0)
    n = ws[l].copy()
    ws = [w.copy() for w in ws[:l]]
    for j in range(l - 1, -1, -1):
        t = ws[j]
        w_one = n * (l + 1) / ((j + 1) * o_safe)
        w_zero = (t * (l + 1)) / (z * (l - j)) if z != 0 else np.zeros_like(t)
        n = np.where(nz, t - w_one * z * (l - j) / (l + 1), n)
        ws[j] = np.where(nz, w_one, w_zero)
    return feats[:k] + feats[k + 1:], zs[:k] + zs[k + 1:], os_[:k] + os_[k + 1:], ws


def _unwound_sum(zs, os_, ws, k):
    l = len(ws) - 1
    o, z = os_[k], zs[k]
    nz = o != 0
    o_safe = np.where(nz, o, 1.0)
    n = ws[l]
    total = np.zeros_like(n)
    for j in range(l - 1, -1, -1):
        t = n * (l + 1) / ((j + 1) * o_safe)
        zero_part = (ws[j] / z) / ((l - j) / (l + 1)) if z != 0 else np.zeros_like(n)
        total = total + np.where(nz, t, zero_part)
        n = np.where(nz, ws[j] - t * z * (l - j) / (l + 1), n)
    return total


def tree_shap_values(t: Tree, x: np.ndarray, phi: np.ndarray) -> None:
    """Adds one tree's path-dependent SHAP values for rows ``x`` to ``phi``."""
    ones = np.ones(x.shape[0])

    def recurse(node, feats, zs, os_, ws, pz, po, pi):
        feats, zs, os_, ws = _extend(feats, zs, os_, ws, pz, po, pi)
        if t.left[node] < 0:
            for i in range(1, len(feats)):
                w = _unwound_sum(zs, os_, ws, i)
                phi[:, feats[i]] += w * (os_[i] - zs[i]) * t.value[node]
            return
        d = int(t.feature[node])
        left_mask = _goes_left(t, node, x)
        iz, io = 1.0, ones
        if d in feats[1:]:
            k = feats.index(d, 1)
            iz, io = zs[k], os_[k]
            feats, zs, os_, ws = _unwind(feats, zs, os_, ws, k)
        l, r = t.left[node], t.right[node]
        cover = t.cover[node] if t.cover[node] > 0 else 1.0
        recurse(l, feats, zs, os_, ws, iz * t.cover[l] / cover, io * left_mask, d)
        recurse(r, feats, zs, os_, ws, iz * t.cover[r] / cover, io * ~left_mask, d)

    recurse(0, [], [], [], [], 1.0, ones, -1)


def ensemble_shap(ens: Ensemble, x: np.ndarray) -> np.ndarray:
    """SHAP values in log-odds, one row per row of ``x``."""
    phi_total = np.zeros(x.shape, dtype=float)
    for t, w in zip(ens.trees, ens.weights):
        phi = np.zeros(x.shape, dtype=float)
        tree_shap_values(t, x, phi)
        phi_total += w * phi
    return ens.scale * phi_total


def tree_predict(t: Tree, x: np.ndarray) -> np.ndarray:
    """Leaf values of one tree for rows ``x`` (vectorised descent)."""
    node = np.zeros(x.shape[0], dtype=np.int64)
    while True:
        internal = t.left[node] >= 0
        if not internal.any():
            return t.value[node]
        for nd in np.unique(node[internal]):
            rows = node == nd
            go_left = _goes_left(t, nd, x[rows])
            node[rows] = np.where(go_left, t.left[nd], t.right[nd])


def shap_frame(df: DataFrame, ens: Ensemble, feature_cols: list[str], keep: list[str]) -> DataFrame:
    """Adds ``shap`` (array of log-odds contributions in ``feature_cols``
    order), ``base_value`` and ``log_odds`` (the model's margin) to the
    ``keep`` columns of every row."""
    spark = df.sparkSession
    ship_by_value(__name__)
    base = ens.base_value()
    fields = [df.schema[c] for c in keep]
    schema = T.StructType([
        *fields,
        T.StructField("shap", T.ArrayType(T.DoubleType())),
        T.StructField("base_value", T.DoubleType()),
        T.StructField("log_odds", T.DoubleType()),
    ])

    def run(batches):
        e = ens
        for pdf in batches:
            x = pdf[feature_cols].to_numpy(dtype=float)
            phi = ensemble_shap(e, x)
            margin = sum(w * tree_predict(t, x) for t, w in zip(e.trees, e.weights)) if len(x) else np.zeros(0)
            out = pdf[keep].copy()
            out["shap"] = list(phi)
            out["base_value"] = base
            out["log_odds"] = e.scale * margin
            yield out

    return df.select(*keep, *feature_cols).mapInPandas(run, schema)


def staged_margin_column(df: DataFrame, ens: Ensemble, feature_cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Adds ``margins``: log-odds after 1, 2, ... rounds of the ensemble."""
    keep = keep or [c for c in df.columns if c not in set(feature_cols)]
    spark = df.sparkSession
    ship_by_value(__name__)
    schema = T.StructType([*[df.schema[c] for c in keep], T.StructField("margins", T.ArrayType(T.DoubleType()))])

    def run(batches):
        e = ens
        for pdf in batches:
            x = pdf[feature_cols].to_numpy(dtype=float)
            per_tree = np.stack([w * tree_predict(t, x) for t, w in zip(e.trees, e.weights)], axis=1) if len(x) else np.zeros((0, len(e.trees)))
            out = pdf[keep].copy()
            out["margins"] = list(e.scale * np.cumsum(per_tree, axis=1))
            yield out

    return df.select(*keep, *feature_cols).mapInPandas(run, schema)


def explode_contributions(shap_df: DataFrame, key: str, feature_cols: list[str]) -> DataFrame:
    """One row per (key, feature) with its contribution and the base value."""
    names = F.array(*[F.lit(c) for c in feature_cols])
    zipped = F.arrays_zip(names.alias("feature"), F.col("shap").alias("contribution"))
    return shap_frame_rows(shap_df.select(key, "base_value", F.inline(zipped)), key)


def shap_frame_rows(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, "feature", "contribution", "base_value")
