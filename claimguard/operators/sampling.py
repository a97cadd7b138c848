"""Reproducible splits, folds, samples and class weights of provider tables.

All randomness comes from a seeded MD5 digest of the key, so a provider's
assignment depends only on the seed and its own ID, never on partitioning,
row order or the other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from claimguard.functions.hashing import seeded_digest, seeded_unit
from claimguard.operators.ordering import with_rank


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42, key: str = "Provider",
                 names=("train", "test")) -> DataFrame:
    """Adds ``split``: each row independently falls in a part with
    probability proportional to its weight; sizes are approximate."""
    total = float(sum(weights))
    u = seeded_unit(seed, key)
    expr, edge = None, 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        expr = F.when(u < edge, F.lit(name)) if expr is None else expr.when(u < edge, F.lit(name))
    expr = expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])
    return df.withColumn("split", expr)


def rank_within_class(df: DataFrame, seed: int = 42, key: str = "Provider", label: str = "PotentialFraud") -> DataFrame:
    """Adds ``class_rank`` (1-based, by the seeded digest within each class)
    and ``class_size``.

    The ranking is one distributed global order on (label, digest); each
    class's first position and size come from a two-row aggregate that is
    broadcast back.
    """
    ranked = with_rank(df.withColumn("_digest", seeded_digest(seed, key)),
                       [F.col(label).asc(), F.col("_digest").asc(), F.col(key).asc()], "_pos")
    firsts = ranked.groupBy(label).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("class_size"))
    out = ranked.join(F.broadcast(firsts), label)
    out = out.withColumn("class_rank", F.col("_pos") - F.col("_first") + 1)
    return out.select(*df.columns, "class_rank", "class_size")


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = "Provider",
                     label: str = "PotentialFraud") -> DataFrame:
    """Adds ``split``: within each class of n rows, the first round(test_size * n)
    by seeded digest (halves rounded up) are ``test``, the rest ``train``."""
    r = rank_within_class(df, seed, key, label)
    n_test = F.floor(F.col("class_size") * F.lit(test_size) + F.lit(0.5))
    return r.withColumn("split", F.when(F.col("class_rank") <= n_test, "test").otherwise("train")).drop(
        "class_rank", "class_size"
    )


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, key: str = "Provider",
                     label: str = "PotentialFraud") -> DataFrame:
    """Adds ``fold`` = (rank within class - 1) mod k."""
    r = rank_within_class(df, seed, key, label)
    return r.withColumn("fold", ((F.col("class_rank") - 1) % k).cast("int")).drop("class_rank", "class_size")


def sample_rows(df: DataFrame, n: int = 5000, seed: int = 42, key: str = "Provider") -> DataFrame:
    """min(n, rows) rows without replacement: the n smallest seeded digests.

    A top-n query: each partition keeps its n best rows before the merge.
    """
    return df.withColumn("_d", seeded_digest(seed, key)).orderBy("_d", key).limit(n).drop("_d")


def class_weights(df: DataFrame, label: str = "PotentialFraud") -> DataFrame:
    """One row: negatives, positives and pos_weight = negatives / positives."""
    c = df.agg(F.count_if(F.col(label) == 0).alias("negatives"), F.count_if(F.col(label) == 1).alias("positives"))
    return c.withColumn("pos_weight", F.try_divide(F.col("negatives").cast("double"), F.col("positives")))


def with_class_weight(df: DataFrame, pos_weight: float, label: str = "PotentialFraud", out: str = "weight") -> DataFrame:
    """Adds a per-row training weight: ``pos_weight`` for positives, 1 otherwise."""
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(float(pos_weight))).otherwise(F.lit(1.0)))
