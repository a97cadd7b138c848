"""Risk that spreads over shared physicians: a random walk with restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from claimguard.session import shared_dir


def linked_risk(links: DataFrame, seeds: DataFrame, restart: float = 0.15, error: float = 0.005, steps: int = 5) -> DataFrame:
    """``a`` and ``score`` of every node ``a`` that a chain of links ties to a seed.

    ``links`` (``a``, ``b``, ``weight``, each pair once) join two kinds of nodes, here providers and
    physicians. A walk starts at a seed of kind ``a``, goes on over links by weight, and
    returns to the start with probability ``restart`` at each step; scores are the shares of
    its time. They are summed up from below, walks of two more steps at each turn, and checkpointed every
    ``steps`` turns. What is missing after ``t`` turns is at most ``(1 - restart)^2t`` times
    a multiple of a node's total weight, so the sum ends when this is within ``error`` of every
    score and no new node was reached.
    """
    shared_dir(links.sparkSession)
    go = 1 - restart
    total = lambda side: links.groupBy(side).agg(F.sum("weight").alias(f"of_{side}"))
    edges = links.join(total("a"), "a").join(total("b"), "b").select(
        "a", "b", "of_a", (F.col("weight") / F.col("of_a")).alias("from_a"), (F.col("weight") / F.col("of_b")).alias("from_b")).checkpoint()
    weights = edges.select("a", "of_a").distinct()
    start = seeds.select("a").distinct().withColumn("start", restart / seeds.select(F.count_distinct("a")).scalar())
    base = weights.join(start, "a", "left").select("a", "of_a", F.coalesce("start", F.lit(0.0)).alias("start")).checkpoint()
    most = base.filter("start > 0").agg(F.max(F.col("start") / F.col("of_a")) / (1 - go ** 2)).first()[0]
    score = base.select("a", "of_a", F.col("start").alias("score"))
    turns, reached = 0, -1
    while most is not None:
        for _ in range(steps):
            over = edges.join(score.filter("score > 0").select("a", "score"), "a").groupBy("b").agg((go * F.sum(F.col("score") * F.col("from_a"))).alias("passed"))
            back = edges.select("a", "b", "from_b").join(over, "b").groupBy("a").agg((go * F.sum(F.col("passed") * F.col("from_b"))).alias("more"))
            score = base.join(back, "a", "left").select("a", "of_a", (F.col("start") + F.coalesce("more", F.lit(0.0))).alias("score"))
        score = score.checkpoint()
        turns += steps
        n, heaviest = score.filter("score > 0").agg(F.count(F.lit(1)), F.max(F.col("of_a") / F.col("score"))).first()
        if n == reached and go ** (2 * turns) * most * heaviest <= error:
            break
        reached = n
    return score.filter("score > 0").select("a", "score")
