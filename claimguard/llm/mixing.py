"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are put in a hashed order and their words form one
stream, which starts over after its end. The mix is a schedule of slots. Slot
``i`` owns the point ``i`` of the golden-ratio sequence, which falls into one
source's share of the unit interval. As these points are spread evenly, every
stretch of the schedule has close to the target mix. The words due from a source
are cut evenly over the slots that it got, so it gives its target to the word.
Documents written in order of their slots follow the mix all along.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from claimguard.llm.text import document_key, words
from claimguard.operators.ordering import with_running_totals
from claimguard.session import shared_dir

# Slots of the schedule, besides the fewest that a source is due.
SLOTS = 1 << 18
# The widest gap between the first n points is below 2 / n, so a source due two slots gets one at least.
LEAST_SLOTS = 2
GOLDEN, POINTS = 1836311903, 2971215073  # neighbouring Fibonacci numbers, whose ratio keeps the gaps even for any n below them
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> list[float]:
    """Words to take from each source: all words together, shared by weight,
    none above ``max_repeats`` times the source; the excess is shared again."""
    share = [weights[i % len(weights)] for i in range(len(sizes))]
    out = [0.0] * len(sizes)
    free, left = [i for i, n in enumerate(sizes) if n], float(sum(sizes))
    while free:
        unit = left / sum(share[i] for i in free)
        over = [i for i in free if share[i] * unit > max_repeats * sizes[i]]
        for i in over or free:
            out[i] = float(max_repeats * sizes[i]) if over else share[i] * unit
        if not over:
            break
        left -= sum(out[i] for i in over)
        free = [i for i in free if i not in over]
    return out


def schedule(spark, slot_shares: list[float]) -> DataFrame:
    """Slots ``slot``, ``source`` (its number) and ``rank``, the source's count
    of slots before this one. ``slot_shares`` are the slots each source is due."""
    total, ends = sum(slot_shares), []
    for s in slot_shares:
        ends.append((ends[-1] if ends else 0.0) + s / total)
    point = F.col("id") * GOLDEN % POINTS / float(POINTS)
    source = F.size(F.filter(F.array(*[F.lit(e) for e in ends[:-1]]).cast("array<double>"), lambda e: e <= point))
    rank = F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1  # no more rows than the schedule has
    return spark.range(math.ceil(total)).select(F.col("id").alias("slot"), source.alias("source")).withColumn("rank", rank)


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken``
    (the words of the document that the mix takes, repeats counted), ``key``,
    the document's key, and ``places``: for each time that the mix takes the
    document, in order, the first ``slot`` of the schedule that holds it and the
    ``words`` taken from its start, fewer than all where the target ends.

    Sources count by code point, a null source last, with ``weights``
    repeating; each gives its target, rounded to a word. A null text has no words and none are taken. Repeated rows are
    documents of their own; an empty table gives no rows. The number of
    sources must fit on the driver. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    sized = docs.select("doc_id", document_key().alias("key"), "source", F.size(words(F.col("text"))).cast("bigint").alias("size")).checkpoint()
    totals = {r["source"]: r["n"] or 0 for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted((s for s in totals if s is not None)) + [None] * (None in totals)
    sizes = [totals[s] for s in names]
    nowhere = F.array().cast("array<struct<slot: bigint, words: bigint>>")
    if not sum(sizes):
        return sized.select("doc_id", "size", F.lit(0).cast("bigint").alias("source_size"), F.lit(0.0).alias("target"), F.lit(0).cast("bigint").alias("taken"), "key", nowhere.alias("places"))
    aims = targets(sizes, weights, max_repeats)
    due = [round(t) for t in aims]
    plan = schedule(spark, [max(LEAST_SLOTS, n * slots / sum(sizes)) if n else 0.0 for n in due])
    got = {r["source"]: r["count"] for r in plan.groupBy("source").count().collect()}

    def of_source(values: list, kind: str):
        return F.get(F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>"), F.col("source"))

    known = F.array(*[F.lit(s) for s in names if s is not None]).cast("array<string>")
    number = F.coalesce(F.array_position(known, F.col("source").cast("string")) - 1, F.lit(len(names) - 1))
    numbered = sized.withColumn("source", number.cast("int"))
    streams = with_running_totals(numbered, [F.col("source"), F.xxhash64("doc_id"), F.col("key")], ["size"])
    before = [sum(sizes[:i]) for i in range(len(sizes))]
    start = F.col("cum_size") - F.col("size") - of_source(before, "bigint")
    placed = streams.select("doc_id", "key", "source", "size", start.alias("start"), of_source(sizes, "bigint").alias("source_size"),
                            of_source(aims, "double").alias("target"), of_source(due, "bigint").alias("due"),
                            of_source([got.get(i, 0) for i in range(len(sizes))], "bigint").alias("slots"))
    # A document's words in each pass over its source, and the slots that they fall into.
    passes = placed.filter("size > 0 AND start < due").select(
        "*", F.explode(F.expr("sequence(0, (due - 1 - start) div source_size)")).alias("pass")).withColumns(
        {"from": F.expr("start + pass * source_size"), "to": F.expr("least(start + pass * source_size + size, due)")})
    first, last = (F.expr(f"(({w} + 1) * slots - 1) div due") for w in ("`from`", "(`to` - 1)"))
    parts = passes.select("*", F.explode(F.sequence(first, last)).alias("rank"))
    inside = F.expr("least(`to`, ((rank + 1) * due) div slots) - greatest(`from`, (rank * due) div slots)")
    document = ["doc_id", "key", "source", "size", "start", "source_size", "target"]
    each = parts.join(plan, ["source", "rank"]).groupBy(*document, "pass").agg(F.min("slot").alias("slot"), F.sum(inside).alias("words"))
    taken = each.groupBy(*document).agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("slot", "words"))).alias("places"))
    columns = ["doc_id", "size", "source_size", "target", "taken", "key", "places"]
    rest = placed.filter("size = 0 OR start >= due").withColumns({"taken": F.lit(0).cast("bigint"), "places": nowhere})
    return taken.select(*columns).unionByName(rest.select(*columns))
