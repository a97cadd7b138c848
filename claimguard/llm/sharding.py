"""Shards of near equal size by histogram sort.

Documents are ordered by a key: the hash of the text, then that of the id, then
that of a row number, as hexadecimal digits. Equal texts so stay together unless
a shard ends among them, and even equal rows can be parted. The bytes below evenly spaced candidate boundaries are counted exactly
over all partitions; where a count is not yet close enough to its target, the
next round counts three digits deeper inside that one gap. When every
boundary meets the tolerance, rows move once, to their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from claimguard.session import shared_dir

DIGITS, KEY_LENGTH = 3, 48
# A shard is sorted in runs, one task each: as many as fill the session's
# shuffle partitions, between these bounds. The first round of counts settles
# the cuts between the runs of a shard.
MIN_RUNS_PER_SHARD, MAX_RUNS = 4, 1024


def _splitters(rows: DataFrame, shards: int, runs: int, tolerance: float) -> list[str]:
    """Keys that cut the bytes into ``shards`` parts, equal but for a share
    ``tolerance`` of one, and each of these into ``runs`` roughly equal ones."""
    count = shards * runs
    total = rows.agg(F.sum("size")).first()[0] or 0
    found: dict[int, str] = {}
    gaps = {"": (0, list(range(1, count)))}  # prefix of a gap: bytes below it, boundaries sought inside
    for depth in range(DIGITS, KEY_LENGTH + DIGITS, DIGITS):
        if not gaps:
            break
        prefix = F.substring("key", 1, depth)
        inside = rows.filter(F.substring("key", 1, depth - DIGITS).isin(*gaps)) if depth > DIGITS else rows
        bins: dict[str, list] = {}
        for r in inside.groupBy(prefix.alias("p")).agg(F.sum("size").alias("n")).collect():  # 4096 a gap at most
            bins.setdefault(r["p"][:depth - DIGITS], []).append((r["p"], r["n"]))
        deeper: dict[str, tuple[int, list[int]]] = {}
        for gap, (below, sought) in gaps.items():
            ordered = sorted(bins.get(gap, []))
            for k in sought:
                target, at = total * k / count, below
                slack = total / count / 2 if k % runs else tolerance * total / shards
                for p, n in ordered:
                    if at + n >= target or p == ordered[-1][0]:
                        if target - at <= min(slack, at + n - target):
                            found[k] = p
                        elif at + n - target <= slack or depth >= KEY_LENGTH:
                            found[k] = p + "g"  # above every key that begins with p
                        else:
                            deeper.setdefault(p, (at, []))[1].append(k)
                        break
                    at += n
        gaps = deeper
    return [found[k] for k in sorted(found)]


def shard(docs: DataFrame, shards: int = 16, tolerance: float = 0.0005) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and
    ``slot``, the gapless place in the shard, from 0.

    A null text has size 1 and the checksum of no bytes. Repeated rows get
    places of their own; an empty table gives no rows. Other columns are
    ignored.
    """
    shared_dir(docs.sparkSession)
    data = F.coalesce("text", F.lit("")).cast("binary")
    digits = lambda c: F.lower(F.lpad(F.hex(F.xxhash64(c)), 16, "0"))
    rows = docs.select(
        "doc_id", (F.octet_length(data) + 1).cast("bigint").alias("size"), F.crc32(data).alias("text_crc32"),
        F.concat(digits(F.coalesce("text", F.lit(""))), digits("doc_id"),
                 digits(F.monotonically_increasing_id())).alias("key")).checkpoint()  # which fixes the row numbers
    tasks = min(MAX_RUNS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    runs = max(MIN_RUNS_PER_SHARD, tasks // shards)
    cuts = F.array(*[F.lit(c) for c in _splitters(rows, shards, runs, tolerance)]).cast("array<string>")
    placed = rows.withColumn("run", F.size(F.filter(cuts, lambda c: c <= F.col("key"))))
    counts = {r["run"]: r["count"] for r in placed.groupBy("run").count().collect()}
    before, offsets = 0, []
    for i in range(shards * runs):
        before = 0 if i % runs == 0 else before
        offsets.append(before)
        before += counts.get(i, 0)
    place = F.row_number().over(Window.partitionBy("run").orderBy("key", "doc_id"))
    start = F.get(F.array(*[F.lit(x).cast("bigint") for x in offsets]), F.col("run"))
    return placed.select("doc_id", "size", "text_crc32", F.floor(F.col("run") / runs).cast("int").alias("shard"),
                         (start + place - 1).alias("slot"))
