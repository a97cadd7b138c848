"""Draws documents that look like a target: importance resampling on hashed n-grams.

Features are runs of one to three words, hashed into buckets. A bucket that is more
frequent in the target texts than in the corpus raises the weight of a document,
and noise added to the weights turns the highest scores into a random draw.

Corpora repeat themselves by the line, so features are not counted by document.
Newlines never lie inside a word: texts are cut at them, the features of each
distinct line are worked out once and count as often as the line occurs, and the
few runs that span lines are added for each document.
"""

from __future__ import annotations

import hashlib
import math
import re
import uuid
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from claimguard.llm.text import small_batches
from claimguard.operators.ordering import with_rank
from claimguard.session import shared_dir

# Words in UTF-8, once A-Z are lower case: digits, letters and everything beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_buckets(words: list[bytes], buckets: int) -> list[int]:
    """Buckets of all runs of one to three of the words: the CRC-32 of a run goes
    on from that of the run without its last word."""
    out, one, two = [], None, None
    for word in words:
        last, now = b" " + word, crc32(word)
        out.append(now % buckets)
        pair = None
        if one is not None:
            pair = crc32(last, one)
            out.append(pair % buckets)
            if two is not None:
                out.append(crc32(last, two) % buckets)
        one, two = now, pair
    return out


def spanning_buckets(lines: list[list[bytes]], buckets: int) -> list[int]:
    """Buckets of the runs of two or three words that lie on more than one line."""
    out, before = [], []
    for words in lines:
        if before and words:
            runs = [[before[-1], words[0]], [*before[-2:], words[0]], [before[-1], *words[:2]]]
            out += [crc32(b" ".join(r)) % buckets for r, n in zip(runs, (2, 3, 3)) if len(r) == n]
        before = (before + words[-2:])[-2:]
    return out


def _lists(values: list[list[int]]) -> pa.Array:
    return pa.array(values, pa.list_(pa.int32()))


def featurized(texts: DataFrame, buckets: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Two tables written below ``folder``: distinct lines with a word (``line``, a digest;
    ``times`` in all texts; ``found``, the buckets), and one row for each text
    (its other columns; ``found`` for runs that span lines; ``lines``, the digests of its lines)."""
    small_batches()
    lower = F.translate(F.coalesce("text", F.lit("")), _CAPITALS, _CAPITALS.lower())

    def of_lines(batches):
        for b in batches:
            lines = [t.encode() for t in b["text"].to_pylist()]
            found = [line_buckets(_WORD.findall(t), buckets) for t in lines]
            yield pa.RecordBatch.from_arrays([pa.array([hashlib.md5(t).digest() for t in lines], pa.binary()), b["times"], _lists(found)], ["line", "times", "found"])

    def of_texts(batches):
        for b in batches:
            spans, digests = [], []
            for text in b["text"].to_pylist():
                lines = text.encode().split(b"\n")
                words = [_WORD.findall(t) for t in lines]
                spans.append(spanning_buckets(words, buckets))
                digests.append([hashlib.md5(t).digest() for t, w in zip(lines, words) if w])
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], _lists(spans), pa.array(digests, pa.list_(pa.binary()))], [*b.schema.names[:-1], "found", "lines"])

    rows = texts.select(*[c for c in texts.columns if c != "text"], lower.alias("text"))
    lines = rows.select(F.explode(F.split("text", "\n")).alias("text")).filter(F.col("text").rlike(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"))
    lines.groupBy("text").agg(F.count(F.lit(1)).alias("times")).mapInArrow(of_lines, "line binary, times long, found array<int>").write.parquet(f"{folder}/lines")
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "text")
    rows.mapInArrow(of_texts, f"{kept}found array<int>, lines array<binary>").withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    spark = texts.sparkSession
    return spark.read.parquet(f"{folder}/lines"), spark.read.parquet(f"{folder}/texts")


def bucket_counts(lines: DataFrame, texts: DataFrame, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket. Tasks send one row for each bucket at most."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for b in batches:
            sizes = np.diff(np.asarray(b["found"].offsets))
            np.add.at(total, np.asarray(b["found"].flatten()), np.repeat(np.asarray(b["times"]), sizes))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    both = lines.select("found", "times").unionByName(texts.select("found", F.lit(1).cast("bigint").alias("times")))
    counts = np.zeros(buckets, np.int64)
    for r in both.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature in each bucket adds to a weight: a thousand times the logarithm
    of how much likelier the target is to have it, one feature added to every bucket."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float((int(b) + 1) * (s + n)) / float((int(a) + 1) * (t + n)))) for a, b in zip(corpus, target)])


def _weighed(table: DataFrame, keep: str, gain: np.ndarray) -> DataFrame:
    """``keep`` with the number of features found and the sum of their gains."""
    def run(batches):
        for b in batches:
            found, ends = b["found"], np.asarray(b["found"].offsets)
            upto = np.concatenate([[0], np.cumsum(gain[np.asarray(found.flatten())])])
            ends = ends - ends[0]
            yield pa.RecordBatch.from_arrays([b[keep], pa.array(np.diff(ends).astype(np.int64)), pa.array(np.diff(upto[ends]).astype(np.int64))], [keep, "n", "w"])

    return table.select(keep, "found").mapInArrow(run, f"{keep} {table.schema[keep].dataType.simpleString()}, n long, w long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with at least ``min_words`` words, the ``percent`` in a hundred with the
    highest scores are drawn and ranked from 1, ties to the smaller id; all others
    have no rank. A score is the weight plus Gumbel noise that follows from ``seed`` and the id.
    A null text has no features; a null id counts as an empty one and comes last among ties.
    Repeated rows are documents of their own, with equal scores. An empty table gives no
    rows, and an empty target leaves all documents as unlikely. Texts of any
    length count whole. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark).rstrip('/')}/resampling-{uuid.uuid4().hex}"
    lines, texts = featurized(docs.select(F.col("doc_id").cast("bigint"), "text"), buckets, f"{folder}/corpus")
    gain = gains(bucket_counts(lines, texts, buckets), bucket_counts(*featurized(target.select("text"), buckets, f"{folder}/target"), buckets))
    on_lines = texts.select("row", F.explode("lines").alias("line")).join(_weighed(lines, "line", gain), "line").select("row", "n", "w")
    sums = _weighed(texts, "row", gain).unionByName(on_lines).groupBy("row").agg(F.sum("n").alias("n_features"), F.sum("w").alias("weight"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = texts.select("row", "doc_id").join(sums, "row").select(
        "doc_id", "n_features", "weight", (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).cast("bigint").alias("score"))
    # A text of n words has 3n - 3 features, from two words on.
    eligible = F.col("n_features") >= (3 * min_words - 3 if min_words > 1 else min_words)
    ranked = with_rank(scored.withColumn("_short", ~eligible), [F.col("_short").asc(), F.desc("score"), F.asc_nulls_last("doc_id")])
    drawn = ranked.filter("NOT _short").count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("_short")
