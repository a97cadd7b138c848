"""SimHash fingerprints and near-duplicate groups found with pivot distances.

Each text gets a 64-bit fingerprint: the majority vote, bit by bit, over the
XXH64 hashes of its word shingles. Two fingerprints are linked when they
differ in at most ``max_bits`` bits, and documents reachable over links form
one component.

Hamming distance obeys the triangle inequality, so two linked fingerprints
have distances to any third one that differ by at most ``max_bits``. Every
fingerprint's distances to a fixed set of reference fingerprints (pivots)
are computed first; a pair is dropped when any of these coordinates differs
by more than ``max_bits``, and only survivors are compared bit by bit.

The pairs looked at come from equal blocks: 64 bits are cut into
``max_bits + 2`` blocks, so two linked fingerprints agree in at least two of
them, and only fingerprints that share two blocks meet. No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from claimguard.llm.components import connected_components
from claimguard.llm.text import document_key, small_batches
from claimguard.session import shared_dir

HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
# Buckets with more fingerprints than this are compared part against part, in separate tasks.
BUCKET_ROWS = 4096
SMALL_GROUP = 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles (A-Z lower-cased, repeats
    counted). Fewer words than a shingle count as one; a text without words
    has fingerprint 0."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: lower() and split() touch ASCII only
    if not found:
        return 0
    digest = xxhash.xxh64_intdigest
    grams = zip(*(found[i:] for i in range(shingle))) if len(found) >= shingle else [found]
    hashes = np.array([digest(b" ".join(g), HASH_SEED) for g in grams], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``key`` (the document's key) and ``fp``, the fingerprint as a signed long."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = np.array([fingerprint(t, shingle) for t in b.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("key"), pa.array(values.view(np.int64))], ["key", "fp"])

    small_batches()
    return docs.select(document_key().alias("key"), "text").mapInArrow(per_batch, "key struct<doc_id: bigint, text_hash: bigint>, fp bigint")


def _blocks(count: int) -> list[int]:
    """Masks that cut 64 bits into ``count`` runs."""
    edges = [64 * i // count for i in range(count + 1)]
    return [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _near(fp: np.ndarray, coords: np.ndarray, a, b, max_bits: int) -> np.ndarray:
    """Which pairs (a, b) are linked: pivot coordinates first, then the bits."""
    gap = np.abs(coords[a] - coords[b]).max(axis=-1)
    ok = np.flatnonzero(gap <= max_bits)
    left, right = (x[ok] if np.ndim(x) else x for x in (a, b))
    return ok[np.bitwise_count(fp[left] ^ fp[right]) <= max_bits]


def _links_of(bucket: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside each run of equal ``bucket`` values. Small runs give each
    of their links; a large run gives one link per member and component."""
    coords = np.bitwise_count(fp[:, None] ^ PIVOTS).astype(np.int8)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, len(bucket)])
    left, right = [], []
    size_at = np.repeat(sizes, sizes)
    for step in range(1, SMALL_GROUP):
        a = np.flatnonzero((size_at[:-step] > step) & (size_at[:-step] <= SMALL_GROUP) & (bucket[:-step] == bucket[step:]))
        if not len(a):
            break
        hit = a[_near(fp, coords, a, a + step, max_bits)]
        left.append(fp[hit])
        right.append(fp[hit + step])
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        rest = np.arange(start, start + size)
        while len(rest):
            seed, rest = rest[0], rest[1:]
            queue = [seed]
            while queue and len(rest):
                hit = _near(fp, coords, rest, queue.pop(), max_bits)
                if len(hit):
                    found = rest[hit]
                    queue.extend(found)
                    left.append(np.full(len(found), fp[seed]))
                    right.append(fp[found])
                    rest = np.delete(rest, hit)
    empty = np.zeros(0, dtype=np.uint64)
    return np.concatenate([empty, *left]).view(np.int64), np.concatenate([empty, *right]).view(np.int64)


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``fp``, enough of them
    to connect every component."""
    masks = [x | y for x, y in combinations(_blocks(max_bits + 2), 2)]
    keyed = prints.select("fp", F.posexplode(F.array(*[
        F.xxhash64(F.col("fp").bitwiseAND(F.lit(_signed(m))), F.lit(i)) for i, m in enumerate(masks)])).alias("_t", "bucket"))
    large = (keyed.groupBy("bucket").count().filter(F.col("count") > BUCKET_ROWS)
             .select("bucket", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda q: F.xxhash64("bucket", F.least(part, q), F.greatest(part, q)))
    met = (keyed.join(large, "bucket", "left")
           .select("fp", F.explode(F.when(F.col("parts").isNull(), F.array("bucket")).otherwise(cells)).alias("bucket"))
           .repartition("bucket").sortWithinPartitions("bucket"))

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * 2

        def flush(rows: list[np.ndarray]) -> pa.RecordBatch:
            a, b = _links_of(rows[0], rows[1].view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            held = [np.concatenate([h, batch.column(c).to_numpy()]) for h, c in zip(held, ("bucket", "fp"))]
            if len(held[0]) >= 1 << 16:  # the last bucket may go on in the next batch
                whole = int(np.searchsorted(held[0], held[0][-1]))
                if whole:
                    yield flush([h[:whole] for h in held])
                    held = [h[whole:] for h in held]
        if len(held[0]):
            yield flush(held)

    return met.mapInArrow(per_partition, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id``, the smallest ``doc_id`` reachable over links,
    ``key``, the document's key, and ``first``, whether it stands for its
    component.

    A null or empty text has fingerprint 0 and is linked like any other. Links
    join texts, not ids, so different texts under one id stay apart. A null
    id counts as the largest. One key in each component is ``first``; repeated
    rows share it and give repeated results. An empty table gives none. Other
    columns are ignored.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    least = F.min(F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key")).alias("least")
    distinct = prints.groupBy("fp").agg(least).checkpoint()
    groups = connected_components(links(distinct, max_bits)).withColumnRenamed("node", "fp")
    member = distinct.join(groups, "fp", "left").select("fp", "least", F.coalesce("component", "fp").alias("component"))
    heads = member.groupBy("component").agg(F.min("least").alias("head"))
    found = member.join(heads, "component").select("fp", F.col("head.key").alias("head"))
    return prints.join(found, "fp").select(
        F.col("key.doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"), "key", (F.col("key") == F.col("head")).alias("first"))
