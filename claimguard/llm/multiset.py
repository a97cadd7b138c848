"""Document fingerprints that add up: a homomorphic multiset hash.

A text is a multiset of paragraphs, and a paragraph's vector is the sum over
its pieces, runs of up to four words that end with a sentence at the latest.
Each piece is hashed to a wide vector of bits, and the fingerprint is the sum
of these vectors, each lane modulo 2^32. The sum does not depend on the order of
the pieces; adding or subtracting a piece's vector inserts or deletes it, and
equal multisets have equal sums.

Read as plus and minus ones, the lanes also estimate how much two texts share:
the mean squared gap between two sums is the number of pieces in only one of
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from claimguard.llm.text import bind

HASHES = 2  # 64 lanes each
# Up to three words that do not end a sentence, and one more, in one line.
PIECE = r"(?:[^\x20\x09-\x0D]*[^\x20\x09-\x0D.!?][\x20\x09\x0B-\x0D]+){0,3}[^\x20\x09-\x0D]+"
_PAIR = 0x0000000100000001  # two lanes of 32 bits in one long
RANGE_SAMPLE, HEAD = 20_000, 16  # documents that balance the ranges, code points of a text that order it among them


def pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))


def _hashes(piece: Column) -> list[Column]:
    # The number comes first: each hash then starts from a seed of its own.
    return [F.when(piece.isNotNull(), F.xxhash64(F.lit(i), piece)) for i in range(HASHES)]


def lane_sums(piece: Column) -> list[Column]:
    """Aggregates that sum the vectors of a group's pieces, two lanes to a long."""
    return [F.sum(F.shiftrightunsigned(h, j).bitwiseAND(F.lit(_PAIR))) for h in _hashes(piece) for j in range(32)]


def paragraph_vector(paragraph: Column) -> Column:
    """The summed vector of one paragraph, as ``n`` pieces and their ``sum``."""
    def lanes(found: Column) -> Column:
        columns = [F.transform(found, lambda p: _hashes(p)[i]) for i in range(HASHES)]
        total = lambda hashes, j: F.aggregate(hashes, F.lit(0).cast("bigint"), lambda s, h: s + F.call_function("shiftrightunsigned", h, j).bitwiseAND(F.lit(_PAIR)))
        sums = F.flatten(F.array(*[bind(c, lambda h: F.transform(F.sequence(F.lit(0), F.lit(31)), lambda j: total(h, j))) for c in columns]))
        return F.struct(F.size(found).cast("bigint").alias("n"), sums.alias("sum"))
    return bind(pieces(F.coalesce(paragraph, F.lit(""))), lanes)


def inserted(vector: Column, paragraph: Column) -> Column:
    """A document's ``vector`` (``n``, ``sum``) after a paragraph, whole lines of
    text, was put in anywhere between its lines."""
    return _combined(vector, paragraph, 1)


def deleted(vector: Column, paragraph: Column) -> Column:
    """A document's ``vector`` after one of its paragraphs was taken out."""
    return _combined(vector, paragraph, -1)


def _combined(vector: Column, paragraph: Column, sign: int) -> Column:
    return bind(paragraph_vector(paragraph), lambda p: F.struct(
        (vector["n"] + sign * p["n"]).alias("n"), F.zip_with(vector["sum"], p["sum"], lambda a, b: a + sign * b).alias("sum")))


def digest(sums: Column) -> Column:
    """The fingerprint that stands for a summed vector."""
    return F.sha2(F.array_join(sums.cast("array<string>"), ",").cast("binary"), 256)


def likeness(a: Column, n_a: Column, b: Column, n_b: Column) -> Column:
    """How much two fingerprints of ``n_a`` and ``n_b`` pieces share, from 0 to 1."""
    def signed(v: Column, n: Column, high: bool) -> Column:
        return (2 * (F.shiftrightunsigned(v, 32) if high else v.bitwiseAND(F.lit(0xFFFFFFFF))) - n).cast("double")

    def total(x: Column, n_x: Column, y: Column, n_y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: signed(p, n_x, True) * signed(q, n_y, True) + signed(p, n_x, False) * signed(q, n_y, False))
        return F.aggregate(products, F.lit(0.0), lambda s, v: s + v)

    size = total(a, n_a, a, n_a) + total(b, n_b, b, n_b)
    return F.when(a == b, 1.0).when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * total(a, n_a, b, n_b) / size)))


def _range_starts(docs: DataFrame, key: Column, parts: int) -> list:
    """Keys at which up to ``parts`` ranges of about equal bytes begin. They are
    chosen among the ``RANGE_SAMPLE`` documents with the smallest hashes; only
    the balance of the ranges depends on this sample."""
    first = docs.agg(F.min(key).alias("k")).first()["k"]
    if first is None:
        return []
    picked = docs.select(key.alias("k"), F.octet_length("text").alias("n")).orderBy(F.xxhash64("k")).limit(RANGE_SAMPLE).collect()
    step, below, starts = sum(r["n"] + 1 for r in picked) / parts, 0, [first]
    for r in sorted(picked, key=lambda r: r["k"]):
        if below >= step * len(starts) and r["k"] > starts[-1]:
            starts.append(r["k"])
        below += r["n"] + 1
    return starts


def _with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Documents beside the text of the next one by ``doc_id`` and text (after
    the last, the first), in up to ``parts`` ranges, numbered in each range.

    The first document of a range is also sent to the range before it, as its
    end, so that no range needs another one. Only equal rows tie in the order,
    so a range computed again gets the same numbers.
    """
    # Null ids come first of all; the head of the text parts documents that share an id.
    key = F.struct(F.col("doc_id").isNotNull().alias("known"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.encode(F.substring("text", 1, HEAD), "UTF-8").alias("head"))
    found = _range_starts(docs, key, parts)
    starts = F.array(*[F.struct(F.lit(k["known"]).alias("known"), F.lit(k["id"]).cast("bigint").alias("id"), F.lit(bytes(k["head"])).alias("head"))
                       for k in found]) if found else F.array(key)
    placed = docs.withColumn("_key", key).withColumn("_part", F.size(F.filter(starts, lambda s: s <= F.col("_key"))) - 1)
    opens = F.get(starts, F.col("_part")) == F.col("_key")
    spread = placed.select("doc_id", "text", "_part", F.explode(F.when(opens, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("_guest"))
    here = F.when(F.col("_guest"), F.pmod(F.col("_part") - 1, F.lit(max(len(found), 1)))).otherwise(F.col("_part"))
    order = Window.partitionBy("_part").orderBy("_guest", "doc_id", "text")
    return (spread.withColumn("_part", here).repartitionById(max(len(found), 1), F.col("_part"))
            .select("*", F.lead("text").over(order).alias("_next"), F.row_number().over(order).alias("_row"), F.lag("_guest", 1, False).over(order).alias("_more"))
            .filter("NOT (_guest AND _more)").drop("_more"))


def fingerprint_edits(docs: DataFrame, edit_share: int = 4, parts: int | None = None) -> DataFrame:
    """Fingerprints every text and an edited copy of it, whose last
    ``floor(n_chars / edit_share)`` code points give way to the first ones of
    the next document.

    Gives ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (digests of the summed vectors), ``near_edited`` and
    ``near_next`` (likeness to the edited text and to the next document), and
    ``vector``, the text's pieces ``n`` and their ``sum``, which ``inserted`` and
    ``deleted`` keep up to date. A null text counts as empty. Rows that share a
    ``doc_id`` follow each other by text, and repeated rows are documents of
    their own. Other columns are ignored.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    rows = _with_next(docs.select(F.col("doc_id").cast("bigint"), text.alias("text")), parts)
    n = F.length("text")
    swap = F.floor(n / edit_share).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - swap), F.substring(F.coalesce("_next", F.lit("")), F.lit(1), swap))
    both = rows.select("_part", "_row", "_guest", "doc_id", n.cast("bigint").alias("n_chars"), "text", edited.alias("edited")).select(
        "_part", "_row", "_guest", "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(F.lit(0).alias("v"), pieces(F.col("text")).alias("p")),
                          F.struct(F.lit(1).alias("v"), pieces(F.col("edited")).alias("p")))).alias("t"))
    key = ["_part", "_row", "_guest", "doc_id", "n_chars", "edited_sha256", "v"]
    sums = lane_sums(F.col("piece"))
    summed = (both.select(*key[:-1], "t.v", F.explode_outer("t.p").alias("piece")).groupBy(*key)
              .agg(F.count("piece").alias("n"), *[F.coalesce(s, F.lit(0)).alias(f"s{i}") for i, s in enumerate(sums)])
              .select(*key, "n", F.array(*[f"s{i}" for i in range(len(sums))]).alias("sum")))
    order = Window.partitionBy("_part").orderBy("_row", "v")
    ahead = summed.select("*", *[F.lead(c, k).over(order).alias(f"{c}{k}") for k in (1, 2) for c in ("n", "sum")])
    return ahead.filter("v = 0 AND NOT _guest").select(
        "doc_id", "n_chars", "edited_sha256", digest(F.col("sum")).alias("fingerprint"), digest(F.col("sum1")).alias("edited_fingerprint"),
        likeness(F.col("sum"), F.col("n"), F.col("sum1"), F.col("n1")).alias("near_edited"),
        likeness(F.col("sum"), F.col("n"), F.col("sum2"), F.col("n2")).alias("near_next"), F.struct("n", "sum").alias("vector"))
