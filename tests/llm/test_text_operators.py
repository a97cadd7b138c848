"""Text operators against plain Python on small tables and odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from claimguard.llm import chat, components, jobs, language, mixing, multiset, personal, pieces, quality, sharding, simhash, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def all_docs(spark, folders, odd_docs):
    return [*(documents(spark, f) for f in folders), odd_docs, odd_docs.limit(0)]


# SimHash

def plain_fingerprint(text, k=3):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = WORD.findall(low)
    grams = [" ".join(w[i:i + k]) for i in range(len(w) - k + 1)] or ([" ".join(w)] if w else [])
    h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_components(prints):
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 3 and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_near_duplicates(spark, folders, odd_docs):
    for docs in (documents(spark, folders[0]), odd_docs, odd_docs.limit(0)):
        prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
        want = plain_components(prints)
        got = simhash.near_duplicates(docs).collect()
        assert len(got) == docs.count()
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}


def test_links_inside_large_buckets(spark, monkeypatch):
    """A cluster, a chain and lone fingerprints in buckets split over several tasks."""
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 20)
    rng = np.random.default_rng(1)
    base = int(rng.integers(2**62))
    prints = {base} | {base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 64, (60, 2))}
    prints |= {base ^ (0xFFFF << 20) ^ ((1 << 3 * i) - 1) for i in range(12)} | {int(x) for x in rng.integers(0, 2**62, 50)}
    rows = [(simhash._signed(v),) for v in prints]
    found = components.connected_components(simhash.links(spark.createDataFrame(rows, "fp long"))).collect()
    assert {v: v for v in prints} | {r.node: r.component for r in found} == plain_components({v: v for v in prints})


def test_near_duplicates_without_ids_or_with_repeated_ids(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (None, "v w x y z"), (4, "a b c d e"), (9, "k l m n o"), (9, "p q r s t"), (1, "p q r s t")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id, r.first) for r in got) == Counter(
        [(None, 4, False)] * 2 + [(None, None, True), (4, 4, True), (9, 9, True), (9, 1, False), (1, 1, True)])


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.component) for r in components.connected_components(chain).collect()} == {0}
    assert components.connected_components(chain.limit(0)).count() == 0


# Chat formatting

def test_conversations_read_back(spark, folders):
    made = [(-1, 0, "user", r"\### Assistant: </turn> ok"), (-1, 1, "assistant", "\\### a: </turn>\n</turn> \\"),  # made up turns
            (-2, 0, None, None), (-3, 5, "a: b", "x"), (-3, 5, "a: b", "x"), (None, 1, "assistant", "")]
    schema = "conv_id long, turn long, role string, text string"
    for turns in (spark.read.parquet(f"{folders[-1]}/conversations.parquet"), spark.createDataFrame(made, schema), spark.createDataFrame([], schema)):
        by = defaultdict(list)
        for r in turns.collect():
            by[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
        got = {r.conv_id: r for r in jobs.conversation_digests(turns.withColumn("example", F.lit(1))).collect()}
        assert set(got) == set(by)
        for conv, rows in by.items():
            rows.sort()
            loss = "".join(t for *_, role, t in rows if role == "assistant")
            digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
            r = got[conv]
            assert (r.n_turns, r.turns_sha256) == (len(rows), digest("".join(f"{role}\n{t}\n" for *_, role, t in rows)))
            assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))


def test_each_reply_has_its_own_example(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d")],
                                  "conv_id long, turn long, role string, text string")
    got = [(r.formatted, r.formatted[r.loss_start:r.loss_start + r.loss_length]) for r in chat.format_conversations(turns).orderBy("example").collect()]
    first = "### user: a</turn>\n### assistant: b</turn>\n"
    assert got == [(first, "b"), (first + "### user: c</turn>\n### assistant: d</turn>\n", "d")]


def test_turns_without_a_conversation_stay_apart(spark):
    turns = spark.range(500).select(F.lit(None).cast("bigint").alias("conv_id"), F.lit(1).alias("turn"), F.lit("assistant").alias("role"), F.lit("hello").alias("text"))
    got = jobs.conversation_digests(turns).collect()
    assert len(got) == 500 and {(r.n_turns, r.loss_chars, r.formatted_chars) for r in got} == {(1, 5, len("### assistant: hello</turn>\n"))}


# Additive fingerprints

def test_edits(spark, folders, odd_docs):
    unique = odd_docs.dropDuplicates(["doc_id"])
    for docs in (documents(spark, folders[0]), documents(spark, folders[-1]), unique, unique.limit(1), unique.limit(0)):
        rows = sorted((r.doc_id, r.text or "") for r in docs.collect())
        got = {r.doc_id: r for r in multiset.fingerprint_edits(docs, parts=5).collect()}
        assert len(got) == len(rows)
        prints = {}
        for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
            m = len(text) // 4
            edited, r = text[:len(text) - m] + after[:m], got[i]
            assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
            assert prints.setdefault(text, r.fingerprint) == r.fingerprint and prints.setdefault(edited, r.edited_fingerprint) == r.edited_fingerprint
        assert len(rows) < 100 or np.mean([r.near_edited for r in got.values()]) > np.mean([r.near_next for r in got.values()]) + 0.4


def test_edits_of_repeated_rows(spark, odd_docs):
    made = [(1, "a b c d. e f"), (2, "x y"), (2, "g h i j k l m"), (None, None), (None, ""), (None, "abc"), (None, "abcd efgh")]
    for docs in (odd_docs, spark.createDataFrame(made * 5, "doc_id long, text string"), spark.createDataFrame(made[3:] * 3, "doc_id long, text string")):
        rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        edited = [text[:len(text) - len(text) // 4] + after[:len(text) // 4] for (_, text), (_, after) in zip(rows, rows[1:] + rows[:1])]
        texts = sorted({t for _, t in rows} | set(edited))
        alone = {texts[r.doc_id]: r.fingerprint for r in multiset.fingerprint_edits(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()}
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        got = multiset.fingerprint_edits(docs, parts=3).collect()
        assert Counter((r.doc_id, r.n_chars, r.edited_sha256, r.fingerprint, r.edited_fingerprint) for r in got) == Counter(
            (i, len(t), digest(e), alone[t], alone[e]) for (i, t), e in zip(rows, edited))


def test_fingerprint_ignores_order(spark):
    docs = spark.createDataFrame([(1, "A b. C d.\nE f."), (2, "E f. A b.\nC d."), (3, "A b. C d.")], "doc_id long, text string")
    f = {r.doc_id: r.fingerprint for r in multiset.fingerprint_edits(docs).collect()}
    assert f[1] == f[2] != f[3]


def plain_vector(text):
    """Pieces and lane sums in plain Python. A number is hashed as its four bytes widened to eight, and seeds the piece's hash."""
    found = re.findall(multiset.PIECE, text or "", re.ASCII)
    lanes = np.zeros(128, dtype=np.int64)
    for p in found:
        for i in range(2):
            h = xxhash.xxh64_intdigest(p.encode(), spark_int_hash(i))
            lanes[64 * i:64 * i + 64] += [h >> b & 1 for b in range(64)]
    return len(found), lanes


def spark_int_hash(i, seed=42):
    return xxhash.xxh64_intdigest(int(i).to_bytes(4, "little"), seed)


def plain_likeness(a, b):
    (n, x), (m, y) = a, b
    if n == m and (x == y).all():
        return 1.0
    x, y = 2.0 * x - n, 2.0 * y - m
    size = (x * x).sum() + (y * y).sum()
    return min(1.0, max(0.0, 2 * (x * y).sum() / size)) if size else 0.0


def test_vectors_and_likeness(spark, odd_docs):
    rows = sorted((r.doc_id, r.text or "") for r in odd_docs.dropDuplicates(["doc_id"]).collect())
    got = {r.doc_id: r for r in multiset.fingerprint_edits(odd_docs.dropDuplicates(["doc_id"]), parts=4).collect()}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        n, lanes = own = plain_vector(text)
        m = len(text) // 4
        packed = [int(lanes[64 * k + j] + (lanes[64 * k + j + 32] << 32)) for k in range(2) for j in range(32)]
        assert (got[i].vector.n, got[i].vector.sum) == (n, packed)
        assert got[i].fingerprint == hashlib.sha256(",".join(map(str, packed)).encode()).hexdigest()
        assert got[i].near_next == pytest.approx(plain_likeness(own, plain_vector(after)))
        assert got[i].near_edited == pytest.approx(plain_likeness(own, plain_vector(text[:len(text) - m] + after[:m])))


def test_paragraphs_come_and_go(spark):
    parts = ["One two three four five. Six!", "seven eight", "", None, "seven eight", "nine " * 30]
    rows = [(i, "first line\nlast line", p, "first line\n" + (p or "") + "\nlast line") for i, p in enumerate(parts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, paragraph string, longer string")
    vectors = lambda column: multiset.fingerprint_edits(docs.select("doc_id", F.col(column).alias("text"))).select("doc_id", F.col("vector").alias(column + "_vector"))
    both = docs.join(vectors("text"), "doc_id").join(vectors("longer"), "doc_id")
    got = both.select("text_vector", "longer_vector", multiset.inserted(F.col("text_vector"), F.col("paragraph")).alias("more"),
                      multiset.deleted(F.col("longer_vector"), F.col("paragraph")).alias("less")).collect()
    assert len(got) == len(parts) and all(r.more == r.longer_vector and r.less == r.text_vector for r in got)


def test_documents_without_ids_spread_over_ranges(spark):
    docs = spark.range(3000).select(F.lit(None).cast("bigint").alias("doc_id"), F.concat(F.hex(F.xxhash64("id")), F.lit(" some text")).alias("text"))
    sizes = [r["count"] for r in multiset._with_next(docs, 6).groupBy("_part").count().collect()]
    assert len(sizes) == 6 and max(sizes) < 2 * min(sizes)


# Web archives

def test_archives_round_trip(spark, folders, tmp_path, monkeypatch):
    made = [(3, None, None), (1, "u\r\nx", "é" * 60), (2, "u", "é" * 60), (2, "u", "é" * 60), (None, "u", "é" * 60), (None, "x", "z" * 200), (9, "v", "short"), (8, "v", "short"), (7, "w", "\r\n\r\n" * 40)]
    for n, pages in enumerate((spark.read.parquet(f"{folders[-1]}/pages.parquet"), spark.createDataFrame(made, "page_id long, url string, html string"),
                               spark.createDataFrame([], "page_id long, url string, html string"))):
        warc.write_archives(pages, to := str(tmp_path / f"a{n}"), archive_bytes=100_000)
        rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
        first = {}
        for i, p in sorted(r for r in rows if r[0] is not None):
            first.setdefault(p, i)
        want = Counter((i, len(p), hashlib.sha256(p).hexdigest(), first[p] if i is not None and len(p) >= 100 and first[p] != i else None) for i, p in rows)
        got = warc.read_archives(spark, to).collect()
        assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got) == want
        assert all((r.record_type == "revisit") == (r.refers_to is not None) == (r.payload is None) for r in got)


def test_neighbouring_records_are_read_together():
    records = [bytes([i]) * (50 + 13 * i) for i in range(200)]
    data, reads = warc._archive(records) + b"\n", []

    def read_at(at, n):
        reads.append(n)
        return data[at:at + n]

    assert list(warc.stored_records(read_at, len(data), read_bytes=50_000)) == records
    assert len(reads) < 20
    assert list(warc.stored_records(read_at, len(data), read_bytes=1)) == records


def test_zip64_directory(tmp_path, monkeypatch):
    import zipfile
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("first", b"x" * 50)
        z.writestr("second", b"y" * 70)
    data = path.read_bytes()
    assert b"PK\x06\x06" in data
    found = warc.members(lambda at, n: data[at:at + n], len(data))
    assert {k: data[a:a + n] for k, (a, n) in found.items()} == {"first": b"x" * 50, "second": b"y" * 70}
    with pytest.raises(ValueError):
        warc.members(lambda at, n: b"", 0)


# Quality ledger

def plain_measures(text):
    text = text or ""
    w = WORD.findall(text)
    def repeated(width):
        windows = [tuple(w[i:i + width]) for i in range(len(w) - width + 1)]
        seen = Counter(windows)
        return len({i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(width)})

    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated(3), repeated(9), sum(any(map(str.isalpha, x)) for x in w)


def test_ledger(spark, folders, odd_docs):
    for docs in all_docs(spark, folders, odd_docs):
        got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_passage_words, r.n_lettered_words) for r in quality.ledger(docs).collect())
        assert got == Counter((r.doc_id, *plain_measures(r.text)) for r in docs.collect())


def test_policies_and_ablation(spark):
    rows = quality.ledger(spark.createDataFrame([(1, "a b"), (2, "Word of a clean text. " * 1 + " ".join(f"word{i}" for i in range(80))), (3, "x y z " * 60)],
                                                "doc_id long, text string"))
    assert {r.doc_id for r in rows.filter(~quality.fails(quality.POLICIES["v2"])).collect()} == {2}
    found = {r.rule: (r.failed, r.failed_alone) for r in quality.ablation(rows, quality.POLICIES["v1"]).collect()}
    assert found == {"few_words": (1, 1), "repeated_words": (1, 1)}


def test_each_rule_at_its_limit(spark):
    """Made up measurements and texts, just within each limit and just beyond it."""
    different = [f"{a}{b}word" for a in "abcdefghij" for b in "abcdefghij"]
    plain = lambda n: " ".join(different[:n])
    lines = lambda marked, n, mark: "\n".join([(mark(x) if i < marked else x) for i, x in enumerate(" ".join(different[5 * j:5 * j + 5]) for j in range(n))])
    cases = {
        "few_words": (plain(50), plain(49)),
        "many_symbols": (plain(60) + "#" * 6, plain(60) + "#" * 7),
        "long_or_short_words": ("\n".join(["abc"[i % 3] + "bcdefghijklmnop"[i // 3 % 15] + "xyz"[i // 45 % 3] for i in range(60)]),
                                "\n".join(["abc"[i % 3] + "bcdefghijklmnop"[i // 3 % 15] + "xyz"[i // 45 % 3] * (i > 0) for i in range(60)])),
        "repeated_passages": (" ".join(different[:82] + different[:9]), " ".join(different[:71] + different[:9])),
        "bullet_lines": (lines(9, 10, lambda x: "- " + x), lines(10, 10, lambda x: "- " + x)),
        "cut_off_lines": (lines(3, 10, lambda x: x + "..."), lines(4, 10, lambda x: x + "... ")),
        "words_without_letters": (plain(80) + " " + " ".join(map(str, range(20))), plain(79) + " " + " ".join(map(str, range(20)))),
        "shouting": (lines(6, 12, str.upper), lines(7, 12, str.upper)),
        "repeated_line_text": ("\n".join(["same line"] * 4 + [plain(60)]), "\n".join([plain(4)] * 7 + [" ".join(different[4 + 5 * i:9 + 5 * i]) for i in range(8)])),
    }
    rows = [(2 * i + k, text) for i, pair in enumerate(cases.values()) for k, text in enumerate(pair)]
    got = {r.doc_id: r for r in quality.ledger(spark.createDataFrame(rows, "doc_id long, text string")).withColumn("sole", quality.sole_rule(quality.POLICIES["strict"])).collect()}
    for i, rule in enumerate(cases):
        assert not got[2 * i].failed & quality.mask([rule]), (rule, got[2 * i])
        assert got[2 * i + 1].failed & quality.mask([rule]), (rule, got[2 * i + 1])
        if rule not in ("repeated_line_text", "repeated_passages"):  # repeated lines are repeated words too
            assert got[2 * i + 1].sole == rule, (rule, got[2 * i + 1])


# Shards

def test_shards(spark, folders, odd_docs):
    for docs in all_docs(spark, folders, odd_docs):
        rows, got = docs.collect(), sharding.shard(docs, shards=4).collect()
        size = lambda t: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))
        assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((r.doc_id, *size(r.text)) for r in rows)
        total, largest, by = sum(r.size for r in got), max((r.size for r in got), default=0), defaultdict(list)
        for r in got:
            by[r.shard].append(r)
        for k, rows in by.items():
            assert 0 <= k < 4 and sorted(r.slot for r in rows) == list(range(len(rows)))
            assert abs(sum(r.size for r in rows) - total / 4) <= largest + 0.01 * total / 4


def test_shards_cut_inside_a_group_of_copies(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same text").otherwise(F.col("id").cast("string")).alias("text"))
    sizes = [r.n for r in sharding.shard(docs, shards=8).groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 40


def test_equal_rows_spread_over_shards(spark):
    docs = spark.range(3200).select(F.lit(1).cast("bigint").alias("doc_id"), F.lit("same text").alias("text"))
    got = sharding.shard(docs, shards=8).groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots")).collect()
    assert len(got) == 8 and sum(r.n for r in got) == 3200 and all(r.n == r.slots for r in got) and max(r.n for r in got) - min(r.n for r in got) <= 4


# Languages

def test_held_out_accuracy(spark, folders):
    got = jobs.document_languages(spark, folders[-1]).join(documents(spark, folders[-1]).select("doc_id", "lang"), "doc_id").collect()
    judged = [r.lang_pred == r.lang for r in got if r.held_out and r.lang and r.lang_pred != "und"]
    assert len(judged) > 100 and np.mean(judged) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_texts_without_letters(spark, odd_docs):
    for profiles in ({}, language.learn_profiles(odd_docs)):
        got = odd_docs.select("doc_id", "text", language.language_of(F.col("text"), profiles).alias("l")).collect()
        assert all((r.l.lang == "und") == (not profiles or not any(map(str.isalpha, r.text or ""))) for r in got)
    assert language.learn_profiles(odd_docs.limit(0)) == {}


def test_profiles_of_repeated_texts(spark):
    few = F.when(F.col("id") % 2 == 0, F.struct(F.lit("en").alias("lang"), F.lit("the cat and the hat").alias("text"))).otherwise(
        F.struct(F.lit("de").alias("lang"), F.lit("der Hund und die Katze").alias("text")))
    once = language.learn_profiles(spark.range(2).select(few.alias("r")).select("r.*"))
    assert set(once) == {"de", "en"} and language.learn_profiles(spark.range(1000).select(few.alias("r")).select("r.*"), sample_docs=5) == once
    bare = spark.createDataFrame([("xx", "12 34"), ("yy", "!")], "lang string, text string")
    assert language.learn_profiles(bare) == {}


# Personal data

def luhn(s):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(s[::-1])) % 10 == 0


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    found = [(m.start(), n, k, m.end()) for n, (k, (p, ok)) in enumerate(checks.items()) for m in re.finditer(p, text or "") if ok(m[0])]
    return [(k, a, b) for a, _, k, b in sorted(found)]


def test_base_spans(spark, folders):
    rng = np.random.default_rng(3)
    made = ["".join(rng.choice(list("@@..+-  ()0123459aé%İ:"), 60)) for _ in range(4000)]  # made up noise around the patterns
    made += ["a" * 400 + "@b.c@d.e", "4111 1111 1111 1111", "+1 (555) 010-9999 1.2.3.4.5.6.7.8 256.1.1.1", "", None]
    for text in made + [r.text for r in documents(spark, folders[-1]).collect()]:
        assert [s for s in personal.spans_of(text) if s[0] in jobs.BASE_KINDS] == plain_spans(text), text


def test_spans_beyond_the_base_kinds():
    """Made up data: numbers end where they do, and plain words after a cue stay."""
    found = lambda text: [(k, text[a:b]) for k, a, b in personal.spans_of(text) if k not in jobs.BASE_KINDS]
    assert found("IBAN: GB82 WEST 1234 5698 7654 32 is mine") == [("account", "GB82 WEST 1234 5698 7654 32")]
    assert found("iban GB83WEST12345698765432") == []
    assert found("account number 12-34567-8 since 2019; Passport C01X00T47.") == [("account", "12-34567-8"), ("account", "C01X00T47")]
    assert found("passport 12 days of travel, classnames 12345678, secret: internationalisation") == []
    assert found("see https://joe:pw@host.org/x, access_token=0123456789abcdef") == [("url_login", "joe:pw"), ("secret", "0123456789abcdef")]
    assert found("iban") == found("") == found("account no") == []


def test_redaction(spark):
    docs = spark.createDataFrame([(1, "mail me@x.org now"), (2, None), (3, "token = 0123456789abcdef0123")], "doc_id long, text string")  # made up data
    got = {r.doc_id: r.t for r in docs.select("doc_id", personal.redacted(F.col("text")).alias("t")).collect()}
    assert got == {1: "mail <email> now", 2: None, 3: "token = <secret>"}


# Mixing

def test_mix(spark, folders, odd_docs):
    for docs in all_docs(spark, folders, odd_docs):
        rows, got = docs.collect(), mixing.mix(docs).collect()
        assert Counter((r.doc_id, r.size) for r in got) == Counter((r.doc_id, len(WORD.findall(r.text or ""))) for r in rows)
        assert all(0 <= r.taken <= 3 * r.size and r.target <= 3 * r.source_size for r in got)
        source = {r.doc_id: r.source for r in rows}
        taken, aim = Counter(), {}
        for r in got:
            taken[source[r.doc_id]] += r.taken
            aim[source[r.doc_id]] = r.target
        assert sum(aim.values()) == pytest.approx(sum(r.size for r in got))
        assert all(abs(taken[s] - t) <= 0.01 * t + 3 for s, t in aim.items())
        assert sorted(got) == sorted(mixing.mix(docs.repartition(3)).collect())


def test_small_sources_meet_their_targets(spark):
    sizes = {"a": 40_000, "b": 9, "c": 90, "d": 1, "e": 700, "f": 5_000, "g": 33}
    rows = [(i, s, "w " * min(10, n - i)) for s, n in sizes.items() for i in range(0, n, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for slots in (1, 20, 300):
        got = mixing.mix(docs, slots=slots).groupBy("source_size").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
        assert len(got) == len(sizes) and all(abs(r.taken - r.target) <= 0.5 for r in got)


def test_every_stretch_has_the_target_mix(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, "a").when(F.col("id") % 8 > 0, "b").otherwise("c").alias("source"),
                                    F.repeat(F.lit("word "), (5 + F.col("id") % 11).cast("int")).alias("text"))
    got = mixing.mix(docs)
    assert got.filter("taken <> aggregate(places, 0L, (s, p) -> s + p.words) OR exists(places, p -> p.words > size)").count() == 0
    source = {r.doc_id: r.source for r in docs.collect()}
    order = sorted((p.slot, p.words, source[r.doc_id]) for r in got.collect() for p in r.places)
    share = lambda rows: {s: sum(n for _, n, x in rows if x == s) / sum(n for _, n, _ in rows) for s in "abc"}
    whole = share(order)
    for i in range(0, len(order) - 400, 400):
        assert share(order[i:i + 400]) == pytest.approx(whole, abs=0.03)


def test_every_source_due_two_slots_gets_one():
    for n in [*range(2, 400), 5_000, 300_000, 832_040]:
        points = np.sort(np.arange(n) * mixing.GOLDEN % mixing.POINTS / mixing.POINTS)
        assert np.diff([*points, 1.0]).max() < mixing.LEAST_SLOTS / n


def test_targets_share_excess():
    assert mixing.targets([10, 10, 1000]) == [30.0, 30.0, 960.0]
    assert mixing.targets([0, 5]) == [0.0, 5.0]


# SentencePiece

def test_encoding_equals_library(spark, folders, odd_docs):
    import sentencepiece
    path = jobs.default_model()
    lib = sentencepiece.SentencePieceProcessor(model_file=path)
    for docs, chunk in ((documents(spark, folders[0]), 700), (odd_docs, 5000), (odd_docs.limit(0), 100)):
        got = Counter((r.doc_id, tuple(r.token_ids)) for r in pieces.encode(docs, path, chunk).collect())
        assert got == Counter((r.doc_id, tuple(lib.encode(r.text or ""))) for r in docs.collect())


def test_chunks_without_spaces():
    import sentencepiece
    path = jobs.default_model()
    lib, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceModel(path)
    rng = np.random.default_rng(5)
    for letters, n in (("abcdefgeeeinrst", 300), ("aab日本語é", 200), (" a", 150), ("ethosin ", 400)):
        for _ in range(15):
            plain = "".join(rng.choice(list(letters), n))
            text = pieces.SPACE + plain.replace(" ", pieces.SPACE)
            cuts = [*range(0, len(text), 37), len(text)]
            at = pieces.settle([model.transfer(text, a, b) for a, b in zip(cuts, cuts[1:])])
            ids = [i for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
                   for i in model.backtrace(text, a, b, model.states(text, a)[at[k]], model.states(text, b)[at[k + 1]])]
            assert ids == lib.encode(plain)
