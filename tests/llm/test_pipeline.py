"""The corpus pipeline's stages, each on its own input."""

from __future__ import annotations

from collections import Counter, defaultdict

import corpus_pipeline as pipeline
from pyspark.sql import functions as F

from claimguard.llm import mixing, simhash


def test_stages(spark, folders, odd_docs):
    for docs in (spark.read.parquet(f"{folders[-1]}/documents.parquet"), odd_docs, odd_docs.limit(0)):
        columns = docs.columns
        rows = docs.collect()
        lettered = pipeline.known_language(spark, docs, "").cache()
        assert lettered.columns == columns
        assert Counter(r.text for r in lettered.collect()) == Counter(r.text for r in rows if any(map(str.isalpha, r.text or "")))
        single = pipeline.one_of_each(spark, lettered, "").cache()
        groups = {r.component_id for r in simhash.near_duplicates(lettered).collect()}
        assert {r.doc_id for r in single.collect()} == groups and single.columns == columns
        clean = pipeline.without_personal_data(spark, single, "").cache()
        assert clean.columns == columns and clean.count() == single.count()
        mixed = pipeline.weighted_sources(spark, clean.dropDuplicates(["doc_id"]), "").collect()
        got, text = defaultdict(int), {r.doc_id: r.text for r in clean.collect()}
        for r in mixed:
            got[r.doc_id] += len((r.text or "").encode().split())
            assert text[r.doc_id].startswith(r.text)
        assert got == {r.doc_id: r.taken for r in mixing.mix(clean.dropDuplicates(["doc_id"])).collect() if r.taken}


def test_documents_without_language_labels_stay(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = pipeline.known_language(spark, docs, "").collect()
    assert Counter(r.text for r in kept) == Counter(r.text for r in docs.collect() if any(map(str.isalpha, r.text or "")))
    assert {r.lang for r in kept} == {"und"}


def test_documents_without_ids_stay(spark):
    rows = [(None, "a b c d e", "x"), (None, "a b c d e", "y"), (None, "v w x y z", "x"), (9, "k l m n o", None), (9, "p q r s t", "x"), (9, "p q r s t", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    single = pipeline.one_of_each(spark, docs, "")
    assert sorted(r.text for r in single.collect()) == ["a b c d e", "k l m n o", "p q r s t", "v w x y z"]
    words = lambda d, column: d.agg(F.sum(column)).first()[0]
    mixed = pipeline.weighted_sources(spark, docs, "")
    assert words(mixed, F.size(F.split("text", " "))) == words(mixing.mix(docs), "taken")


def test_run(spark, folders):
    out = pipeline.run(spark, folders[0])
    assert out.columns == ["doc_id", "lang", "source", "token_ids"] and out.filter("size(token_ids) = 0").count() == 0
