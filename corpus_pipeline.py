"""Prepares a document corpus for language-model training, stage by stage.

``STAGES`` lists the stages in order. Each takes the documents that the stage
before it kept and returns the same columns; the last returns token ids.
``run`` writes every stage as Parquet to the shared folder and reads it back,
so a lost executor costs no more than the tasks it held.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimguard.llm import jobs, language, mixing, personal, pieces, simhash
from claimguard.llm.text import SPACE, document_key, read_table
from claimguard.session import shared_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents written in a language; those without any letter go.
    ``lang`` becomes the predicted language, or ``und`` where no document has a
    label to learn from."""
    found = language.language_of(F.col("text"), language.learn_profiles(docs))
    marked = docs.withColumn("_found", found).filter("_found.lettered")
    return marked.withColumn("lang", F.col("_found.lang")).drop("_found")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group,
    once where its row is repeated."""
    kept = simhash.near_duplicates(docs).filter("first").select(F.col("key").alias("_key"))
    return docs.withColumn("_key", document_key()).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in texts by its kind."""
    return docs.withColumn("text", personal.redacted(F.col("text"))).withColumn("n_chars", F.length("text").cast("bigint"))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes the sources to their target weights. A document comes once for each
    time that the mix takes it, cut where the target of its source ends, and
    documents are written in the order of the schedule, so that every long
    stretch of a file has the target mix."""
    due = mixing.mix(docs).select(F.col("key").alias("_key"), F.col("size").alias("_size"), F.explode("places").alias("_place"))
    words = F.split("text", f"(?<={SPACE[:-1]})(?=[^{SPACE[1:-1]})")
    cut = F.array_join(F.slice(words, F.lit(1), F.col("_words") + F.when(F.col("text").rlike(f"^{SPACE}"), 1).otherwise(0)), "")
    mixed = docs.withColumn("_key", document_key()).dropDuplicates(["_key"]).join(due, "_key").withColumn("_words", F.col("_place.words").cast("int"))
    ordered = mixed.repartitionByRange("_place.slot", "_key").sortWithinPartitions("_place.slot", "_key")
    return (ordered.withColumn("text", F.when(F.col("_words") == F.col("_size"), F.col("text")).otherwise(cut))
            .withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes each text to token ids."""
    return pieces.encode(docs.select("doc_id", "lang", "source", "text"), jobs.default_model()).drop("text")


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("source_mix", weighted_sources),
    ("token_pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    folder = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
