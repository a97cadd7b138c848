"""Text preparation jobs over a data folder, one for each operator."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimguard.llm import chat, language, mixing, multiset, negatives, neighbours, personal, pieces, quality, resampling, sharding, simhash, warc
from claimguard.llm.text import read_table
from claimguard.session import shared_dir

BASE_KINDS = ("email", "ip", "card", "phone")


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    path = model_path or default_model()
    coded = pieces.encode(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    return coded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids",
                        (pieces.decode(F.col("token_ids"), path) == F.coalesce("text", F.lit(""))).alias("round_trip"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=3).select(
        "doc_id", "fingerprint", "component_id")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads turns and trainable text back from the examples."""
    rows = chat.format_conversations(turns)
    read = rows.select("conv_id", "example", F.length("formatted").cast("bigint").alias("chars"), "loss_length",
                       chat.trainable_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length")).alias("loss"), "formatted")
    last = F.max_by("formatted", "example").alias("whole"), F.sum("chars").alias("formatted_chars")
    losses = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda r: r.loss), "").alias("loss")
    # A turn without a conversation has a single example.
    per_conv = read.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(*last, losses).unionByName(
        read.filter("conv_id IS NULL").select("conv_id", F.col("formatted").alias("whole"), F.col("chars").alias("formatted_chars"), "loss"))
    turn_list = per_conv.withColumn("turns", chat.read_turns(F.col("whole")))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return turn_list.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), digest(text).alias("turns_sha256"),
                            F.length("loss").cast("bigint").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"), "formatted_chars")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Additive fingerprints of every document and of an edited copy of it."""
    return multiset.fingerprint_edits(read_table(spark, folder, "documents")).drop("vector")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives in the shared folder and reads them back."""
    to = f"{shared_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, folder, "pages"), to)
    return warc.read_archives(spark, to).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str, policy: str = "v3") -> DataFrame:
    """Measurements, failed rules and the verdict of a policy for every document,
    and the rule that alone decides it, if one does."""
    rules = [r for r in quality.RULES if r in quality.BASE_RULES or r in quality.POLICIES[policy]]
    return quality.ledger(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.fails(quality.BASE_RULES).alias("base_failed"),
        (~quality.fails(rules)).alias("kept"), "failed", quality.sole_rule(rules).alias("sole_rule"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near equal bytes."""
    return sharding.shard(read_table(spark, folder, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document. Profiles are learned from three
    quarters of the labelled documents; the rest are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.language_of(F.col("text"), language.learn_profiles(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    spans = read_table(spark, folder, "documents").select("doc_id", personal.personal_spans(F.col("text")).alias("s"))
    joined = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")
    base = F.filter("s", lambda x: x.kind.isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("s", lambda x: x.kind == kind)).cast("bigint")
    return spans.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS], F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("s")).alias("spans"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mixing.mix(read_table(spark, folder, "documents")).drop("key", "places")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows to every fiftieth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def hard_negative_vectors(rows: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five positives of every fiftieth vector."""
    return negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0)


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draws the documents that are most like the benchmark texts."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
