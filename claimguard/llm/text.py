"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BATCH_ROWS = 500
# White space between words: space and the ASCII controls tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_batches() -> None:
    """Lowers the session's Arrow batches to 500 rows: texts can be long, and
    Spark and Python each hold a whole batch at a time."""
    conf, key = SparkSession.active().conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= BATCH_ROWS:
        conf.set(key, str(BATCH_ROWS))


def words(text: Column) -> Column:
    """The words of a text; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def document_key() -> Column:
    """Tells documents apart even where ids are null or used twice: the id and
    a hash of the text. Only repeated rows share a key."""
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body``
    uses it inside lambdas."""
    return F.transform(F.array(value), body).getItem(0)
