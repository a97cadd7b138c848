"""Positions and running totals in a global order, without a single-task window.

A window without ``partitionBy`` moves every row into one task. Instead the
rows are range-partitioned and sorted on the order keys, each row records its
partition and its place within it, and the result is checkpointed to the
shared folder so that later reads see exactly the same layout. Per-partition
counts or totals (one row per partition) then give each partition's offset,
which is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from claimguard.session import shared_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the in-partition position in its low 33 bits


def _sorted_checkpoint(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    return tagged.checkpoint(eager=True)


def _offsets(tagged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """One row per partition with the totals of all earlier partitions."""
    totals = tagged.groupBy("_pid").agg(*[agg.alias(f"_t_{k}") for k, agg in sums.items()])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        "_pid", *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in sums]
    )


def with_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds the 1-based position of each row in ``order`` (consecutive; ties
    in ``order`` are broken arbitrarily, so give a unique order for a
    reproducible result)."""
    tagged = _sorted_checkpoint(df, order, partitions)
    offsets = _offsets(tagged, {"n": F.count(F.lit(1))})
    pos = F.col("_mid") - F.col("_pid").cast("bigint") * (1 << _POS_BITS)
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_o_n") + pos + 1).cast("bigint")).drop("_pid", "_mid", "_o_n")


def with_running_totals(df: DataFrame, order: list[Column], cols: list[str], partitions: int | None = None,
                        prefix: str = "cum_") -> DataFrame:
    """Adds inclusive running sums of ``cols`` in ``order`` as ``cum_<col>``."""
    tagged = _sorted_checkpoint(df, order, partitions)
    offsets = _offsets(tagged, {c: F.sum(c) for c in cols})
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.select("*", *[F.sum(c).over(within).alias(f"_l_{c}") for c in cols])
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(
        *df.columns, *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"{prefix}{c}") for c in cols]
    )
