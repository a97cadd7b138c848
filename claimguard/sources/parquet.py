"""Parquet stage tables: write, read back, and check completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Writes ``df`` as Parquet. Spark commits the folder atomically per job
    and marks it complete with a ``_SUCCESS`` file."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Writes ``df`` as Parquet and returns the written table, read back."""
    parquet_sink(df, path, mode)
    return df.sparkSession.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return bool(p.getFileSystem(conf).exists(p))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))
