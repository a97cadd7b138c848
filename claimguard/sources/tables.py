"""Readers for the raw input tables.

Each table is read from ``<root>/<name>.parquet`` (or any Spark-readable
path given explicitly) and projected onto its declared columns by name, with
each column cast to its declared type. Column order in the files does not
matter, and Parquet column pruning still applies to later projections.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimguard.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    """Location of a named table under a data folder."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, columns) -> DataFrame:
    """Projects ``df`` onto declared (name, type) columns, casting by name.

    A declared column the source lacks raises, naming the column.
    """
    present = set(df.columns)
    missing = [n for n, _ in columns if n not in present]
    if missing:
        raise ValueError(f"source lacks declared columns: {missing}")
    return df.select([F.col(n).cast(t).alias(n) for n, t in columns])


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one raw table with its declared types."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown table {name!r}; known: {sorted(RAW_TABLES)}")
    return typed(spark.read.parquet(table_path(root, name)), RAW_TABLES[name])
