"""Shared-storage locations taken from the Spark session."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Parquet bytes of input for each shuffle partition; claims with their patients take some 20 times as much in memory.
BYTES_PER_PARTITION = 8 << 20


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``; the session's checkpoint directory
    is set to it when not set yet, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder under the shared folder for one job over given inputs.

    The same job over the same inputs always gets the same folder, which
    lets a rerun find and reuse finished outputs.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    from claimguard import __version__

    parts = [__version__, *(os.path.abspath(i) if "://" not in i and os.path.exists(i) else i for i in inputs)]
    tag = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/claimguard/{job}/{tag}"


def _files(spark: SparkSession, path: str) -> list | None:
    """Status of every file under ``path``, from the path's own Hadoop file system; None if it is missing."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    it, found = fs.listFiles(p, True), []
    while it.hasNext():
        found.append(it.next())
    return found


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint of the files under ``paths`` (names, sizes, modification
    times). A stage kept under a folder tagged with it is never reused after
    its inputs change."""
    h = hashlib.sha1()
    for path in paths:
        files = _files(spark, path)
        if files is None:
            h.update(f"{path}:missing".encode())
            continue
        for e in sorted(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}" for st in files):
            h.update(e.encode())
    return h.hexdigest()[:16]


@contextmanager
def partitions_for(spark: SparkSession, paths: list[str]) -> Iterator[int]:
    """Within it, tasks read, sort and join parts of the files under ``paths`` that fit their memory.

    A fixed number of shuffle partitions gives each task more rows as the tables
    grow, until they are spilled to disk again and again. So their number follows the
    input's size, unless a higher one is configured. Files are read, and small partitions
    joined, in parts of at most 16 MB, which hold some 100 MB of rows. A join whose smaller
    side comes in such parts looks them up in memory and need not sort the other side."""
    size = sum(st.getLen() for path in paths for st in _files(spark, path) or [])
    shuffles = "spark.sql.shuffle.partitions"
    enough = max(int(spark.conf.get(shuffles)), -(-size // BYTES_PER_PARTITION))
    settings = {shuffles: str(enough), "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m", "spark.sql.files.maxPartitionBytes": "16m",
                "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield enough
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
