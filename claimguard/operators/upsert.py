"""A claims table keyed by ClaimID that keeps each claim's newest record.

The table is merge-on-read: every incoming batch is written once, as its
own committed folder ``changes/batch=<id>``, and the current state is the
newest record per ClaimID over all committed batches. Writing a batch
again under the same id replaces that folder, so reruns are idempotent;
a batch whose job did not commit has no ``_SUCCESS`` marker and is
ignored, so a restart loses and duplicates nothing. ``compact`` folds the
committed batches into a snapshot (newest records plus the distinct
(key, version) pairs) that later reads start from, so reads do not grow
with the number of batches. A batch id is used once: replaying it after a
compaction that covered it changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimguard.sources.parquet import is_complete, path_exists

_SAFE_ID = re.compile(r"^[A-Za-z0-9_.-]+$")


class KeyedClaimsTable:
    """Newest-version-per-key table over committed batch folders."""

    def __init__(self, spark: SparkSession, path: str, key: str = "ClaimID", version: str = "received_at"):
        self.spark, self.path, self.key, self.version = spark, path.rstrip("/"), key, version

    def _batch_path(self, batch_id: str) -> str:
        if not _SAFE_ID.match(str(batch_id)):
            raise ValueError(f"batch id must be letters, digits, '_', '.', '-': {batch_id!r}")
        return f"{self.path}/changes/batch={batch_id}"

    def upsert(self, batch: DataFrame, batch_id: str | int) -> None:
        """Records a batch of rows; the same id again replaces the batch."""
        batch.write.mode("overwrite").parquet(self._batch_path(str(batch_id)))

    def committed_batches(self) -> list[str]:
        """Ids of batches whose write committed."""
        base = f"{self.path}/changes"
        if not path_exists(self.spark, base):
            return []
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(base)
        fs = p.getFileSystem(conf)
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("batch=") and is_complete(self.spark, st.getPath().toString()):
                out.append(name.split("=", 1)[1])
        return sorted(out)

    def _snapshot(self) -> tuple[str | None, set[str]]:
        """The newest complete snapshot folder and the batch ids it covers."""
        marker = f"{self.path}/snapshot_manifest"
        if not path_exists(self.spark, marker):
            return None, set()
        rows = self.spark.read.parquet(marker).collect()
        if not rows:
            return None, set()
        best = max(rows, key=lambda r: r.version)
        folder = f"{self.path}/snapshot/v={best.version}"
        if not (is_complete(self.spark, f"{folder}/latest") and is_complete(self.spark, f"{folder}/versions")):
            return None, set()
        return folder, set(best.batches)

    def _parts(self) -> tuple[DataFrame | None, DataFrame | None, DataFrame | None]:
        """(snapshot latest, snapshot version pairs, records of later batches)."""
        folder, covered = self._snapshot()
        pending = [b for b in self.committed_batches() if b not in covered]
        recs = None
        if pending:
            paths = [f"{self.path}/changes/batch={b}" for b in pending]
            recs = self.spark.read.option("basePath", f"{self.path}/changes").parquet(*paths).drop("batch")
        if folder is None:
            return None, None, recs
        return (self.spark.read.parquet(f"{folder}/latest"), self.spark.read.parquet(f"{folder}/versions"), recs)

    def records(self) -> DataFrame | None:
        """Committed records not yet folded into a snapshot (copies included)."""
        return self._parts()[2]

    def current(self, with_versions: bool = True) -> DataFrame | None:
        """Newest record per key, with ``versions`` = distinct version values seen.

        Reads the newest snapshot plus the batches committed after it; the
        version count is a distinct count over (key, version) pairs, so no
        key's history is ever collected into one value.
        """
        latest_snap, pairs_snap, recs = self._parts()
        sources = [d for d in (latest_snap, recs) if d is not None]
        if not sources:
            return None
        rows = sources[0]
        for d in sources[1:]:
            rows = rows.unionByName(d)
        others = [c for c in rows.columns if c != self.key]
        latest = rows.groupBy(self.key).agg(F.max_by(F.struct(*others), F.col(self.version)).alias("_v"))
        latest = latest.select(self.key, *[F.col(f"_v.{c}").alias(c) for c in others])
        if not with_versions:
            return latest
        pair_sources = [d for d in (pairs_snap, recs.select(self.key, self.version) if recs is not None else None)
                        if d is not None]
        pairs = pair_sources[0]
        for d in pair_sources[1:]:
            pairs = pairs.unionByName(d)
        versions = pairs.groupBy(self.key).agg(F.count_distinct(self.version).alias("versions"))
        return latest.join(versions, self.key)

    def compact(self) -> None:
        """Folds every committed batch into a new snapshot: the newest record
        and the distinct (key, version) pairs. Later reads start from it."""
        covered = self.committed_batches()
        latest_snap, pairs_snap, recs = self._parts()
        if recs is None:
            return
        folder, _ = self._snapshot()
        version = 0 if folder is None else int(folder.rsplit("=", 1)[1]) + 1
        target = f"{self.path}/snapshot/v={version}"
        self.current(with_versions=False).write.mode("overwrite").parquet(f"{target}/latest")
        pairs = recs.select(self.key, self.version)
        if pairs_snap is not None:
            pairs = pairs.unionByName(pairs_snap)
        pairs.distinct().write.mode("overwrite").parquet(f"{target}/versions")
        self.spark.createDataFrame([(version, covered)], "version int, batches array<string>") \
            .write.mode("append").parquet(f"{self.path}/snapshot_manifest")
