"""Streaming jobs over the raw claim tables of a data folder.

Each job reads both claim tables with the file stream source, keeps its
checkpoint and outputs under a stable folder of the shared folder, and
returns the job's current result table once the available records are
processed. Running a job again resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimguard.schemas import RAW_OUTPATIENT, struct_of
from claimguard.session import work_dir
from claimguard.sources.tables import table_path
from claimguard.streaming import claims_stream as cs


def _source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """The folder to watch for a table and the pattern its files match: the
    table's own folder if it has one, else its single file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(path) and store.getFileStatus(path).isDirectory():
        return table_path(root, name), None
    return root, f"{name}.parquet"


def _stream(spark: SparkSession, root: str) -> DataFrame:
    return cs.claim_record_stream(spark, _source(spark, root, "inpatient"), _source(spark, root, "outpatient"))


def streaming_claims_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Newest clean record per ClaimID of the arriving claim records."""
    base = work_dir(spark, "streaming_claims_ingest", root)
    table, _ = cs.ingest(spark, _stream(spark, root), f"{base}/claims", f"{base}/checkpoint")
    current = table.current(with_versions=False)
    nothing = spark.createDataFrame([], struct_of(RAW_OUTPATIENT)).withColumn("kind", F.lit("out"))
    return cs.usable_claims(cs.clean_records(nothing) if current is None else current)


def streaming_provider_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-provider totals over the newest record of every arriving claim."""
    base = work_dir(spark, "streaming_provider_totals", root)
    cs.maintain_provider_totals(spark, _stream(spark, root), base, f"{base}/checkpoint")
    schema = "Provider string, claims long, inpatient_claims long, reimbursed double, last_received_at timestamp"
    return cs.current_provider_totals(spark, base) or spark.createDataFrame([], schema)


def streaming_late_claims(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: records, late records and unusable end dates."""
    base = work_dir(spark, "streaming_late_claims", root)
    cs.arrival_monitor(spark, _stream(spark, root), f"{base}/days", f"{base}/checkpoint")
    schema = "day date, records long, late_records long, bad_end_dates long"
    return cs.latest_batch_table(spark, f"{base}/days") or spark.createDataFrame([], schema)
