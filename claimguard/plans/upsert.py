"""Upsert of raw claim records into the keyed clean-claims table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimguard.operators.upsert import KeyedClaimsTable
from claimguard.session import work_dir
from claimguard.sources.tables import read_raw

UPSERT_COLUMNS = ["kind", "ClaimID", "Provider", "BeneID", "ClaimStartDt", "ClaimEndDt",
                  "InscClaimAmtReimbursed", "DeductibleAmtPaid", "received_at"]


def claim_records(raw: DataFrame, kind: str) -> DataFrame:
    """Raw claim records projected to the upsert columns, dates as raw text."""
    return raw.withColumn("kind", F.lit(kind)).select(*UPSERT_COLUMNS)


def upsert_batches(table: KeyedClaimsTable, batches: list[tuple[str, DataFrame]]) -> DataFrame:
    """Merges each (batch id, records) into the table; returns its current state."""
    for batch_id, df in batches:
        table.upsert(df, batch_id)
    return table.current().select(*UPSERT_COLUMNS, "versions")


def claims_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upserts both raw claim tables, one batch each, into the keyed table."""
    table = KeyedClaimsTable(spark, target or work_dir(spark, "claims_upsert", root))
    batches = [
        ("inpatient", claim_records(read_raw(spark, root, "inpatient"), "in")),
        ("outpatient", claim_records(read_raw(spark, root, "outpatient"), "out")),
    ]
    return upsert_batches(table, batches)
