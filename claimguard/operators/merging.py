"""Claim-level joins: both claim kinds, their patients and provider labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from claimguard.schemas import CLAIM_COLUMNS, CLEAN_BENEFICIARY_COLUMNS, MERGED_COLUMNS


def claim_ids_overlap(inp: DataFrame, outp: DataFrame, key: str = "ClaimID") -> bool:
    """True when some claim ID occurs in both tables; only the ID column is shuffled."""
    return bool(inp.select(key).join(outp.select(key), key, "left_semi").limit(1).count())


def combine_claims(inp: DataFrame, outp: DataFrame, disjoint: bool | None = None) -> DataFrame:
    """Stacks inpatient and outpatient claims into one table with ``kind``.

    The result is the full outer match on every shared column where null
    equals null: rows equal in all shared columns become one row carrying
    the inpatient-only columns. Clean claim tables hold one row per claim
    ID, so rows can only match when their IDs are equal; when no ID occurs
    in both tables the match is exactly a union, which needs no shuffle.
    ``disjoint=None`` checks that on the ID column alone, ``True`` asserts
    it, ``False`` always plans the full match.
    """
    if disjoint is None:
        disjoint = not claim_ids_overlap(inp, outp)
    if disjoint:
        left = inp.withColumn("kind", F.lit("in"))
        right = outp.withColumn("kind", F.lit("out"))
        return left.unionByName(right, allowMissingColumns=True).select([c for c in CLAIM_COLUMNS if c in {"kind", *inp.columns, *outp.columns}])

    shared = [c for c in inp.columns if c in set(outp.columns)]
    a = inp.withColumn("_in", F.lit(True)).alias("a")
    b = outp.withColumn("_out", F.lit(True)).alias("b")
    cond = reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in shared])
    joined = a.join(b, cond, "full")
    cols = {c: F.coalesce(F.col(f"a.{c}"), F.col(f"b.{c}")) for c in shared}
    cols.update({c: F.col(f"a.{c}") for c in inp.columns if c not in cols})
    cols.update({c: F.col(f"b.{c}") for c in outp.columns if c not in cols})
    cols["kind"] = F.when(F.col("a._in"), F.lit("in")).otherwise(F.lit("out"))
    return joined.select([cols[c].alias(c) for c in CLAIM_COLUMNS])


def join_beneficiary(claims: DataFrame, bene: DataFrame) -> DataFrame:
    """Inner join to patients on BeneID; claims without a patient vanish."""
    return claims.join(bene.select(*CLEAN_BENEFICIARY_COLUMNS), "BeneID", "inner")


def merge_claims(inp: DataFrame, outp: DataFrame, bene: DataFrame, labels: DataFrame) -> DataFrame:
    """All clean claims of both kinds with their patient and provider label.

    Claims whose patient or provider label is unknown are dropped. Spark
    broadcasts the label table (one row per provider) if it is small enough;
    else adaptive execution splits a hot provider.
    """
    claims = combine_claims(inp, outp, disjoint=True)
    return label_claims(join_beneficiary(claims, bene), labels)


def label_claims(with_patient: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join of claims (with patients, all their columns or some) to one row per provider."""
    joined = with_patient.join(labels.select("Provider", "PotentialFraud"), "Provider", "inner")
    return joined.select([c for c in MERGED_COLUMNS if c in joined.columns])
