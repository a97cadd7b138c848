"""Cleaning of raw claim, patient and label records.

Every cleaner is one projection (plus at most one keyed aggregation for
de-duplication), so Catalyst fuses it into a single code-generated stage
and pushes column pruning down to the scan.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, functions as F

from claimguard.functions.codes import strip_space
from claimguard.functions.dates import days_between, parse_iso_date
from claimguard.schemas import (
    AGE_CUTOFF,
    CHRONIC_CONDITIONS,
    CLEAN_BENEFICIARY_COLUMNS,
    CLEAN_INPATIENT_COLUMNS,
    CLEAN_OUTPATIENT_COLUMNS,
)


def latest_version(df: DataFrame, key: str = "ClaimID", version: str = "received_at") -> DataFrame:
    """Keeps, per key, the record with the latest ``version`` value.

    Records equal in (key, version) are exact copies, so any of them may be
    kept. The rows are dealt out by key first, so that the aggregation of these
    wide rows sorts them once and not on both sides of the shuffle.
    """
    others = [c for c in df.columns if c != key]
    newest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version))
    return df.repartition(key).groupBy(key).agg(newest.alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def several_owners(df: DataFrame, owner: str, key: str = "ClaimID", version: str = "received_at") -> DataFrame:
    """Keys whose records differ in ``owner``, with a hash of the newest record's, ``_owner``.

    Only the key, the version and the hash are shuffled for it."""
    named = df.filter(F.col(version).isNotNull()).select(key, version, F.xxhash64(owner).alias("_hash"))
    seen = named.repartition(key).groupBy(key).agg(
        F.max_by("_hash", version).alias("_owner"), F.min("_hash").alias("_low"), F.max("_hash").alias("_high"))
    return seen.filter("_low <> _high").select(key, "_owner")


def latest_version_by_owner(df: DataFrame, owner: str, several: DataFrame, key: str = "ClaimID", version: str = "received_at") -> DataFrame:
    """``latest_version`` with its rows dealt out by ``owner``, so that a join on ``owner``
    needs no second shuffle of them.

    Records of one key may have different owners. ``several`` (``several_owners``, written, so
    that Spark knows its size) tells which one is the newest; records of the others are left out first."""
    known = several.select(F.col(key).alias("_key"), "_owner")
    dated = df.filter(F.col(version).isNotNull()).join(known, F.col(key).eqNullSafe(F.col("_key")), "left")
    current = dated.filter(F.col("_owner").isNull() | (F.col("_owner") == F.xxhash64(owner))).select(*df.columns)
    others = [c for c in df.columns if c not in (owner, key)]
    newest = F.max_by(F.struct(*others), F.col(version))
    return current.repartition(owner).groupBy(owner, key).agg(newest.alias("_v")).select(
        *[c if c in (owner, key) else F.col(f"_v.{c}").alias(c) for c in df.columns])


def drop_missing_required(df: DataFrame, cols=("Provider", "InscClaimAmtReimbursed")) -> DataFrame:
    """Drops rows lacking any of the required columns."""
    return df.dropna(subset=list(cols))


def parse_dates(df: DataFrame, cols) -> DataFrame:
    """Parses ISO date text in ``cols``; bad values become null."""
    return df.withColumns({c: parse_iso_date(c) for c in cols if c in df.columns})


def claim_durations(df: DataFrame) -> DataFrame:
    """Adds ``ClaimDuration`` (end minus start) and, for inpatient rows,
    ``HospitalDuration`` (discharge minus admission), in days."""
    out = df.withColumn("ClaimDuration", days_between("ClaimEndDt", "ClaimStartDt"))
    if "AdmissionDt" in df.columns and "DischargeDt" in df.columns:
        out = out.withColumn("HospitalDuration", days_between("DischargeDt", "AdmissionDt"))
    return out


def recode_flag(col: str) -> Column:
    """2 becomes 0; every other value stays."""
    return F.when(F.col(col) == 2, F.lit(0)).otherwise(F.col(col)).cast("int")


def renal_flag(col: str = "RenalDiseaseIndicator") -> Column:
    """``Y`` is 1; anything else, including null, ``0`` and other text, is 0."""
    return F.when(F.col(col) == "Y", F.lit(1)).otherwise(F.lit(0))


def effective_end(dod: str = "DOD", cutoff: str = AGE_CUTOFF) -> Column:
    return F.coalesce(F.col(dod), F.lit(cutoff).cast("date"))


def beneficiary_age(dob: str = "DOB", dod: str = "DOD", cutoff: str = AGE_CUTOFF) -> Column:
    """Whole years of 365 days from birth to death, or to the cutoff for the
    living; floor, not truncation, so a negative span rounds down."""
    return F.floor(F.datediff(effective_end(dod, cutoff), F.col(dob)) / 365).cast("int")


def beneficiary_alive(dod: str = "DOD", cutoff: str = AGE_CUTOFF) -> Column:
    """1 when the filled date of death equals the cutoff. Someone who died on
    the cutoff date therefore counts as alive."""
    return (effective_end(dod, cutoff) == F.lit(cutoff).cast("date")).cast("int")


def claim_quarter(col: str = "ClaimStartDt", year: int = 2009) -> Column:
    """Quarter 1-4 for dates in ``year``, 0 for the year before, else null."""
    d = F.col(col)
    return (
        F.when(F.year(d) == year, F.quarter(d)).when(F.year(d) == year - 1, F.lit(0)).cast("int")
    )


# Raw claim columns that the cleaners work with, whatever is wanted of the result.
_WORKING_COLUMNS = {"ClaimID", "received_at", "Provider", "InscClaimAmtReimbursed", "ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt"}


def working_columns(raw: DataFrame, columns: list[str]) -> DataFrame:
    """``raw`` without the columns that are of no use for ``columns`` of the clean table."""
    return raw.select([c for c in raw.columns if c in _WORKING_COLUMNS or c in columns])


def clean_inpatient(raw: DataFrame, observation=None, columns: list[str] = CLEAN_INPATIENT_COLUMNS) -> DataFrame:
    """Typed, de-duplicated inpatient claims with claim and stay lengths.

    One row per ClaimID (its newest record), without claims lacking a
    provider or an amount. Dates are parsed; other values are kept as given.
    With an ``Observation``, the number of newest claims and of those
    dropped are collected while the result is computed, with no extra pass.
    Only the ``columns`` wanted are carried along.
    """
    newest = latest_version(working_columns(raw, columns))
    if observation is not None:
        missing = F.col("Provider").isNull() | F.col("InscClaimAmtReimbursed").isNull()
        newest = newest.observe(observation, F.count(F.lit(1)).alias("claims"), F.count_if(missing).alias("dropped"))
    return typed_inpatient(newest, columns=columns)


def typed_inpatient(newest: DataFrame, *extra: str, columns: list[str] = CLEAN_INPATIENT_COLUMNS) -> DataFrame:
    """The clean columns (and ``extra`` ones) of complete inpatient records, each the newest of its claim."""
    dated = parse_dates(drop_missing_required(newest), ["ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt"])
    return claim_durations(dated).select(*columns, *extra)


def clean_outpatient(raw: DataFrame, columns: list[str] = CLEAN_OUTPATIENT_COLUMNS) -> DataFrame:
    """Typed, de-duplicated outpatient claims with claim length.

    One row per ClaimID (its newest record); no other row is dropped. Only the
    ``columns`` wanted are carried along.
    """
    return typed_outpatient(latest_version(working_columns(raw, columns)), columns=columns)


def typed_outpatient(newest: DataFrame, *extra: str, columns: list[str] = CLEAN_OUTPATIENT_COLUMNS) -> DataFrame:
    """The clean columns (and ``extra`` ones) of outpatient records, each the newest of its claim."""
    return claim_durations(parse_dates(newest, ["ClaimStartDt", "ClaimEndDt"])).select(*columns, *extra)


def clean_beneficiary(raw: DataFrame) -> DataFrame:
    """Clean patients: one row per BeneID, parsed dates, 0/1 flags, age and
    alive status, coverage months dropped."""
    # Dealt out first, so that the aggregation sorts these wide rows once and not on both sides of the shuffle.
    dated = parse_dates(raw.repartition("BeneID").dropDuplicates(["BeneID"]), ["DOB", "DOD"])
    derived = {
        "Bene_Age": beneficiary_age(),
        "Bene_Alive": beneficiary_alive(),
        "Gender": recode_flag("Gender"),
        "RenalDiseaseIndicator": renal_flag(),
        **{c: recode_flag(c) for c in CHRONIC_CONDITIONS},
    }
    return dated.withColumns(derived).select(*CLEAN_BENEFICIARY_COLUMNS)


def label_value(col: str = "PotentialFraud") -> Column:
    """``yes`` is 1 and ``no`` is 0, ignoring case and surrounding space;
    anything else is null."""
    v = F.lower(strip_space(col))
    return F.when(v == "yes", F.lit(1)).when(v == "no", F.lit(0)).cast("int")


def clean_labels(raw: DataFrame) -> DataFrame:
    """One row per provider with a 0/1 (or null) ``PotentialFraud``.

    Header names are trimmed first. Without a label column the rows pass
    through unchanged, with a warning.
    """
    df = raw.toDF(*[c.strip() for c in raw.columns])
    if "PotentialFraud" not in df.columns:
        warnings.warn("label table has no PotentialFraud column; rows passed through", stacklevel=2)
        return df.dropDuplicates()
    return df.select("Provider", label_value().alias("PotentialFraud")).dropDuplicates(["Provider"])
