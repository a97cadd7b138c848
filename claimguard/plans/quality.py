"""Code validation and profiling jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimguard.operators import quality
from claimguard.plans.claims import merged_claims_table
from claimguard.schemas import DIAGNOSIS_SLOTS, PROCEDURE_SLOTS
from claimguard.sources.tables import read_raw


def _raw_claims(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return read_raw(spark, root, "inpatient").select(*cols).unionByName(read_raw(spark, root, "outpatient").select(*cols))


def normalize_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every raw diagnosis code text on either claim table with its normalised form."""
    cols = [*DIAGNOSIS_SLOTS, "ClmAdmitDiagnosisCode"]
    return quality.raw_code_map(_raw_claims(spark, root, cols), cols)


def unpivot_codes(spark: SparkSession, root: str) -> DataFrame:
    """The ten diagnosis slots of merged claims as (ClaimID, slot, normalised code)."""
    return quality.unpivot_codes(merged_claims_table(spark, root), DIAGNOSIS_SLOTS)


def catalog_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis catalogue entries whose codes occur on merged claims."""
    codes = quality.unpivot_codes(merged_claims_table(spark, root), DIAGNOSIS_SLOTS)
    return quality.catalog_lookup(read_raw(spark, root, "diagnosis_catalog"), "diagnosis_code", codes)


def validate_code_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Each diagnosis slot of each merged claim marked as in the catalogue or not."""
    occ = quality.unpivot_codes(merged_claims_table(spark, root), DIAGNOSIS_SLOTS)
    return quality.validate_codes(occ, read_raw(spark, root, "diagnosis_catalog"), "diagnosis_code").select(
        "ClaimID", "slot", "code", "status"
    )


def invalid_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised diagnosis codes on merged claims missing from the catalogue."""
    return quality.invalid_codes(validate_code_occurrences(spark, root))


def top_invalid_codes(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent non-empty diagnosis codes missing from the catalogue."""
    return quality.top_invalid_codes(invalid_codes(spark, root), k=10, skip_blank=True)


def code_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid and invalid diagnosis and procedure occurrences, and catalogue sizes."""
    return quality.code_validation_report(
        merged_claims_table(spark, root),
        read_raw(spark, root, "diagnosis_catalog"),
        read_raw(spark, root, "procedure_catalog"),
        DIAGNOSIS_SLOTS, PROCEDURE_SLOTS,
    )


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null cells per column of each raw claim table, only columns that have any."""
    return quality.null_profile(read_raw(spark, root, "inpatient"), "inpatient").unionByName(
        quality.null_profile(read_raw(spark, root, "outpatient"), "outpatient")
    )


def codebook(spark: SparkSession, root: str) -> DataFrame:
    """Distinct counts and first ten values of every raw patient column."""
    return quality.codebook(read_raw(spark, root, "beneficiary"), n=10)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size and key cardinalities of the merged claims table."""
    return quality.table_profile(merged_claims_table(spark, root))


def duplicate_claims_report(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent and corrected claim records per raw claim table."""
    return quality.duplicate_claims_report(read_raw(spark, root, "inpatient"), "inpatient").unionByName(
        quality.duplicate_claims_report(read_raw(spark, root, "outpatient"), "outpatient")
    )


def validate_provider_ids(spark: SparkSession, root: str) -> DataFrame:
    """Well-formedness of the raw IDs on the list of providers to score."""
    return quality.validate_provider_ids(read_raw(spark, root, "scoring_providers"))


def valid_scoring_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trimmed, upper-cased, well-formed IDs of providers to score."""
    v = validate_provider_ids(spark, root)
    return v.filter(F.col("valid")).select(F.col("trimmed").alias("Provider")).distinct()
