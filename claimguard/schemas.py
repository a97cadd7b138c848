"""Column names and declared types of the raw and clean tables.

Types are applied by column name, never by position, so a source that
reorders its columns still loads correctly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven chronic-condition flags of the patient table, in file order.
# The misspelt "Osteoporasis" is the name the source data uses.
CHRONIC_CONDITIONS = [
    "ChronicCond_Alzheimer",
    "ChronicCond_Heartfailure",
    "ChronicCond_KidneyDisease",
    "ChronicCond_Cancer",
    "ChronicCond_ObstrPulmonary",
    "ChronicCond_Depression",
    "ChronicCond_Diabetes",
    "ChronicCond_IschemicHeart",
    "ChronicCond_Osteoporasis",
    "ChronicCond_rheumatoidarthritis",
    "ChronicCond_stroke",
]

# Patients' annual amounts, in file order.
ANNUAL_AMOUNTS = [
    "IPAnnualReimbursementAmt",
    "IPAnnualDeductibleAmt",
    "OPAnnualReimbursementAmt",
    "OPAnnualDeductibleAmt",
]

DIAGNOSIS_SLOTS = [f"ClmDiagnosisCode_{i}" for i in range(1, 11)]
PROCEDURE_SLOTS = [f"ClmProcedureCode_{i}" for i in range(1, 7)]
PHYSICIAN_ROLES = ["AttendingPhysician", "OperatingPhysician", "OtherPhysician"]

# Text that stands for "no physician" once missing physicians are filled.
PHYSICIAN_FILLER = "0"

# Date used in place of a missing date of death when deriving age and alive status.
AGE_CUTOFF = "2009-12-01"

S, D, I, F, TS = T.StringType(), T.DateType(), T.IntegerType(), T.DoubleType(), T.TimestampType()

RAW_INPATIENT = [
    ("BeneID", S), ("ClaimID", S), ("ClaimStartDt", S), ("ClaimEndDt", S),
    ("Provider", S), ("InscClaimAmtReimbursed", F),
    ("AttendingPhysician", S), ("OperatingPhysician", S), ("OtherPhysician", S),
    ("AdmissionDt", S), ("ClmAdmitDiagnosisCode", S), ("DeductibleAmtPaid", F),
    ("DischargeDt", S), ("DiagnosisGroupCode", S),
    *[(c, S) for c in DIAGNOSIS_SLOTS], *[(c, S) for c in PROCEDURE_SLOTS],
    ("received_at", TS),
]

RAW_OUTPATIENT = [
    ("BeneID", S), ("ClaimID", S), ("ClaimStartDt", S), ("ClaimEndDt", S),
    ("Provider", S), ("InscClaimAmtReimbursed", F),
    ("AttendingPhysician", S), ("OperatingPhysician", S), ("OtherPhysician", S),
    *[(c, S) for c in DIAGNOSIS_SLOTS], *[(c, S) for c in PROCEDURE_SLOTS],
    ("DeductibleAmtPaid", F), ("ClmAdmitDiagnosisCode", S),
    ("received_at", TS),
]

RAW_BENEFICIARY = [
    ("BeneID", S), ("DOB", S), ("DOD", S), ("Gender", I), ("Race", I),
    ("RenalDiseaseIndicator", S), ("State", I), ("County", I),
    ("NoOfMonths_PartACov", I), ("NoOfMonths_PartBCov", I),
    *[(c, I) for c in CHRONIC_CONDITIONS], *[(c, F) for c in ANNUAL_AMOUNTS],
]

RAW_LABELS = [("Provider", S), ("PotentialFraud", S)]
RAW_SCORING = [("Provider", S)]
RAW_DIAGNOSIS_CATALOG = [("diagnosis_code", S), ("short_description", S), ("long_description", S)]
RAW_PROCEDURE_CATALOG = [("procedure_code", S), ("short_description", S), ("long_description", S)]
RAW_GLOSSARY = [("feature_name", S), ("description", S)]

RAW_TABLES = {
    "inpatient": RAW_INPATIENT,
    "outpatient": RAW_OUTPATIENT,
    "beneficiary": RAW_BENEFICIARY,
    "provider_labels": RAW_LABELS,
    "scoring_providers": RAW_SCORING,
    "diagnosis_catalog": RAW_DIAGNOSIS_CATALOG,
    "procedure_catalog": RAW_PROCEDURE_CATALOG,
    "feature_glossary": RAW_GLOSSARY,
}


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    """StructType of a (name, type) list; every column nullable."""
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


# Column order of the clean claim tables.
CLEAN_INPATIENT_COLUMNS = [
    "BeneID", "ClaimID", "ClaimStartDt", "ClaimEndDt", "ClaimDuration",
    "AdmissionDt", "DischargeDt", "HospitalDuration", "Provider", "InscClaimAmtReimbursed",
    *PHYSICIAN_ROLES, "ClmAdmitDiagnosisCode", "DeductibleAmtPaid", "DiagnosisGroupCode",
    *DIAGNOSIS_SLOTS, *PROCEDURE_SLOTS, "received_at",
]

CLEAN_OUTPATIENT_COLUMNS = [
    "BeneID", "ClaimID", "ClaimStartDt", "ClaimEndDt", "Provider", "InscClaimAmtReimbursed",
    *PHYSICIAN_ROLES, *DIAGNOSIS_SLOTS, *PROCEDURE_SLOTS,
    "DeductibleAmtPaid", "ClmAdmitDiagnosisCode", "ClaimDuration", "received_at",
]

# Columns only inpatient claims carry.
INPATIENT_ONLY = ["AdmissionDt", "DischargeDt", "HospitalDuration", "DiagnosisGroupCode"]

# Column order of the combined claim table (both kinds).
CLAIM_COLUMNS = ["kind", *CLEAN_INPATIENT_COLUMNS]

CLEAN_BENEFICIARY_COLUMNS = [
    "BeneID", "DOB", "DOD", "Bene_Age", "Bene_Alive", "Gender", "Race",
    "RenalDiseaseIndicator", "State", "County", *CHRONIC_CONDITIONS, *ANNUAL_AMOUNTS,
]

MERGED_COLUMNS = [*CLAIM_COLUMNS, *CLEAN_BENEFICIARY_COLUMNS[1:], "PotentialFraud"]

# Provider-level categorical features: three demographic modes and seven most
# frequent codes or physicians.
CATEGORICAL_FEATURES = [
    "Race_mode", "State_mode", "County_mode",
    "ClmDiagnosisCode_1_Most_Frequent", "ClmDiagnosisCode_2_Most_Frequent",
    "ClmDiagnosisCode_3_Most_Frequent", "ClmAdmitDiagnosisCode_Most_Frequent",
    "AttendingPhysician_Most_Frequent", "OperatingPhysician_Most_Frequent",
    "OtherPhysician_Most_Frequent",
]
