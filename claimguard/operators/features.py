"""Provider-level features from merged claims.

The full feature table is built from four per-provider blocks, each one
aggregation with map-side partial aggregation:

* a wide block of sums, means, deviations, extremes and counts over the
  provider's claims, one pass;
* a value-count block: every claim row is unpivoted into (feature, value)
  pairs and counted per (provider, feature, value). Exact distinct counts and
  modes are read off those counts, so no task ever holds a provider's set of
  values, and a provider with a huge share of the claims is spread over
  many tasks by its values;
* a patient block: claims are first reduced to (provider, patient) counts and
  per-patient totals, then joined on the patient and reduced per provider,
  which gives the claim-weighted budget averages without joining totals
  back onto every claim;
* scalar statistics over providers (one-row subqueries).

Sums over groups without values are 0 and groups without a provider are
left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from claimguard.functions.numeric import ratio_or_null, ratio_or_zero, sum_or_zero
from claimguard.schemas import ANNUAL_AMOUNTS, CHRONIC_CONDITIONS, PHYSICIAN_FILLER, PHYSICIAN_ROLES

NUMERIC_STATS_COLUMNS = ["ClaimDuration", "HospitalDuration", "DeductibleAmtPaid"]
DISTINCT_COUNT_COLUMNS = [
    "ClmDiagnosisCode_1", "ClmDiagnosisCode_2", "ClmDiagnosisCode_3",
    "ClmProcedureCode_1", "ClmProcedureCode_2", *PHYSICIAN_ROLES, "Gender",
]
DEMOGRAPHIC_COLUMNS = ["Race", "State", "County"]
CODE_COUNT_COLUMNS = ["ClmAdmitDiagnosisCode", "ClmDiagnosisCode_1", "ClmDiagnosisCode_2", "ClmDiagnosisCode_3"]

# Order of the features in the provider feature table.
FEATURE_ORDER = [
    "Race_mode", "State_mode", "County_mode",
    "ClmDiagnosisCode_1_Most_Frequent", "ClmDiagnosisCode_2_Most_Frequent",
    "ClmDiagnosisCode_3_Most_Frequent", "ClmAdmitDiagnosisCode_Most_Frequent",
    "AttendingPhysician_Most_Frequent", "OperatingPhysician_Most_Frequent", "OtherPhysician_Most_Frequent",
    *[f"{c}_{s}" for c in NUMERIC_STATS_COLUMNS for s in ("sum", "mean", "std", "max", "min")],
    *[f"{c}_{s}" for c in ANNUAL_AMOUNTS for s in ("mean", "max")],
    *[f"{c}_{s}" for c in CHRONIC_CONDITIONS for s in ("sum", "mean")],
    "ClaimID_count",
    *[f"{c}_nunique" for c in DISTINCT_COUNT_COLUMNS],
    "Bene_Age_Sum", "TotalClaims", "AttendingPhysician_TotalClaims", "Prv_Physician_Count",
    "Provider_Insurance_Claim_Reimbursement_Amt", "Provider_Total_Patients",
    *[f"Provider_Total_{c}_Patients" for c in CHRONIC_CONDITIONS],
    *[f"{c}_Count" for c in CODE_COUNT_COLUMNS],
    "Avg_allocated_Amount_Per_Provider", "Avg_Deductible_Amt_Paid_Per_Provider",
    "Avg_InscClaimAmtReimbursed_Per_Provider", "perc_allocated_used",
    "prv_avg_claim_cost_indicator", "prv_avg_claims_indicator",
]


# Columns of the merged claims that the features are made of.
INPUT_COLUMNS = [
    "Provider", "BeneID", "ClaimID", *NUMERIC_STATS_COLUMNS, "InscClaimAmtReimbursed", "Bene_Age", *DEMOGRAPHIC_COLUMNS,
    *DISTINCT_COUNT_COLUMNS, "ClmAdmitDiagnosisCode", *CHRONIC_CONDITIONS, *ANNUAL_AMOUNTS, "PotentialFraud",
]


def _keyed(claims: DataFrame, key: str = "Provider") -> DataFrame:
    return claims.filter(F.col(key).isNotNull())


# ---------------------------------------------------------------- wide block

def sample_std(x: Column) -> Column:
    """Sample standard deviation from the sums of x and x squared.

    For whole-valued inputs (days, whole dollars) both sums are exact, so
    the result does not depend on how rows are split over partitions or in
    which order partial aggregates merge; null with fewer than two values.
    """
    n, s1, s2 = F.count(x), F.sum(x), F.sum(x * x)
    var = (s2 - s1 * s1 / n) / (n - 1)
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def numeric_stats_aggs(cols=tuple(NUMERIC_STATS_COLUMNS)) -> list[Column]:
    """Sum (0 when empty), mean, sample deviation, max and min as doubles."""
    out = []
    for c in cols:
        x = F.col(c).cast("double")
        out += [
            sum_or_zero(x).cast("double").alias(f"{c}_sum"),
            F.avg(x).alias(f"{c}_mean"),
            sample_std(x).alias(f"{c}_std"),
            F.max(x).alias(f"{c}_max"),
            F.min(x).alias(f"{c}_min"),
        ]
    return out


def annual_stats_aggs(cols=tuple(ANNUAL_AMOUNTS)) -> list[Column]:
    """Mean and max over claims of the patients' annual amounts."""
    return [a for c in cols for a in (F.avg(c).alias(f"{c}_mean"), F.max(c).cast("double").alias(f"{c}_max"))]


def chronic_rate_aggs(cols=tuple(CHRONIC_CONDITIONS)) -> list[Column]:
    """Claims whose patient has each flag, and the share among claims with a value."""
    return [
        a for c in cols
        for a in (sum_or_zero(c).cast("bigint").alias(f"{c}_sum"), F.avg(c).alias(f"{c}_mean"))
    ]


def chronic_total_aggs(cols=tuple(CHRONIC_CONDITIONS)) -> list[Column]:
    """``Provider_Total_<flag>_Patients``: the flag summed over claims."""
    return [sum_or_zero(c).cast("bigint").alias(f"Provider_Total_{c}_Patients") for c in cols]


def code_count_aggs(cols=tuple(CODE_COUNT_COLUMNS)) -> list[Column]:
    """Claims carrying each code column (empty text counts as present)."""
    return [F.count(c).alias(f"{c}_Count") for c in cols]


def claim_count_aggs() -> list[Column]:
    n = F.count("ClaimID")
    return [n.alias("ClaimID_count"), n.alias("TotalClaims"), n.alias("AttendingPhysician_TotalClaims")]


def wide_block(claims: DataFrame, key: str = "Provider") -> DataFrame:
    """Every claim-level sum, mean, deviation, extreme and count in one pass."""
    aggs = [
        *numeric_stats_aggs(),
        *annual_stats_aggs(),
        *chronic_rate_aggs(),
        *claim_count_aggs(),
        sum_or_zero("Bene_Age").cast("bigint").alias("Bene_Age_Sum"),
        sum_or_zero("InscClaimAmtReimbursed").cast("double").alias("Provider_Insurance_Claim_Reimbursement_Amt"),
        *chronic_total_aggs(),
        *code_count_aggs(),
        F.avg(F.col("IPAnnualReimbursementAmt") + F.col("OPAnnualReimbursementAmt")).alias(
            "Avg_allocated_Amount_Per_Provider"
        ),
    ]
    if "PotentialFraud" in claims.columns:
        aggs.append(F.max("PotentialFraud").alias("PotentialFraud"))
    return _keyed(claims, key).groupBy(key).agg(*aggs)


# --------------------------------------------------------- value-count block

# (source column, typed as int?)
_VALUE_KEYS = [
    *[(c, False) for c in DISTINCT_COUNT_COLUMNS if c not in (*PHYSICIAN_ROLES, "Gender")],
    *[(c, True) for c in ("Gender", *DEMOGRAPHIC_COLUMNS)],
    ("ClmAdmitDiagnosisCode", False),
]


def _value(feature: Column, ival: Column, sval: Column) -> Column:
    return F.struct(feature.alias("feature"), ival.cast("int").alias("ival"), sval.cast("string").alias("sval"))


def _physician_counts(claims: DataFrame, key: str, wanted) -> DataFrame:
    """``value_counts`` of the physician features, all from one count of each role's physicians."""
    none, here = F.lit(None), F.col("physician")
    roles = F.array(*[F.struct(F.lit(c).alias("role"), F.col(c).cast("string").alias("physician")) for c in PHYSICIAN_ROLES])
    per_role = claims.select(key, F.inline(roles)).groupBy(key, "role", "physician").agg(F.count(F.lit(1)).alias("n"))
    filled = F.coalesce(here, F.lit(PHYSICIAN_FILLER))
    of_role = [_value(F.col("role"), none, here), _value(F.concat("role", F.lit("_filled")), none, filled), _value(F.lit("AnyPhysician"), none, filled)]
    rows = per_role.select(key, "n", F.inline(F.array(*of_role))).filter(F.col("sval").isNotNull())
    if wanted is not None:
        rows = rows.filter(F.col("feature").isin(*wanted))
    return rows.groupBy(key, "feature", "ival", "sval").agg(F.sum("n").alias("n"))


def value_counts(claims: DataFrame, key: str = "Provider", wanted=None) -> DataFrame:
    """Per (provider, feature, value): the number of claims with that value,
    for the features in ``wanted`` (default: all).

    Features are the distinct-count and mode columns, the three physician
    roles with missing values filled, and ``AnyPhysician`` (all three filled
    roles together). Integer features keep numeric values in ``ival`` so
    their ties break numerically; text values are in ``sval``.
    """
    keyed, none = _keyed(claims, key), F.lit(None)
    entries = [_value(F.lit(c), *((F.col(c), none) if is_int else (none, F.col(c)))) for c, is_int in _VALUE_KEYS if wanted is None or c in wanted]
    physicians = _physician_counts(keyed, key, wanted)
    if not entries:
        return physicians
    rows = keyed.select(key, F.inline(F.array(*entries))).filter(F.col("ival").isNotNull() | F.col("sval").isNotNull())
    return rows.groupBy(key, "feature", "ival", "sval").agg(F.count(F.lit(1)).alias("n")).unionByName(physicians)


def value_summary(counts: DataFrame, key: str = "Provider") -> DataFrame:
    """Per (provider, feature): number of distinct values and the mode.

    The mode is the value on most claims; ties go to the smallest value
    (numerically for integer features, in binary order for text).
    """
    order = F.struct((-F.col("n")).alias("neg_n"), F.col("ival"), F.col("sval"))
    return counts.groupBy(key, "feature").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.min_by(F.struct("ival", "sval"), order).alias("mode"),
    )


def value_block(claims: DataFrame, key: str = "Provider", wanted=None) -> DataFrame:
    """Distinct counts, modes, physicians per role and overall, per provider.
    With ``wanted``, only the columns of these features hold values."""
    s = value_summary(value_counts(claims, key, wanted), key)

    def pick(feature: str, what: Column) -> Column:
        return F.max(F.when(F.col("feature") == feature, what))

    distinct = F.col("distinct_values")
    aggs = [
        *[F.coalesce(pick(c, distinct), F.lit(0)).alias(f"{c}_nunique") for c in DISTINCT_COUNT_COLUMNS],
        *[pick(c, F.col("mode.ival")).alias(f"{c}_mode") for c in DEMOGRAPHIC_COLUMNS],
        *[pick(c, F.col("mode.sval")).alias(f"{c}_Most_Frequent") for c in CODE_COUNT_COLUMNS],
        *[pick(f"{c}_filled", F.col("mode.sval")).alias(f"{c}_Most_Frequent") for c in PHYSICIAN_ROLES],
        *[F.coalesce(pick(f"{c}_filled", distinct), F.lit(0)).alias(f"{c}_Count") for c in PHYSICIAN_ROLES],
        F.coalesce(pick("AnyPhysician", distinct), F.lit(0)).alias("Prv_Physician_Count"),
    ]
    return s.groupBy(key).agg(*aggs)


# ------------------------------------------------------------- patient block

def beneficiary_amounts(claims: DataFrame) -> DataFrame:
    """Per patient: annual budget (inpatient plus outpatient reimbursement,
    taken once) and the patient's summed deductibles and reimbursements over
    all claims, whatever the provider (0 when none)."""
    budget = F.col("IPAnnualReimbursementAmt") + F.col("OPAnnualReimbursementAmt")
    return claims.groupBy("BeneID").agg(
        F.max(budget).cast("double").alias("AllocatedAmount"),
        sum_or_zero("DeductibleAmtPaid").cast("double").alias("bene_DeductibleAmtPaid"),
        sum_or_zero("InscClaimAmtReimbursed").cast("double").alias("bene_InscClaimAmtReimbursed"),
    )


def patient_block(claims: DataFrame, key: str = "Provider", all_claims: DataFrame | None = None) -> DataFrame:
    """Distinct patients and claim-weighted means of patient totals, which run
    over the patient's rows in ``all_claims`` (default: the keyed ``claims``).

    A patient with n claims at a provider weighs n in that provider's means,
    which equals averaging the patient totals over the provider's claims.
    """
    keyed = _keyed(claims, key)
    per_pair = keyed.groupBy(key, "BeneID").agg(F.count(F.lit(1)).alias("n"))
    totals = beneficiary_amounts((keyed if all_claims is None else all_claims).select("BeneID", "DeductibleAmtPaid", "InscClaimAmtReimbursed",
                                              "IPAnnualReimbursementAmt", "OPAnnualReimbursementAmt"))
    joined = per_pair.join(totals, "BeneID")
    n = F.col("n").cast("double")
    return joined.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("Provider_Total_Patients"),
        F.try_divide(F.sum(n * F.col("bene_DeductibleAmtPaid")), F.sum(n)).alias("Avg_Deductible_Amt_Paid_Per_Provider"),
        F.try_divide(F.sum(n * F.col("bene_InscClaimAmtReimbursed")), F.sum(n)).alias(
            "Avg_InscClaimAmtReimbursed_Per_Provider"
        ),
    )


# ------------------------------------------------------------ derived values

def budget_utilisation(features: DataFrame) -> DataFrame:
    """``perc_allocated_used`` = (avg reimbursed - avg deductible) /
    (avg allocated - avg deductible), a fraction; null when undefined."""
    ded = F.col("Avg_Deductible_Amt_Paid_Per_Provider")
    return features.withColumn(
        "perc_allocated_used",
        ratio_or_null(F.col("Avg_InscClaimAmtReimbursed_Per_Provider") - ded, F.col("Avg_allocated_Amount_Per_Provider") - ded),
    )


def claims_per_patient(features: DataFrame) -> DataFrame:
    """``prv_avg_claims_indicator`` = claims / distinct patients."""
    return features.withColumn("prv_avg_claims_indicator", ratio_or_null("TotalClaims", "Provider_Total_Patients"))


def cost_deviation(features: DataFrame, mean_reimbursement: float | Column | None = None) -> DataFrame:
    """``prv_avg_claim_cost_indicator`` = total reimbursement minus its mean
    over the providers of ``features``, or minus a given (stored) mean.

    The mean over providers is a one-row scalar subquery, evaluated once.
    """
    total = "Provider_Insurance_Claim_Reimbursement_Amt"
    if mean_reimbursement is None:
        mean = features.select(F.avg(total)).scalar()
    elif isinstance(mean_reimbursement, Column):
        mean = mean_reimbursement
    else:
        mean = F.lit(float(mean_reimbursement))
    return features.withColumn("prv_avg_claim_cost_indicator", F.col(total) - mean)


def ratio_features(features: DataFrame) -> DataFrame:
    """``avg_cost_per_claim`` = reimbursement / claims and ``perc_chronic_alz``
    = Alzheimer claim total / patients; a zero divisor gives 0.0."""
    return features.withColumns({
        "avg_cost_per_claim": ratio_or_zero("Provider_Insurance_Claim_Reimbursement_Amt", "TotalClaims"),
        "perc_chronic_alz": ratio_or_zero("Provider_Total_ChronicCond_Alzheimer_Patients", "Provider_Total_Patients"),
    })


# ---------------------------------------------------------------- flagship

def provider_features(claims: DataFrame, key: str = "Provider",
                      mean_reimbursement: float | Column | None = None, all_claims: DataFrame | None = None) -> DataFrame:
    """One row per provider: the label (when the claims carry one) and the
    provider feature set, from merged claims. Patient totals run over
    ``all_claims`` where given."""
    wide = wide_block(claims, key)
    values = value_block(claims, key)
    patients = patient_block(claims, key, all_claims)
    joined = wide.join(values, key, "left").join(patients, key, "left")
    if mean_reimbursement is None:
        # Mean over providers, from the wide block alone (whose exchange the main plan reuses).
        mean_reimbursement = wide.select(F.avg("Provider_Insurance_Claim_Reimbursement_Amt")).scalar()
    derived = cost_deviation(claims_per_patient(budget_utilisation(joined)), mean_reimbursement)
    lead = [key] + (["PotentialFraud"] if "PotentialFraud" in claims.columns else [])
    return derived.select(*lead, *FEATURE_ORDER)
