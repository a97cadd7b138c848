-- One row per provider of the merged claims: label and provider features, as plain aggregates.
WITH m_Race_mode AS (
  SELECT Provider, v AS Race_mode FROM (
    SELECT Provider, Race AS v, row_number() OVER (PARTITION BY Provider ORDER BY count(*) DESC, Race ASC) AS rn
    FROM merged WHERE Provider IS NOT NULL AND Race IS NOT NULL GROUP BY Provider, Race
  ) WHERE rn = 1
),
m_State_mode AS (
  SELECT Provider, v AS State_mode FROM (
    SELECT Provider, State AS v, row_number() OVER (PARTITION BY Provider ORDER BY count(*) DESC, State ASC) AS rn
    FROM merged WHERE Provider IS NOT NULL AND State IS NOT NULL GROUP BY Provider, State
  ) WHERE rn = 1
),
m_County_mode AS (
  SELECT Provider, v AS County_mode FROM (
    SELECT Provider, County AS v, row_number() OVER (PARTITION BY Provider ORDER BY count(*) DESC, County ASC) AS rn
    FROM merged WHERE Provider IS NOT NULL AND County IS NOT NULL GROUP BY Provider, County
  ) WHERE rn = 1
),
m_ClmDiagnosisCode_1_Most_Frequent AS (
  SELECT Provider, v AS ClmDiagnosisCode_1_Most_Frequent FROM (
    SELECT Provider, ClmDiagnosisCode_1 AS v, row_number() OVER (PARTITION BY Provider ORDER BY count(*) DESC, ClmDiagnosisCode_1 ASC) AS rn
    FROM merged WHERE Provider IS NOT NULL AND ClmDiagnosisCode_1 IS NOT NULL GROUP BY Provider, ClmDiagnosisCode_1
  ) WHERE rn = 1
),
m_ClmDiagnosisCode_2_Most_Frequent AS (
  SELECT Provider, v AS ClmDiagnosisCode_2_Most_Frequent FROM (
    SELECT Provider, ClmDiagnosisCode_2 AS v, row_number() OVER (PARTITION BY Provider ORDER BY count(*) DESC, ClmDiagnosisCode_2 ASC) AS rn
    FROM merged WHERE Provider IS NOT NULL AND ClmDiagnosisCode_2 IS NOT NULL GROUP BY Provider, ClmDiagnosisCode_2
  ) WHERE rn = 1
),
m_ClmDiagnosisCode_3_Most_Frequent AS (
  SELECT Provider, v AS ClmDiagnosisCode_3_Most_Frequent FROM (
    SELECT Provider, ClmDiagnosisCode_3 AS v, row_number() OVER (PARTITION BY Provider ORDER BY count(*) DESC, ClmDiagnosisCode_3 ASC) AS rn
    FROM merged WHERE Provider IS NOT NULL AND ClmDiagnosisCode_3 IS NOT NULL GROUP BY Provider, ClmDiagnosisCode_3
  ) WHERE rn = 1
),
m_ClmAdmitDiagnosisCode_Most_Frequent AS (
  SELECT Provider, v AS ClmAdmitDiagnosisCode_Most_Frequent FROM (
    SELECT Provider, ClmAdmitDiagnosisCode AS v, row_number() OVER (PARTITION BY Provider ORDER BY count(*) DESC, ClmAdmitDiagnosisCode ASC) AS rn
    FROM merged WHERE Provider IS NOT NULL AND ClmAdmitDiagnosisCode IS NOT NULL GROUP BY Provider, ClmAdmitDiagnosisCode
  ) WHERE rn = 1
),
m_AttendingPhysician_Most_Frequent AS (
  SELECT Provider, v AS AttendingPhysician_Most_Frequent FROM (
    SELECT Provider, coalesce(AttendingPhysician, '0') AS v, row_number() OVER (PARTITION BY Provider ORDER BY count(*) DESC, coalesce(AttendingPhysician, '0') ASC) AS rn
    FROM merged WHERE Provider IS NOT NULL AND coalesce(AttendingPhysician, '0') IS NOT NULL GROUP BY Provider, coalesce(AttendingPhysician, '0')
  ) WHERE rn = 1
),
m_OperatingPhysician_Most_Frequent AS (
  SELECT Provider, v AS OperatingPhysician_Most_Frequent FROM (
    SELECT Provider, coalesce(OperatingPhysician, '0') AS v, row_number() OVER (PARTITION BY Provider ORDER BY count(*) DESC, coalesce(OperatingPhysician, '0') ASC) AS rn
    FROM merged WHERE Provider IS NOT NULL AND coalesce(OperatingPhysician, '0') IS NOT NULL GROUP BY Provider, coalesce(OperatingPhysician, '0')
  ) WHERE rn = 1
),
m_OtherPhysician_Most_Frequent AS (
  SELECT Provider, v AS OtherPhysician_Most_Frequent FROM (
    SELECT Provider, coalesce(OtherPhysician, '0') AS v, row_number() OVER (PARTITION BY Provider ORDER BY count(*) DESC, coalesce(OtherPhysician, '0') ASC) AS rn
    FROM merged WHERE Provider IS NOT NULL AND coalesce(OtherPhysician, '0') IS NOT NULL GROUP BY Provider, coalesce(OtherPhysician, '0')
  ) WHERE rn = 1
)
SELECT Provider, PotentialFraud, Race_mode, State_mode, County_mode, ClmDiagnosisCode_1_Most_Frequent, ClmDiagnosisCode_2_Most_Frequent, ClmDiagnosisCode_3_Most_Frequent, ClmAdmitDiagnosisCode_Most_Frequent, AttendingPhysician_Most_Frequent, OperatingPhysician_Most_Frequent, OtherPhysician_Most_Frequent, ClaimDuration_sum, ClaimDuration_mean, ClaimDuration_std, ClaimDuration_max, ClaimDuration_min, HospitalDuration_sum, HospitalDuration_mean, HospitalDuration_std, HospitalDuration_max, HospitalDuration_min, DeductibleAmtPaid_sum, DeductibleAmtPaid_mean, DeductibleAmtPaid_std, DeductibleAmtPaid_max, DeductibleAmtPaid_min, IPAnnualReimbursementAmt_mean, IPAnnualReimbursementAmt_max, IPAnnualDeductibleAmt_mean, IPAnnualDeductibleAmt_max, OPAnnualReimbursementAmt_mean, OPAnnualReimbursementAmt_max, OPAnnualDeductibleAmt_mean, OPAnnualDeductibleAmt_max, ChronicCond_Alzheimer_sum, ChronicCond_Alzheimer_mean, ChronicCond_Heartfailure_sum, ChronicCond_Heartfailure_mean, ChronicCond_KidneyDisease_sum, ChronicCond_KidneyDisease_mean, ChronicCond_Cancer_sum, ChronicCond_Cancer_mean, ChronicCond_ObstrPulmonary_sum, ChronicCond_ObstrPulmonary_mean, ChronicCond_Depression_sum, ChronicCond_Depression_mean, ChronicCond_Diabetes_sum, ChronicCond_Diabetes_mean, ChronicCond_IschemicHeart_sum, ChronicCond_IschemicHeart_mean, ChronicCond_Osteoporasis_sum, ChronicCond_Osteoporasis_mean, ChronicCond_rheumatoidarthritis_sum, ChronicCond_rheumatoidarthritis_mean, ChronicCond_stroke_sum, ChronicCond_stroke_mean, ClaimID_count, ClmDiagnosisCode_1_nunique, ClmDiagnosisCode_2_nunique, ClmDiagnosisCode_3_nunique, ClmProcedureCode_1_nunique, ClmProcedureCode_2_nunique, AttendingPhysician_nunique, OperatingPhysician_nunique, OtherPhysician_nunique, Gender_nunique, Bene_Age_Sum, TotalClaims, AttendingPhysician_TotalClaims, Prv_Physician_Count, Provider_Insurance_Claim_Reimbursement_Amt, Provider_Total_Patients, Provider_Total_ChronicCond_Alzheimer_Patients, Provider_Total_ChronicCond_Heartfailure_Patients, Provider_Total_ChronicCond_KidneyDisease_Patients, Provider_Total_ChronicCond_Cancer_Patients, Provider_Total_ChronicCond_ObstrPulmonary_Patients, Provider_Total_ChronicCond_Depression_Patients, Provider_Total_ChronicCond_Diabetes_Patients, Provider_Total_ChronicCond_IschemicHeart_Patients, Provider_Total_ChronicCond_Osteoporasis_Patients, Provider_Total_ChronicCond_rheumatoidarthritis_Patients, Provider_Total_ChronicCond_stroke_Patients, ClmAdmitDiagnosisCode_Count, ClmDiagnosisCode_1_Count, ClmDiagnosisCode_2_Count, ClmDiagnosisCode_3_Count, Avg_allocated_Amount_Per_Provider, Avg_Deductible_Amt_Paid_Per_Provider, Avg_InscClaimAmtReimbursed_Per_Provider, perc_allocated_used, prv_avg_claim_cost_indicator, prv_avg_claims_indicator
FROM (
  SELECT w.*,
         p.Prv_Physician_Count, r.AttendingPhysician_Count, r.OperatingPhysician_Count, r.OtherPhysician_Count,
         m_Race_mode.Race_mode, m_State_mode.State_mode, m_County_mode.County_mode, m_ClmDiagnosisCode_1_Most_Frequent.ClmDiagnosisCode_1_Most_Frequent, m_ClmDiagnosisCode_2_Most_Frequent.ClmDiagnosisCode_2_Most_Frequent, m_ClmDiagnosisCode_3_Most_Frequent.ClmDiagnosisCode_3_Most_Frequent, m_ClmAdmitDiagnosisCode_Most_Frequent.ClmAdmitDiagnosisCode_Most_Frequent, m_AttendingPhysician_Most_Frequent.AttendingPhysician_Most_Frequent, m_OperatingPhysician_Most_Frequent.OperatingPhysician_Most_Frequent, m_OtherPhysician_Most_Frequent.OtherPhysician_Most_Frequent,
         CASE WHEN w.Avg_allocated_Amount_Per_Provider - w.Avg_Deductible_Amt_Paid_Per_Provider <> 0
              THEN (w.Avg_InscClaimAmtReimbursed_Per_Provider - w.Avg_Deductible_Amt_Paid_Per_Provider)
                   / (w.Avg_allocated_Amount_Per_Provider - w.Avg_Deductible_Amt_Paid_Per_Provider) END AS perc_allocated_used,
         w.Provider_Insurance_Claim_Reimbursement_Amt - avg(w.Provider_Insurance_Claim_Reimbursement_Amt) OVER ()
           AS prv_avg_claim_cost_indicator,
         CAST(w.TotalClaims AS DOUBLE) / w.Provider_Total_Patients AS prv_avg_claims_indicator
  FROM (
    SELECT Provider,
         max(PotentialFraud) AS PotentialFraud,
         CAST(coalesce(sum(ClaimDuration), 0) AS DOUBLE) AS ClaimDuration_sum,
         avg(ClaimDuration) AS ClaimDuration_mean,
         stddev_samp(ClaimDuration) AS ClaimDuration_std,
         CAST(max(ClaimDuration) AS DOUBLE) AS ClaimDuration_max,
         CAST(min(ClaimDuration) AS DOUBLE) AS ClaimDuration_min,
         CAST(coalesce(sum(HospitalDuration), 0) AS DOUBLE) AS HospitalDuration_sum,
         avg(HospitalDuration) AS HospitalDuration_mean,
         stddev_samp(HospitalDuration) AS HospitalDuration_std,
         CAST(max(HospitalDuration) AS DOUBLE) AS HospitalDuration_max,
         CAST(min(HospitalDuration) AS DOUBLE) AS HospitalDuration_min,
         CAST(coalesce(sum(DeductibleAmtPaid), 0) AS DOUBLE) AS DeductibleAmtPaid_sum,
         avg(DeductibleAmtPaid) AS DeductibleAmtPaid_mean,
         stddev_samp(DeductibleAmtPaid) AS DeductibleAmtPaid_std,
         CAST(max(DeductibleAmtPaid) AS DOUBLE) AS DeductibleAmtPaid_max,
         CAST(min(DeductibleAmtPaid) AS DOUBLE) AS DeductibleAmtPaid_min,
         avg(IPAnnualReimbursementAmt) AS IPAnnualReimbursementAmt_mean,
         CAST(max(IPAnnualReimbursementAmt) AS DOUBLE) AS IPAnnualReimbursementAmt_max,
         avg(IPAnnualDeductibleAmt) AS IPAnnualDeductibleAmt_mean,
         CAST(max(IPAnnualDeductibleAmt) AS DOUBLE) AS IPAnnualDeductibleAmt_max,
         avg(OPAnnualReimbursementAmt) AS OPAnnualReimbursementAmt_mean,
         CAST(max(OPAnnualReimbursementAmt) AS DOUBLE) AS OPAnnualReimbursementAmt_max,
         avg(OPAnnualDeductibleAmt) AS OPAnnualDeductibleAmt_mean,
         CAST(max(OPAnnualDeductibleAmt) AS DOUBLE) AS OPAnnualDeductibleAmt_max,
         CAST(coalesce(sum(ChronicCond_Alzheimer), 0) AS BIGINT) AS ChronicCond_Alzheimer_sum,
         avg(ChronicCond_Alzheimer) AS ChronicCond_Alzheimer_mean,
         CAST(coalesce(sum(ChronicCond_Heartfailure), 0) AS BIGINT) AS ChronicCond_Heartfailure_sum,
         avg(ChronicCond_Heartfailure) AS ChronicCond_Heartfailure_mean,
         CAST(coalesce(sum(ChronicCond_KidneyDisease), 0) AS BIGINT) AS ChronicCond_KidneyDisease_sum,
         avg(ChronicCond_KidneyDisease) AS ChronicCond_KidneyDisease_mean,
         CAST(coalesce(sum(ChronicCond_Cancer), 0) AS BIGINT) AS ChronicCond_Cancer_sum,
         avg(ChronicCond_Cancer) AS ChronicCond_Cancer_mean,
         CAST(coalesce(sum(ChronicCond_ObstrPulmonary), 0) AS BIGINT) AS ChronicCond_ObstrPulmonary_sum,
         avg(ChronicCond_ObstrPulmonary) AS ChronicCond_ObstrPulmonary_mean,
         CAST(coalesce(sum(ChronicCond_Depression), 0) AS BIGINT) AS ChronicCond_Depression_sum,
         avg(ChronicCond_Depression) AS ChronicCond_Depression_mean,
         CAST(coalesce(sum(ChronicCond_Diabetes), 0) AS BIGINT) AS ChronicCond_Diabetes_sum,
         avg(ChronicCond_Diabetes) AS ChronicCond_Diabetes_mean,
         CAST(coalesce(sum(ChronicCond_IschemicHeart), 0) AS BIGINT) AS ChronicCond_IschemicHeart_sum,
         avg(ChronicCond_IschemicHeart) AS ChronicCond_IschemicHeart_mean,
         CAST(coalesce(sum(ChronicCond_Osteoporasis), 0) AS BIGINT) AS ChronicCond_Osteoporasis_sum,
         avg(ChronicCond_Osteoporasis) AS ChronicCond_Osteoporasis_mean,
         CAST(coalesce(sum(ChronicCond_rheumatoidarthritis), 0) AS BIGINT) AS ChronicCond_rheumatoidarthritis_sum,
         avg(ChronicCond_rheumatoidarthritis) AS ChronicCond_rheumatoidarthritis_mean,
         CAST(coalesce(sum(ChronicCond_stroke), 0) AS BIGINT) AS ChronicCond_stroke_sum,
         avg(ChronicCond_stroke) AS ChronicCond_stroke_mean,
         CAST(count(ClaimID) AS BIGINT) AS ClaimID_count,
         CAST(count(DISTINCT ClmDiagnosisCode_1) AS BIGINT) AS ClmDiagnosisCode_1_nunique,
         CAST(count(DISTINCT ClmDiagnosisCode_2) AS BIGINT) AS ClmDiagnosisCode_2_nunique,
         CAST(count(DISTINCT ClmDiagnosisCode_3) AS BIGINT) AS ClmDiagnosisCode_3_nunique,
         CAST(count(DISTINCT ClmProcedureCode_1) AS BIGINT) AS ClmProcedureCode_1_nunique,
         CAST(count(DISTINCT ClmProcedureCode_2) AS BIGINT) AS ClmProcedureCode_2_nunique,
         CAST(count(DISTINCT AttendingPhysician) AS BIGINT) AS AttendingPhysician_nunique,
         CAST(count(DISTINCT OperatingPhysician) AS BIGINT) AS OperatingPhysician_nunique,
         CAST(count(DISTINCT OtherPhysician) AS BIGINT) AS OtherPhysician_nunique,
         CAST(count(DISTINCT Gender) AS BIGINT) AS Gender_nunique,
         CAST(coalesce(sum(Bene_Age), 0) AS BIGINT) AS Bene_Age_Sum,
         CAST(count(ClaimID) AS BIGINT) AS TotalClaims,
         CAST(count(ClaimID) AS BIGINT) AS AttendingPhysician_TotalClaims,
         CAST(coalesce(sum(InscClaimAmtReimbursed), 0) AS DOUBLE) AS Provider_Insurance_Claim_Reimbursement_Amt,
         CAST(count(DISTINCT BeneID) AS BIGINT) AS Provider_Total_Patients,
         CAST(coalesce(sum(ChronicCond_Alzheimer), 0) AS BIGINT) AS Provider_Total_ChronicCond_Alzheimer_Patients,
         CAST(coalesce(sum(ChronicCond_Heartfailure), 0) AS BIGINT) AS Provider_Total_ChronicCond_Heartfailure_Patients,
         CAST(coalesce(sum(ChronicCond_KidneyDisease), 0) AS BIGINT) AS Provider_Total_ChronicCond_KidneyDisease_Patients,
         CAST(coalesce(sum(ChronicCond_Cancer), 0) AS BIGINT) AS Provider_Total_ChronicCond_Cancer_Patients,
         CAST(coalesce(sum(ChronicCond_ObstrPulmonary), 0) AS BIGINT) AS Provider_Total_ChronicCond_ObstrPulmonary_Patients,
         CAST(coalesce(sum(ChronicCond_Depression), 0) AS BIGINT) AS Provider_Total_ChronicCond_Depression_Patients,
         CAST(coalesce(sum(ChronicCond_Diabetes), 0) AS BIGINT) AS Provider_Total_ChronicCond_Diabetes_Patients,
         CAST(coalesce(sum(ChronicCond_IschemicHeart), 0) AS BIGINT) AS Provider_Total_ChronicCond_IschemicHeart_Patients,
         CAST(coalesce(sum(ChronicCond_Osteoporasis), 0) AS BIGINT) AS Provider_Total_ChronicCond_Osteoporasis_Patients,
         CAST(coalesce(sum(ChronicCond_rheumatoidarthritis), 0) AS BIGINT) AS Provider_Total_ChronicCond_rheumatoidarthritis_Patients,
         CAST(coalesce(sum(ChronicCond_stroke), 0) AS BIGINT) AS Provider_Total_ChronicCond_stroke_Patients,
         CAST(count(ClmAdmitDiagnosisCode) AS BIGINT) AS ClmAdmitDiagnosisCode_Count,
         CAST(count(ClmDiagnosisCode_1) AS BIGINT) AS ClmDiagnosisCode_1_Count,
         CAST(count(ClmDiagnosisCode_2) AS BIGINT) AS ClmDiagnosisCode_2_Count,
         CAST(count(ClmDiagnosisCode_3) AS BIGINT) AS ClmDiagnosisCode_3_Count,
         avg(IPAnnualReimbursementAmt + OPAnnualReimbursementAmt) AS Avg_allocated_Amount_Per_Provider,
         avg(bene_DeductibleAmtPaid) AS Avg_Deductible_Amt_Paid_Per_Provider,
         avg(bene_InscClaimAmtReimbursed) AS Avg_InscClaimAmtReimbursed_Per_Provider
    FROM (
      SELECT m.*, bt.bene_DeductibleAmtPaid, bt.bene_InscClaimAmtReimbursed
      FROM merged m JOIN (
        SELECT BeneID, CAST(coalesce(sum(DeductibleAmtPaid), 0) AS DOUBLE) AS bene_DeductibleAmtPaid,
               CAST(coalesce(sum(InscClaimAmtReimbursed), 0) AS DOUBLE) AS bene_InscClaimAmtReimbursed
        FROM merged GROUP BY BeneID
      ) bt USING (BeneID)
      WHERE m.Provider IS NOT NULL
    ) GROUP BY Provider
  ) w
  LEFT JOIN (
    SELECT Provider, CAST(count(DISTINCT v) AS BIGINT) AS Prv_Physician_Count FROM (
      SELECT Provider, coalesce(AttendingPhysician, '0') AS v FROM merged UNION ALL SELECT Provider, coalesce(OperatingPhysician, '0') AS v FROM merged UNION ALL SELECT Provider, coalesce(OtherPhysician, '0') AS v FROM merged
    ) GROUP BY Provider
  ) p USING (Provider)
  LEFT JOIN (SELECT Provider, CAST(count(DISTINCT coalesce(AttendingPhysician, '0')) AS BIGINT) AS AttendingPhysician_Count, CAST(count(DISTINCT coalesce(OperatingPhysician, '0')) AS BIGINT) AS OperatingPhysician_Count, CAST(count(DISTINCT coalesce(OtherPhysician, '0')) AS BIGINT) AS OtherPhysician_Count FROM merged GROUP BY Provider) r USING (Provider)
  LEFT JOIN m_Race_mode USING (Provider)
LEFT JOIN m_State_mode USING (Provider)
LEFT JOIN m_County_mode USING (Provider)
LEFT JOIN m_ClmDiagnosisCode_1_Most_Frequent USING (Provider)
LEFT JOIN m_ClmDiagnosisCode_2_Most_Frequent USING (Provider)
LEFT JOIN m_ClmDiagnosisCode_3_Most_Frequent USING (Provider)
LEFT JOIN m_ClmAdmitDiagnosisCode_Most_Frequent USING (Provider)
LEFT JOIN m_AttendingPhysician_Most_Frequent USING (Provider)
LEFT JOIN m_OperatingPhysician_Most_Frequent USING (Provider)
LEFT JOIN m_OtherPhysician_Most_Frequent USING (Provider)
)
