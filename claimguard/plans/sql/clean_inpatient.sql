-- Newest record per claim, without claims lacking a provider or an amount; dates parsed, lengths in days.
SELECT BeneID, ClaimID, ClaimStartDt, ClaimEndDt,
       CAST(date_diff('day', ClaimStartDt, ClaimEndDt) AS INTEGER) AS ClaimDuration,
       AdmissionDt, DischargeDt,
       CAST(date_diff('day', AdmissionDt, DischargeDt) AS INTEGER) AS HospitalDuration,
       Provider, InscClaimAmtReimbursed, AttendingPhysician, OperatingPhysician, OtherPhysician, ClmAdmitDiagnosisCode, DeductibleAmtPaid, DiagnosisGroupCode,
       ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10, ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6, received_at
FROM (
  SELECT * REPLACE (CASE WHEN regexp_full_match(ClaimStartDt, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(ClaimStartDt, 1, 10), '%Y-%m-%d') AS DATE) END AS ClaimStartDt, CASE WHEN regexp_full_match(ClaimEndDt, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(ClaimEndDt, 1, 10), '%Y-%m-%d') AS DATE) END AS ClaimEndDt,
                    CASE WHEN regexp_full_match(AdmissionDt, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(AdmissionDt, 1, 10), '%Y-%m-%d') AS DATE) END AS AdmissionDt, CASE WHEN regexp_full_match(DischargeDt, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(DischargeDt, 1, 10), '%Y-%m-%d') AS DATE) END AS DischargeDt)
  FROM (SELECT * FROM inpatient QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
  WHERE Provider IS NOT NULL AND InscClaimAmtReimbursed IS NOT NULL
)
