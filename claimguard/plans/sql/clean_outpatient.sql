-- Newest record per claim; dates parsed, claim length in days. No other row is dropped.
SELECT BeneID, ClaimID, ClaimStartDt, ClaimEndDt, Provider, InscClaimAmtReimbursed, AttendingPhysician, OperatingPhysician, OtherPhysician,
       ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10, ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6, DeductibleAmtPaid, ClmAdmitDiagnosisCode,
       CAST(date_diff('day', ClaimStartDt, ClaimEndDt) AS INTEGER) AS ClaimDuration, received_at
FROM (
  SELECT * REPLACE (CASE WHEN regexp_full_match(ClaimStartDt, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(ClaimStartDt, 1, 10), '%Y-%m-%d') AS DATE) END AS ClaimStartDt, CASE WHEN regexp_full_match(ClaimEndDt, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(ClaimEndDt, 1, 10), '%Y-%m-%d') AS DATE) END AS ClaimEndDt)
  FROM (SELECT * FROM outpatient QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1)
)
