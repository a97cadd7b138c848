SELECT * FROM (
SELECT 'in' AS kind, coalesce(a.ClaimID, b.ClaimID) AS ClaimID,
  CASE WHEN a.ClaimID IS NULL THEN 'added' WHEN b.ClaimID IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN a.ClaimID IS NULL OR b.ClaimID IS NULL THEN [] ELSE list_filter([
    CASE WHEN a.AdmissionDt IS DISTINCT FROM b.AdmissionDt THEN 'AdmissionDt' END,
    CASE WHEN a.AttendingPhysician IS DISTINCT FROM b.AttendingPhysician THEN 'AttendingPhysician' END,
    CASE WHEN a.BeneID IS DISTINCT FROM b.BeneID THEN 'BeneID' END,
    CASE WHEN a.ClaimEndDt IS DISTINCT FROM b.ClaimEndDt THEN 'ClaimEndDt' END,
    CASE WHEN a.ClaimStartDt IS DISTINCT FROM b.ClaimStartDt THEN 'ClaimStartDt' END,
    CASE WHEN a.ClmAdmitDiagnosisCode IS DISTINCT FROM b.ClmAdmitDiagnosisCode THEN 'ClmAdmitDiagnosisCode' END,
    CASE WHEN a.ClmDiagnosisCode_1 IS DISTINCT FROM b.ClmDiagnosisCode_1 THEN 'ClmDiagnosisCode_1' END,
    CASE WHEN a.ClmDiagnosisCode_10 IS DISTINCT FROM b.ClmDiagnosisCode_10 THEN 'ClmDiagnosisCode_10' END,
    CASE WHEN a.ClmDiagnosisCode_2 IS DISTINCT FROM b.ClmDiagnosisCode_2 THEN 'ClmDiagnosisCode_2' END,
    CASE WHEN a.ClmDiagnosisCode_3 IS DISTINCT FROM b.ClmDiagnosisCode_3 THEN 'ClmDiagnosisCode_3' END,
    CASE WHEN a.ClmDiagnosisCode_4 IS DISTINCT FROM b.ClmDiagnosisCode_4 THEN 'ClmDiagnosisCode_4' END,
    CASE WHEN a.ClmDiagnosisCode_5 IS DISTINCT FROM b.ClmDiagnosisCode_5 THEN 'ClmDiagnosisCode_5' END,
    CASE WHEN a.ClmDiagnosisCode_6 IS DISTINCT FROM b.ClmDiagnosisCode_6 THEN 'ClmDiagnosisCode_6' END,
    CASE WHEN a.ClmDiagnosisCode_7 IS DISTINCT FROM b.ClmDiagnosisCode_7 THEN 'ClmDiagnosisCode_7' END,
    CASE WHEN a.ClmDiagnosisCode_8 IS DISTINCT FROM b.ClmDiagnosisCode_8 THEN 'ClmDiagnosisCode_8' END,
    CASE WHEN a.ClmDiagnosisCode_9 IS DISTINCT FROM b.ClmDiagnosisCode_9 THEN 'ClmDiagnosisCode_9' END,
    CASE WHEN a.ClmProcedureCode_1 IS DISTINCT FROM b.ClmProcedureCode_1 THEN 'ClmProcedureCode_1' END,
    CASE WHEN a.ClmProcedureCode_2 IS DISTINCT FROM b.ClmProcedureCode_2 THEN 'ClmProcedureCode_2' END,
    CASE WHEN a.ClmProcedureCode_3 IS DISTINCT FROM b.ClmProcedureCode_3 THEN 'ClmProcedureCode_3' END,
    CASE WHEN a.ClmProcedureCode_4 IS DISTINCT FROM b.ClmProcedureCode_4 THEN 'ClmProcedureCode_4' END,
    CASE WHEN a.ClmProcedureCode_5 IS DISTINCT FROM b.ClmProcedureCode_5 THEN 'ClmProcedureCode_5' END,
    CASE WHEN a.ClmProcedureCode_6 IS DISTINCT FROM b.ClmProcedureCode_6 THEN 'ClmProcedureCode_6' END,
    CASE WHEN a.DeductibleAmtPaid IS DISTINCT FROM b.DeductibleAmtPaid THEN 'DeductibleAmtPaid' END,
    CASE WHEN a.DiagnosisGroupCode IS DISTINCT FROM b.DiagnosisGroupCode THEN 'DiagnosisGroupCode' END,
    CASE WHEN a.DischargeDt IS DISTINCT FROM b.DischargeDt THEN 'DischargeDt' END,
    CASE WHEN a.InscClaimAmtReimbursed IS DISTINCT FROM b.InscClaimAmtReimbursed THEN 'InscClaimAmtReimbursed' END,
    CASE WHEN a.OperatingPhysician IS DISTINCT FROM b.OperatingPhysician THEN 'OperatingPhysician' END,
    CASE WHEN a.OtherPhysician IS DISTINCT FROM b.OtherPhysician THEN 'OtherPhysician' END,
    CASE WHEN a.Provider IS DISTINCT FROM b.Provider THEN 'Provider' END], lambda x: x IS NOT NULL) END AS changed_columns
FROM (SELECT * FROM inpatient WHERE received_at >= TIMESTAMP '2008-07-01' AND received_at < TIMESTAMP '2009-07-01' QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1) a
FULL JOIN (SELECT * FROM inpatient WHERE received_at >= TIMESTAMP '2009-01-01' AND received_at < TIMESTAMP '2010-01-01' QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1) b ON a.ClaimID = b.ClaimID
UNION ALL
SELECT 'out' AS kind, coalesce(a.ClaimID, b.ClaimID) AS ClaimID,
  CASE WHEN a.ClaimID IS NULL THEN 'added' WHEN b.ClaimID IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN a.ClaimID IS NULL OR b.ClaimID IS NULL THEN [] ELSE list_filter([
    CASE WHEN a.AttendingPhysician IS DISTINCT FROM b.AttendingPhysician THEN 'AttendingPhysician' END,
    CASE WHEN a.BeneID IS DISTINCT FROM b.BeneID THEN 'BeneID' END,
    CASE WHEN a.ClaimEndDt IS DISTINCT FROM b.ClaimEndDt THEN 'ClaimEndDt' END,
    CASE WHEN a.ClaimStartDt IS DISTINCT FROM b.ClaimStartDt THEN 'ClaimStartDt' END,
    CASE WHEN a.ClmAdmitDiagnosisCode IS DISTINCT FROM b.ClmAdmitDiagnosisCode THEN 'ClmAdmitDiagnosisCode' END,
    CASE WHEN a.ClmDiagnosisCode_1 IS DISTINCT FROM b.ClmDiagnosisCode_1 THEN 'ClmDiagnosisCode_1' END,
    CASE WHEN a.ClmDiagnosisCode_10 IS DISTINCT FROM b.ClmDiagnosisCode_10 THEN 'ClmDiagnosisCode_10' END,
    CASE WHEN a.ClmDiagnosisCode_2 IS DISTINCT FROM b.ClmDiagnosisCode_2 THEN 'ClmDiagnosisCode_2' END,
    CASE WHEN a.ClmDiagnosisCode_3 IS DISTINCT FROM b.ClmDiagnosisCode_3 THEN 'ClmDiagnosisCode_3' END,
    CASE WHEN a.ClmDiagnosisCode_4 IS DISTINCT FROM b.ClmDiagnosisCode_4 THEN 'ClmDiagnosisCode_4' END,
    CASE WHEN a.ClmDiagnosisCode_5 IS DISTINCT FROM b.ClmDiagnosisCode_5 THEN 'ClmDiagnosisCode_5' END,
    CASE WHEN a.ClmDiagnosisCode_6 IS DISTINCT FROM b.ClmDiagnosisCode_6 THEN 'ClmDiagnosisCode_6' END,
    CASE WHEN a.ClmDiagnosisCode_7 IS DISTINCT FROM b.ClmDiagnosisCode_7 THEN 'ClmDiagnosisCode_7' END,
    CASE WHEN a.ClmDiagnosisCode_8 IS DISTINCT FROM b.ClmDiagnosisCode_8 THEN 'ClmDiagnosisCode_8' END,
    CASE WHEN a.ClmDiagnosisCode_9 IS DISTINCT FROM b.ClmDiagnosisCode_9 THEN 'ClmDiagnosisCode_9' END,
    CASE WHEN a.ClmProcedureCode_1 IS DISTINCT FROM b.ClmProcedureCode_1 THEN 'ClmProcedureCode_1' END,
    CASE WHEN a.ClmProcedureCode_2 IS DISTINCT FROM b.ClmProcedureCode_2 THEN 'ClmProcedureCode_2' END,
    CASE WHEN a.ClmProcedureCode_3 IS DISTINCT FROM b.ClmProcedureCode_3 THEN 'ClmProcedureCode_3' END,
    CASE WHEN a.ClmProcedureCode_4 IS DISTINCT FROM b.ClmProcedureCode_4 THEN 'ClmProcedureCode_4' END,
    CASE WHEN a.ClmProcedureCode_5 IS DISTINCT FROM b.ClmProcedureCode_5 THEN 'ClmProcedureCode_5' END,
    CASE WHEN a.ClmProcedureCode_6 IS DISTINCT FROM b.ClmProcedureCode_6 THEN 'ClmProcedureCode_6' END,
    CASE WHEN a.DeductibleAmtPaid IS DISTINCT FROM b.DeductibleAmtPaid THEN 'DeductibleAmtPaid' END,
    CASE WHEN a.InscClaimAmtReimbursed IS DISTINCT FROM b.InscClaimAmtReimbursed THEN 'InscClaimAmtReimbursed' END,
    CASE WHEN a.OperatingPhysician IS DISTINCT FROM b.OperatingPhysician THEN 'OperatingPhysician' END,
    CASE WHEN a.OtherPhysician IS DISTINCT FROM b.OtherPhysician THEN 'OtherPhysician' END,
    CASE WHEN a.Provider IS DISTINCT FROM b.Provider THEN 'Provider' END], lambda x: x IS NOT NULL) END AS changed_columns
FROM (SELECT * FROM outpatient WHERE received_at >= TIMESTAMP '2008-07-01' AND received_at < TIMESTAMP '2009-07-01' QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1) a
FULL JOIN (SELECT * FROM outpatient WHERE received_at >= TIMESTAMP '2009-01-01' AND received_at < TIMESTAMP '2010-01-01' QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY received_at DESC) = 1) b ON a.ClaimID = b.ClaimID
) WHERE change <> 'changed' OR len(changed_columns) > 0
