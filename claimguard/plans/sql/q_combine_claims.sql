-- uses stages
SELECT CASE WHEN a.ClaimID IS NOT NULL OR a.BeneID IS NOT NULL THEN 'in' ELSE 'out' END AS kind, coalesce(a.BeneID, b.BeneID) AS BeneID, coalesce(a.ClaimID, b.ClaimID) AS ClaimID, coalesce(a.ClaimStartDt, b.ClaimStartDt) AS ClaimStartDt, coalesce(a.ClaimEndDt, b.ClaimEndDt) AS ClaimEndDt, coalesce(a.ClaimDuration, b.ClaimDuration) AS ClaimDuration, a.AdmissionDt AS AdmissionDt, a.DischargeDt AS DischargeDt, a.HospitalDuration AS HospitalDuration, coalesce(a.Provider, b.Provider) AS Provider, coalesce(a.InscClaimAmtReimbursed, b.InscClaimAmtReimbursed) AS InscClaimAmtReimbursed, coalesce(a.AttendingPhysician, b.AttendingPhysician) AS AttendingPhysician, coalesce(a.OperatingPhysician, b.OperatingPhysician) AS OperatingPhysician, coalesce(a.OtherPhysician, b.OtherPhysician) AS OtherPhysician, coalesce(a.ClmAdmitDiagnosisCode, b.ClmAdmitDiagnosisCode) AS ClmAdmitDiagnosisCode, coalesce(a.DeductibleAmtPaid, b.DeductibleAmtPaid) AS DeductibleAmtPaid, a.DiagnosisGroupCode AS DiagnosisGroupCode, coalesce(a.ClmDiagnosisCode_1, b.ClmDiagnosisCode_1) AS ClmDiagnosisCode_1, coalesce(a.ClmDiagnosisCode_2, b.ClmDiagnosisCode_2) AS ClmDiagnosisCode_2, coalesce(a.ClmDiagnosisCode_3, b.ClmDiagnosisCode_3) AS ClmDiagnosisCode_3, coalesce(a.ClmDiagnosisCode_4, b.ClmDiagnosisCode_4) AS ClmDiagnosisCode_4, coalesce(a.ClmDiagnosisCode_5, b.ClmDiagnosisCode_5) AS ClmDiagnosisCode_5, coalesce(a.ClmDiagnosisCode_6, b.ClmDiagnosisCode_6) AS ClmDiagnosisCode_6, coalesce(a.ClmDiagnosisCode_7, b.ClmDiagnosisCode_7) AS ClmDiagnosisCode_7, coalesce(a.ClmDiagnosisCode_8, b.ClmDiagnosisCode_8) AS ClmDiagnosisCode_8, coalesce(a.ClmDiagnosisCode_9, b.ClmDiagnosisCode_9) AS ClmDiagnosisCode_9, coalesce(a.ClmDiagnosisCode_10, b.ClmDiagnosisCode_10) AS ClmDiagnosisCode_10, coalesce(a.ClmProcedureCode_1, b.ClmProcedureCode_1) AS ClmProcedureCode_1, coalesce(a.ClmProcedureCode_2, b.ClmProcedureCode_2) AS ClmProcedureCode_2, coalesce(a.ClmProcedureCode_3, b.ClmProcedureCode_3) AS ClmProcedureCode_3, coalesce(a.ClmProcedureCode_4, b.ClmProcedureCode_4) AS ClmProcedureCode_4, coalesce(a.ClmProcedureCode_5, b.ClmProcedureCode_5) AS ClmProcedureCode_5, coalesce(a.ClmProcedureCode_6, b.ClmProcedureCode_6) AS ClmProcedureCode_6, coalesce(a.received_at, b.received_at) AS received_at
FROM clean_inpatient a FULL OUTER JOIN clean_outpatient b ON a.BeneID IS NOT DISTINCT FROM b.BeneID AND a.ClaimID IS NOT DISTINCT FROM b.ClaimID AND a.ClaimStartDt IS NOT DISTINCT FROM b.ClaimStartDt AND a.ClaimEndDt IS NOT DISTINCT FROM b.ClaimEndDt AND a.Provider IS NOT DISTINCT FROM b.Provider AND a.InscClaimAmtReimbursed IS NOT DISTINCT FROM b.InscClaimAmtReimbursed AND a.AttendingPhysician IS NOT DISTINCT FROM b.AttendingPhysician AND a.OperatingPhysician IS NOT DISTINCT FROM b.OperatingPhysician AND a.OtherPhysician IS NOT DISTINCT FROM b.OtherPhysician AND a.ClmDiagnosisCode_1 IS NOT DISTINCT FROM b.ClmDiagnosisCode_1 AND a.ClmDiagnosisCode_2 IS NOT DISTINCT FROM b.ClmDiagnosisCode_2 AND a.ClmDiagnosisCode_3 IS NOT DISTINCT FROM b.ClmDiagnosisCode_3 AND a.ClmDiagnosisCode_4 IS NOT DISTINCT FROM b.ClmDiagnosisCode_4 AND a.ClmDiagnosisCode_5 IS NOT DISTINCT FROM b.ClmDiagnosisCode_5 AND a.ClmDiagnosisCode_6 IS NOT DISTINCT FROM b.ClmDiagnosisCode_6 AND a.ClmDiagnosisCode_7 IS NOT DISTINCT FROM b.ClmDiagnosisCode_7 AND a.ClmDiagnosisCode_8 IS NOT DISTINCT FROM b.ClmDiagnosisCode_8 AND a.ClmDiagnosisCode_9 IS NOT DISTINCT FROM b.ClmDiagnosisCode_9 AND a.ClmDiagnosisCode_10 IS NOT DISTINCT FROM b.ClmDiagnosisCode_10 AND a.ClmProcedureCode_1 IS NOT DISTINCT FROM b.ClmProcedureCode_1 AND a.ClmProcedureCode_2 IS NOT DISTINCT FROM b.ClmProcedureCode_2 AND a.ClmProcedureCode_3 IS NOT DISTINCT FROM b.ClmProcedureCode_3 AND a.ClmProcedureCode_4 IS NOT DISTINCT FROM b.ClmProcedureCode_4 AND a.ClmProcedureCode_5 IS NOT DISTINCT FROM b.ClmProcedureCode_5 AND a.ClmProcedureCode_6 IS NOT DISTINCT FROM b.ClmProcedureCode_6 AND a.DeductibleAmtPaid IS NOT DISTINCT FROM b.DeductibleAmtPaid AND a.ClmAdmitDiagnosisCode IS NOT DISTINCT FROM b.ClmAdmitDiagnosisCode AND a.ClaimDuration IS NOT DISTINCT FROM b.ClaimDuration AND a.received_at IS NOT DISTINCT FROM b.received_at
