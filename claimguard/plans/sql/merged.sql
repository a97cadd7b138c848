-- Both claim kinds with their clean patient and clean provider label (inner joins).
SELECT c.*, b.DOB, b.DOD, b.Bene_Age, b.Bene_Alive, b.Gender, b.Race, b.RenalDiseaseIndicator, b.State, b.County, b.ChronicCond_Alzheimer, b.ChronicCond_Heartfailure, b.ChronicCond_KidneyDisease, b.ChronicCond_Cancer, b.ChronicCond_ObstrPulmonary, b.ChronicCond_Depression, b.ChronicCond_Diabetes, b.ChronicCond_IschemicHeart, b.ChronicCond_Osteoporasis, b.ChronicCond_rheumatoidarthritis, b.ChronicCond_stroke, b.IPAnnualReimbursementAmt, b.IPAnnualDeductibleAmt, b.OPAnnualReimbursementAmt, b.OPAnnualDeductibleAmt, l.PotentialFraud
FROM (SELECT 'in' AS kind, BeneID, ClaimID, ClaimStartDt, ClaimEndDt, ClaimDuration, AdmissionDt, DischargeDt, HospitalDuration, Provider, InscClaimAmtReimbursed, AttendingPhysician, OperatingPhysician, OtherPhysician, ClmAdmitDiagnosisCode, DeductibleAmtPaid, DiagnosisGroupCode, ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10, ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6, received_at FROM clean_inpatient UNION ALL SELECT 'out' AS kind, BeneID, ClaimID, ClaimStartDt, ClaimEndDt, ClaimDuration, CAST(NULL AS DATE) AS AdmissionDt, CAST(NULL AS DATE) AS DischargeDt, CAST(NULL AS INTEGER) AS HospitalDuration, Provider, InscClaimAmtReimbursed, AttendingPhysician, OperatingPhysician, OtherPhysician, ClmAdmitDiagnosisCode, DeductibleAmtPaid, CAST(NULL AS VARCHAR) AS DiagnosisGroupCode, ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10, ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6, received_at FROM clean_outpatient) c
JOIN clean_beneficiary b ON b.BeneID = c.BeneID
JOIN clean_labels l ON l.Provider = c.Provider
