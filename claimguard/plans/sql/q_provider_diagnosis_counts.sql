-- uses stages
SELECT Provider, ClmAdmitDiagnosisCode_Count, ClmDiagnosisCode_1_Count, ClmDiagnosisCode_2_Count, ClmDiagnosisCode_3_Count FROM provider_features
