-- uses stages
SELECT Provider, ClmAdmitDiagnosisCode_Most_Frequent, ClmDiagnosisCode_1_Most_Frequent, ClmDiagnosisCode_2_Most_Frequent, ClmDiagnosisCode_3_Most_Frequent FROM provider_features
