-- uses stages
SELECT Provider, ClmDiagnosisCode_1_nunique, ClmDiagnosisCode_2_nunique, ClmDiagnosisCode_3_nunique, ClmProcedureCode_1_nunique, ClmProcedureCode_2_nunique, AttendingPhysician_nunique, OperatingPhysician_nunique, OtherPhysician_nunique, Gender_nunique FROM provider_features
