SELECT raw_code, coalesce(regexp_replace(replace(raw_code, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT ClmDiagnosisCode_1 AS raw_code FROM inpatient UNION ALL SELECT ClmDiagnosisCode_2 AS raw_code FROM inpatient UNION ALL SELECT ClmDiagnosisCode_3 AS raw_code FROM inpatient UNION ALL SELECT ClmDiagnosisCode_4 AS raw_code FROM inpatient UNION ALL SELECT ClmDiagnosisCode_5 AS raw_code FROM inpatient UNION ALL SELECT ClmDiagnosisCode_6 AS raw_code FROM inpatient UNION ALL SELECT ClmDiagnosisCode_7 AS raw_code FROM inpatient UNION ALL SELECT ClmDiagnosisCode_8 AS raw_code FROM inpatient UNION ALL SELECT ClmDiagnosisCode_9 AS raw_code FROM inpatient UNION ALL SELECT ClmDiagnosisCode_10 AS raw_code FROM inpatient UNION ALL SELECT ClmAdmitDiagnosisCode AS raw_code FROM inpatient UNION ALL SELECT ClmDiagnosisCode_1 AS raw_code FROM outpatient UNION ALL SELECT ClmDiagnosisCode_2 AS raw_code FROM outpatient UNION ALL SELECT ClmDiagnosisCode_3 AS raw_code FROM outpatient UNION ALL SELECT ClmDiagnosisCode_4 AS raw_code FROM outpatient UNION ALL SELECT ClmDiagnosisCode_5 AS raw_code FROM outpatient UNION ALL SELECT ClmDiagnosisCode_6 AS raw_code FROM outpatient UNION ALL SELECT ClmDiagnosisCode_7 AS raw_code FROM outpatient UNION ALL SELECT ClmDiagnosisCode_8 AS raw_code FROM outpatient UNION ALL SELECT ClmDiagnosisCode_9 AS raw_code FROM outpatient UNION ALL SELECT ClmDiagnosisCode_10 AS raw_code FROM outpatient UNION ALL SELECT ClmAdmitDiagnosisCode AS raw_code FROM outpatient) GROUP BY raw_code
