-- uses stages
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT ClaimID, 1 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_1, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 2 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_2, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 3 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_3, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 4 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_4, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 5 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_5, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 6 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_6, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 7 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_7, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 8 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_8, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 9 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_9, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 10 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_10, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged) u WHERE u.code IN (SELECT DISTINCT coalesce(regexp_replace(replace(diagnosis_code, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM diagnosis_catalog)) AS valid_diagnoses,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT ClaimID, 1 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_1, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 2 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_2, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 3 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_3, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 4 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_4, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 5 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_5, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 6 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_6, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 7 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_7, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 8 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_8, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 9 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_9, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 10 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_10, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged) u WHERE u.code NOT IN (SELECT DISTINCT coalesce(regexp_replace(replace(diagnosis_code, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM diagnosis_catalog)) AS invalid_diagnoses,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT coalesce(regexp_replace(replace(ClmProcedureCode_1, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT coalesce(regexp_replace(replace(ClmProcedureCode_2, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT coalesce(regexp_replace(replace(ClmProcedureCode_3, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT coalesce(regexp_replace(replace(ClmProcedureCode_4, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT coalesce(regexp_replace(replace(ClmProcedureCode_5, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT coalesce(regexp_replace(replace(ClmProcedureCode_6, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged) u WHERE u.code IN (SELECT DISTINCT coalesce(regexp_replace(replace(procedure_code, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM procedure_catalog)) AS valid_procedures,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT coalesce(regexp_replace(replace(ClmProcedureCode_1, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT coalesce(regexp_replace(replace(ClmProcedureCode_2, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT coalesce(regexp_replace(replace(ClmProcedureCode_3, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT coalesce(regexp_replace(replace(ClmProcedureCode_4, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT coalesce(regexp_replace(replace(ClmProcedureCode_5, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT coalesce(regexp_replace(replace(ClmProcedureCode_6, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged) u WHERE u.code NOT IN (SELECT DISTINCT coalesce(regexp_replace(replace(procedure_code, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM procedure_catalog)) AS invalid_procedures,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT coalesce(regexp_replace(replace(diagnosis_code, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM diagnosis_catalog)) AS diagnosis_catalog_codes,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT coalesce(regexp_replace(replace(procedure_code, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM procedure_catalog)) AS procedure_catalog_codes
