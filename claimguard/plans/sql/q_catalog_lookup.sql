-- uses stages
SELECT diagnosis_code, short_description, long_description FROM diagnosis_catalog
WHERE coalesce(regexp_replace(replace(diagnosis_code, '.', ''), '^\s+|\s+$', '', 'g'), '') IN (SELECT code FROM (SELECT ClaimID, 1 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_1, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 2 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_2, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 3 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_3, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 4 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_4, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 5 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_5, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 6 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_6, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 7 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_7, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 8 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_8, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 9 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_9, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged UNION ALL SELECT ClaimID, 10 AS slot, coalesce(regexp_replace(replace(ClmDiagnosisCode_10, '.', ''), '^\s+|\s+$', '', 'g'), '') AS code FROM merged))
