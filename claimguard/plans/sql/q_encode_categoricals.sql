-- uses stages
SELECT * FROM (WITH sp AS (
  SELECT Provider, CASE WHEN r <= floor(n * 0.2 + 0.5) THEN 'test' ELSE 'train' END AS split
  FROM (SELECT Provider, row_number() OVER (PARTITION BY PotentialFraud ORDER BY md5('42:' || Provider)) AS r,
               count(*) OVER (PARTITION BY PotentialFraud) AS n
        FROM provider_features WHERE PotentialFraud IS NOT NULL)
),
v_Race_mode AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS k
  FROM (SELECT DISTINCT f.Race_mode AS v FROM provider_features f JOIN sp USING (Provider) WHERE sp.split = 'train' AND f.Race_mode IS NOT NULL)
),
v_State_mode AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS k
  FROM (SELECT DISTINCT f.State_mode AS v FROM provider_features f JOIN sp USING (Provider) WHERE sp.split = 'train' AND f.State_mode IS NOT NULL)
),
v_County_mode AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS k
  FROM (SELECT DISTINCT f.County_mode AS v FROM provider_features f JOIN sp USING (Provider) WHERE sp.split = 'train' AND f.County_mode IS NOT NULL)
),
v_ClmDiagnosisCode_1_Most_Frequent AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS k
  FROM (SELECT DISTINCT f.ClmDiagnosisCode_1_Most_Frequent AS v FROM provider_features f JOIN sp USING (Provider) WHERE sp.split = 'train' AND f.ClmDiagnosisCode_1_Most_Frequent IS NOT NULL)
),
v_ClmDiagnosisCode_2_Most_Frequent AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS k
  FROM (SELECT DISTINCT f.ClmDiagnosisCode_2_Most_Frequent AS v FROM provider_features f JOIN sp USING (Provider) WHERE sp.split = 'train' AND f.ClmDiagnosisCode_2_Most_Frequent IS NOT NULL)
),
v_ClmDiagnosisCode_3_Most_Frequent AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS k
  FROM (SELECT DISTINCT f.ClmDiagnosisCode_3_Most_Frequent AS v FROM provider_features f JOIN sp USING (Provider) WHERE sp.split = 'train' AND f.ClmDiagnosisCode_3_Most_Frequent IS NOT NULL)
),
v_ClmAdmitDiagnosisCode_Most_Frequent AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS k
  FROM (SELECT DISTINCT f.ClmAdmitDiagnosisCode_Most_Frequent AS v FROM provider_features f JOIN sp USING (Provider) WHERE sp.split = 'train' AND f.ClmAdmitDiagnosisCode_Most_Frequent IS NOT NULL)
),
v_AttendingPhysician_Most_Frequent AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS k
  FROM (SELECT DISTINCT f.AttendingPhysician_Most_Frequent AS v FROM provider_features f JOIN sp USING (Provider) WHERE sp.split = 'train' AND f.AttendingPhysician_Most_Frequent IS NOT NULL)
),
v_OperatingPhysician_Most_Frequent AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS k
  FROM (SELECT DISTINCT f.OperatingPhysician_Most_Frequent AS v FROM provider_features f JOIN sp USING (Provider) WHERE sp.split = 'train' AND f.OperatingPhysician_Most_Frequent IS NOT NULL)
),
v_OtherPhysician_Most_Frequent AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS k
  FROM (SELECT DISTINCT f.OtherPhysician_Most_Frequent AS v FROM provider_features f JOIN sp USING (Provider) WHERE sp.split = 'train' AND f.OtherPhysician_Most_Frequent IS NOT NULL)
)
SELECT f.Provider, CAST(coalesce(v_Race_mode.code, (SELECT count(*) FROM v_Race_mode)) AS INTEGER) AS Race_mode, CAST(coalesce(v_State_mode.code, (SELECT count(*) FROM v_State_mode)) AS INTEGER) AS State_mode, CAST(coalesce(v_County_mode.code, (SELECT count(*) FROM v_County_mode)) AS INTEGER) AS County_mode, CAST(coalesce(v_ClmDiagnosisCode_1_Most_Frequent.code, (SELECT count(*) FROM v_ClmDiagnosisCode_1_Most_Frequent)) AS INTEGER) AS ClmDiagnosisCode_1_Most_Frequent, CAST(coalesce(v_ClmDiagnosisCode_2_Most_Frequent.code, (SELECT count(*) FROM v_ClmDiagnosisCode_2_Most_Frequent)) AS INTEGER) AS ClmDiagnosisCode_2_Most_Frequent, CAST(coalesce(v_ClmDiagnosisCode_3_Most_Frequent.code, (SELECT count(*) FROM v_ClmDiagnosisCode_3_Most_Frequent)) AS INTEGER) AS ClmDiagnosisCode_3_Most_Frequent, CAST(coalesce(v_ClmAdmitDiagnosisCode_Most_Frequent.code, (SELECT count(*) FROM v_ClmAdmitDiagnosisCode_Most_Frequent)) AS INTEGER) AS ClmAdmitDiagnosisCode_Most_Frequent, CAST(coalesce(v_AttendingPhysician_Most_Frequent.code, (SELECT count(*) FROM v_AttendingPhysician_Most_Frequent)) AS INTEGER) AS AttendingPhysician_Most_Frequent, CAST(coalesce(v_OperatingPhysician_Most_Frequent.code, (SELECT count(*) FROM v_OperatingPhysician_Most_Frequent)) AS INTEGER) AS OperatingPhysician_Most_Frequent, CAST(coalesce(v_OtherPhysician_Most_Frequent.code, (SELECT count(*) FROM v_OtherPhysician_Most_Frequent)) AS INTEGER) AS OtherPhysician_Most_Frequent
FROM provider_features f LEFT JOIN v_Race_mode ON v_Race_mode.v = f.Race_mode LEFT JOIN v_State_mode ON v_State_mode.v = f.State_mode LEFT JOIN v_County_mode ON v_County_mode.v = f.County_mode LEFT JOIN v_ClmDiagnosisCode_1_Most_Frequent ON v_ClmDiagnosisCode_1_Most_Frequent.v = f.ClmDiagnosisCode_1_Most_Frequent LEFT JOIN v_ClmDiagnosisCode_2_Most_Frequent ON v_ClmDiagnosisCode_2_Most_Frequent.v = f.ClmDiagnosisCode_2_Most_Frequent LEFT JOIN v_ClmDiagnosisCode_3_Most_Frequent ON v_ClmDiagnosisCode_3_Most_Frequent.v = f.ClmDiagnosisCode_3_Most_Frequent LEFT JOIN v_ClmAdmitDiagnosisCode_Most_Frequent ON v_ClmAdmitDiagnosisCode_Most_Frequent.v = f.ClmAdmitDiagnosisCode_Most_Frequent LEFT JOIN v_AttendingPhysician_Most_Frequent ON v_AttendingPhysician_Most_Frequent.v = f.AttendingPhysician_Most_Frequent LEFT JOIN v_OperatingPhysician_Most_Frequent ON v_OperatingPhysician_Most_Frequent.v = f.OperatingPhysician_Most_Frequent LEFT JOIN v_OtherPhysician_Most_Frequent ON v_OtherPhysician_Most_Frequent.v = f.OtherPhysician_Most_Frequent
WHERE f.PotentialFraud IS NOT NULL)
