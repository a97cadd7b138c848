-- One row per patient; dates parsed; 2 becomes 0 in the flags; age and alive status against 2009-12-01.
SELECT BeneID, DOB, DOD,
       CAST(floor(date_diff('day', DOB, coalesce(DOD, DATE '2009-12-01')) / 365.0) AS INTEGER) AS Bene_Age,
       CAST(coalesce(DOD, DATE '2009-12-01') = DATE '2009-12-01' AS INTEGER) AS Bene_Alive,
       CASE WHEN Gender = 2 THEN 0 ELSE Gender END AS Gender, Race,
       CASE WHEN RenalDiseaseIndicator = 'Y' THEN 1 ELSE 0 END AS RenalDiseaseIndicator, State, County,
       CASE WHEN ChronicCond_Alzheimer = 2 THEN 0 ELSE ChronicCond_Alzheimer END AS ChronicCond_Alzheimer, CASE WHEN ChronicCond_Heartfailure = 2 THEN 0 ELSE ChronicCond_Heartfailure END AS ChronicCond_Heartfailure, CASE WHEN ChronicCond_KidneyDisease = 2 THEN 0 ELSE ChronicCond_KidneyDisease END AS ChronicCond_KidneyDisease, CASE WHEN ChronicCond_Cancer = 2 THEN 0 ELSE ChronicCond_Cancer END AS ChronicCond_Cancer, CASE WHEN ChronicCond_ObstrPulmonary = 2 THEN 0 ELSE ChronicCond_ObstrPulmonary END AS ChronicCond_ObstrPulmonary, CASE WHEN ChronicCond_Depression = 2 THEN 0 ELSE ChronicCond_Depression END AS ChronicCond_Depression, CASE WHEN ChronicCond_Diabetes = 2 THEN 0 ELSE ChronicCond_Diabetes END AS ChronicCond_Diabetes, CASE WHEN ChronicCond_IschemicHeart = 2 THEN 0 ELSE ChronicCond_IschemicHeart END AS ChronicCond_IschemicHeart, CASE WHEN ChronicCond_Osteoporasis = 2 THEN 0 ELSE ChronicCond_Osteoporasis END AS ChronicCond_Osteoporasis, CASE WHEN ChronicCond_rheumatoidarthritis = 2 THEN 0 ELSE ChronicCond_rheumatoidarthritis END AS ChronicCond_rheumatoidarthritis, CASE WHEN ChronicCond_stroke = 2 THEN 0 ELSE ChronicCond_stroke END AS ChronicCond_stroke,
       IPAnnualReimbursementAmt, IPAnnualDeductibleAmt, OPAnnualReimbursementAmt, OPAnnualDeductibleAmt
FROM (
  SELECT * REPLACE (CASE WHEN regexp_full_match(DOB, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(DOB, 1, 10), '%Y-%m-%d') AS DATE) END AS DOB, CASE WHEN regexp_full_match(DOD, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(DOD, 1, 10), '%Y-%m-%d') AS DATE) END AS DOD)
  FROM (SELECT DISTINCT * FROM beneficiary)
)
