-- uses stages
SELECT * FROM clean_inpatient
