-- uses stages
SELECT * FROM clean_outpatient
