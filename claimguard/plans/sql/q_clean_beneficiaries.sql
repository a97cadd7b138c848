-- uses stages
SELECT * FROM clean_beneficiary
