-- uses stages
SELECT * FROM merged
