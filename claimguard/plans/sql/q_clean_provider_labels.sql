-- uses stages
SELECT * FROM clean_labels
