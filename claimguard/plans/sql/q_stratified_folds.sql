-- uses stages
SELECT Provider, PotentialFraud,
  CAST((row_number() OVER (PARTITION BY PotentialFraud ORDER BY md5('42:' || Provider)) - 1) % 5 AS INTEGER) AS fold
FROM (SELECT Provider, PotentialFraud FROM provider_features WHERE PotentialFraud IS NOT NULL)
