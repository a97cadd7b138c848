-- uses stages
SELECT CAST(count(*) FILTER (WHERE PotentialFraud = 0) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE PotentialFraud = 1) AS BIGINT) AS positives,
  CAST(count(*) FILTER (WHERE PotentialFraud = 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE PotentialFraud = 1), 0) AS pos_weight
FROM (SELECT *, row_number() OVER (PARTITION BY PotentialFraud ORDER BY md5('42:' || Provider)) AS r,
             count(*) OVER (PARTITION BY PotentialFraud) AS n FROM (SELECT Provider, PotentialFraud FROM provider_features WHERE PotentialFraud IS NOT NULL)) WHERE r > floor(n * 0.2 + 0.5)
