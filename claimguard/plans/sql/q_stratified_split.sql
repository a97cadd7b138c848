-- uses stages
SELECT Provider, PotentialFraud,
  CASE WHEN r <= floor(n * 0.2 + 0.5) THEN 'test' ELSE 'train' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY PotentialFraud ORDER BY md5('42:' || Provider)) AS r,
             count(*) OVER (PARTITION BY PotentialFraud) AS n FROM (SELECT Provider, PotentialFraud FROM provider_features WHERE PotentialFraud IS NOT NULL))
