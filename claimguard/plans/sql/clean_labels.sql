-- One row per provider; yes is 1 and no is 0 ignoring case and surrounding space, anything else null.
SELECT DISTINCT Provider,
       CASE lower(regexp_replace(PotentialFraud, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END
         AS PotentialFraud
FROM provider_labels
