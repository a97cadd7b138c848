SELECT Provider AS raw_id, upper(regexp_replace(Provider, '^\s+|\s+$', '', 'g')) AS trimmed,
  regexp_full_match(upper(regexp_replace(Provider, '^\s+|\s+$', '', 'g')), 'PRV[0-9]{5}') AS valid,
  CAST(count(*) AS BIGINT) AS occurrences FROM scoring_providers GROUP BY Provider
