-- uses stages
SELECT Provider, CAST(count(DISTINCT coalesce(AttendingPhysician, '0')) AS BIGINT) AS AttendingPhysician_Count, CAST(count(DISTINCT coalesce(OperatingPhysician, '0')) AS BIGINT) AS OperatingPhysician_Count, CAST(count(DISTINCT coalesce(OtherPhysician, '0')) AS BIGINT) AS OtherPhysician_Count FROM merged WHERE Provider IS NOT NULL GROUP BY Provider
