-- uses stages
, stays AS (
  SELECT *, (SELECT max(b.DischargeDt) FROM clean_inpatient b WHERE b.BeneID = a.BeneID AND b.AdmissionDt < a.AdmissionDt AND b.AdmissionDt <= b.DischargeDt) AS before
  FROM clean_inpatient a WHERE AdmissionDt <= DischargeDt)
, placed AS (
  SELECT *, (SELECT max(b.AdmissionDt) FROM stays b WHERE b.BeneID = a.BeneID AND b.AdmissionDt <= a.AdmissionDt
             AND (b.before IS NULL OR date_diff('day', b.before, b.AdmissionDt) > 30)) AS episode_start
  FROM stays a)
SELECT BeneID, episode_start, max(DischargeDt) AS episode_end, count(*) AS stays, count(DISTINCT Provider) AS providers,
       count(DISTINCT AdmissionDt) FILTER (WHERE AdmissionDt > before AND AdmissionDt > episode_start) AS readmissions,
       coalesce(sum(InscClaimAmtReimbursed), 0) AS reimbursed
FROM placed GROUP BY BeneID, episode_start
