-- uses stages
SELECT o.ClaimID, i.ClaimID AS stay_ClaimID, o.BeneID, o.Provider, i.Provider AS stay_Provider, o.ClaimStartDt, o.ClaimEndDt, i.AdmissionDt, i.DischargeDt, o.InscClaimAmtReimbursed
FROM clean_outpatient o JOIN clean_inpatient i ON o.BeneID = i.BeneID AND o.Provider <> i.Provider
  AND i.AdmissionDt < o.ClaimStartDt AND o.ClaimStartDt <= o.ClaimEndDt AND o.ClaimEndDt < i.DischargeDt
