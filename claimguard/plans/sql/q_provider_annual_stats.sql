-- uses stages
SELECT Provider, IPAnnualReimbursementAmt_mean, IPAnnualReimbursementAmt_max, IPAnnualDeductibleAmt_mean, IPAnnualDeductibleAmt_max, OPAnnualReimbursementAmt_mean, OPAnnualReimbursementAmt_max, OPAnnualDeductibleAmt_mean, OPAnnualDeductibleAmt_max FROM provider_features
