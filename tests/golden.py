"""Hand-sized raw tables with known answers, made up for the tests.

Three patients, eight claims of two kinds and four labelled providers; the
cases cover a dropped claim, a bad date, a shared patient, a zero budget,
a patient without a record and a provider without a label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from claimguard.schemas import RAW_BENEFICIARY, RAW_INPATIENT, RAW_LABELS, RAW_OUTPATIENT, struct_of

T0 = dt.datetime(2010, 3, 1, 12, 0, 0)


def _bene(bid, dob, dod, alz, ip, op):
    row = {n: None for n, _ in RAW_BENEFICIARY}
    row.update(BeneID=bid, DOB=dob, DOD=dod, Gender=1, Race=1, RenalDiseaseIndicator="0", State=1, County=10,
               NoOfMonths_PartACov=12, NoOfMonths_PartBCov=12, IPAnnualReimbursementAmt=float(ip),
               IPAnnualDeductibleAmt=0.0, OPAnnualReimbursementAmt=float(op), OPAnnualDeductibleAmt=0.0)
    for n, _ in RAW_BENEFICIARY:
        if n.startswith("ChronicCond_"):
            row[n] = 2
    row["ChronicCond_Alzheimer"] = alz
    return row


def _claim(schema, cid, bene, prv, start, end, paid, ded, phys):
    row = {n: None for n, _ in schema}
    row.update(BeneID=bene, ClaimID=cid, ClaimStartDt=start, ClaimEndDt=end, Provider=prv,
               InscClaimAmtReimbursed=None if paid is None else float(paid),
               DeductibleAmtPaid=None if ded is None else float(ded), received_at=T0,
               AttendingPhysician=phys[0], OperatingPhysician=phys[1], OtherPhysician=phys[2])
    if "AdmissionDt" in row:
        row.update(AdmissionDt=start, DischargeDt=end, DiagnosisGroupCode="001")
    return row


def tables(spark: SparkSession) -> dict:
    bene = [
        _bene("B1", "1943-01-01", None, 1, 36000, 60),
        _bene("B2", "1936-09-01", "2009-12-01", 2, 0, 100),
        _bene("B3", "1950-06-10", "2009-06-01", 1, 0, 0),
    ]
    inp = [
        _claim(RAW_INPATIENT, "K1", "B1", "PRV00001", "2009-04-12", "2009-04-18", 26000, 1068, ("PHY1", "PHY2", None)),
        _claim(RAW_INPATIENT, "K2", "B1", "PRV00001", "2009-05-01", "2009-05-02", None, 0, ("PHY1", None, None)),
    ]
    out = [
        _claim(RAW_OUTPATIENT, "K3", "B1", "PRV00001", "2008-12-30", "2009-01-01", 60, 0, ("PHY1", None, None)),
        _claim(RAW_OUTPATIENT, "K4", "B2", "PRV00001", "2009-07-01", "2009-07-01", 40, 10, ("PHY2", None, None)),
        _claim(RAW_OUTPATIENT, "K5", "B2", "PRV00002", "2009-02-30", "2009-03-01", 60, None, (None, None, None)),
        _claim(RAW_OUTPATIENT, "K6", "B3", "PRV00003", "2010-01-02", "2010-01-02", 30, 0, ("PHY3", "PHY3", "PHY3")),
        _claim(RAW_OUTPATIENT, "K7", "B9", "PRV00001", "2009-01-01", "2009-01-01", 10, 0, ("PHY1", None, None)),
        _claim(RAW_OUTPATIENT, "K8", "B1", "PRV00009", "2009-01-01", "2009-01-01", 10, 0, ("PHY1", None, None)),
    ]
    labels = [{"Provider": "PRV00001", "PotentialFraud": "Yes"}, {"Provider": "PRV00002", "PotentialFraud": " no"},
              {"Provider": "PRV00003", "PotentialFraud": "No"}, {"Provider": "PRV00004", "PotentialFraud": "No"}]

    def df(rows, schema):
        names = [n for n, _ in schema]
        return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], struct_of(schema))

    return {
        "beneficiary": df(bene, RAW_BENEFICIARY),
        "inpatient": df(inp, RAW_INPATIENT),
        "outpatient": df(out, RAW_OUTPATIENT),
        "provider_labels": df(labels, RAW_LABELS),
    }


def write_folder(spark: SparkSession, folder: str) -> str:
    """Writes the tables as ``<name>.parquet`` folders under ``folder``."""
    for name, d in tables(spark).items():
        d.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
