"""Round trips through CSV and the keyed claims table, and streaming restarts."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest
from pyspark.sql import types as T

from claimguard.operators.upsert import KeyedClaimsTable
from claimguard.plans import delivery
from claimguard.plans.claims import merged_claims_table
from claimguard.sources.csv import csv_multifile_scan, csv_sink, csv_typed_scan, read_csv_text
from claimguard.sources.tables import read_raw
from claimguard.streaming import claims_stream as cs
from claimguard.schemas import RAW_INPATIENT, RAW_OUTPATIENT, struct_of


def test_csv_round_trip_keeps_text_and_nulls(spark, tmp_path):
    df = spark.createDataFrame(
        [("0066", " V58 ", 12000.0, dt.date(2009, 1, 2), None), ("E880.1", None, None, None, 3),
         ('a "b",\\\r\nc', "é\nd", 0.1, None, None)],
        "code string, other string, amount double, day date, n int",
    )
    out = str(tmp_path / "csv")
    csv_sink(df.repartition(2), out)
    back = read_csv_text(spark, out).collect()
    assert sorted((r.code, r.other, r.amount, r.day) for r in back) == [
        ("0066", " V58 ", "12000.0", "2009-01-02"), ("E880.1", None, None, None), ('a "b",\\\r\nc', "é\nd", "0.1", None)]
    typed = csv_typed_scan(spark, out, {"amount": T.DoubleType()}, dates=["day"])
    assert {r.code: r.amount for r in typed.collect()} == {"0066": 12000.0, "E880.1": None, 'a "b",\\\r\nc': 0.1}


def test_csv_unknown_format_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError):
        csv_sink(spark.range(1), str(tmp_path / "x"), fmt="xlsx")


RECS = "ClaimID string, received_at timestamp, amount double"


def test_upsert_keeps_newest_and_is_idempotent(spark, tmp_path):
    t = KeyedClaimsTable(spark, str(tmp_path / "claims"))
    t0, t1 = dt.datetime(2009, 1, 1), dt.datetime(2009, 6, 1)
    b1 = spark.createDataFrame([("C1", t0, 10.0), ("C2", t0, 5.0), ("C2", t0, 5.0)], RECS)
    b2 = spark.createDataFrame([("C1", t1, 12.0)], RECS)
    t.upsert(b2, "b")
    t.upsert(b1, "a")
    t.upsert(b1, "a")
    cur = {r.ClaimID: (r.amount, r.versions) for r in t.current().collect()}
    assert cur == {"C1": (12.0, 2), "C2": (5.0, 1)}


def _write_batch(spark, folder, rows, schema):
    names = [n for n, _ in schema]
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], struct_of(schema)).coalesce(1) \
        .write.mode("append").parquet(folder)


def test_stream_restart_counts_every_record_once(spark, tmp_path):
    inp, outp = str(tmp_path / "in"), str(tmp_path / "out")
    ts = dt.datetime(2009, 5, 1, 10, 0)
    r1 = {"ClaimID": "C1", "Provider": "PRV00001", "ClaimEndDt": "2009-01-01", "received_at": ts,
          "InscClaimAmtReimbursed": 10.0, "BeneID": "B1", "ClaimStartDt": "2009-01-01"}
    r2 = {**r1, "ClaimID": "C2", "ClaimEndDt": "2009-13-01"}
    _write_batch(spark, inp, [], RAW_INPATIENT)
    _write_batch(spark, outp, [r1], RAW_OUTPATIENT)
    base = str(tmp_path / "job")
    stream = cs.claim_record_stream(spark, (inp, None), (outp, None))
    cs.arrival_monitor(spark, stream, f"{base}/days", f"{base}/cp")
    _write_batch(spark, outp, [r2, {**r1, "received_at": ts + dt.timedelta(hours=1)}], RAW_OUTPATIENT)
    stream = cs.claim_record_stream(spark, (inp, None), (outp, None))
    cs.arrival_monitor(spark, stream, f"{base}/days", f"{base}/cp")
    cs.arrival_monitor(spark, cs.claim_record_stream(spark, (inp, None), (outp, None)), f"{base}/days", f"{base}/cp")
    day = cs.latest_batch_table(spark, f"{base}/days").collect()
    assert [(r.day, r.records, r.late_records, r.bad_end_dates) for r in day] == [(dt.date(2009, 5, 1), 3, 2, 1)]


def test_stream_ingest_newest_version_wins(spark, tmp_path):
    inp, outp = str(tmp_path / "in"), str(tmp_path / "out")
    t0 = dt.datetime(2009, 2, 1)
    old = {"ClaimID": "C1", "Provider": "PRV00001", "ClaimStartDt": "2009-01-01", "ClaimEndDt": "2009-01-03",
           "InscClaimAmtReimbursed": 10.0, "BeneID": "B1", "received_at": t0}
    _write_batch(spark, outp, [{**old, "received_at": t0 + dt.timedelta(days=365), "InscClaimAmtReimbursed": 15.0}],
                 RAW_OUTPATIENT)
    _write_batch(spark, inp, [{**old, "ClaimID": "C9", "Provider": None, "AdmissionDt": "2009-01-01"}], RAW_INPATIENT)
    base = str(tmp_path / "job")
    cs.ingest(spark, cs.claim_record_stream(spark, (inp, None), (outp, None)), f"{base}/t", f"{base}/cp")
    _write_batch(spark, outp, [old], RAW_OUTPATIENT)
    table, _ = cs.ingest(spark, cs.claim_record_stream(spark, (inp, None), (outp, None)), f"{base}/t", f"{base}/cp")
    rows = cs.usable_claims(table.current(with_versions=False)).collect()
    assert [(r.ClaimID, r.InscClaimAmtReimbursed, r.ClaimDuration) for r in rows] == [("C1", 15.0, 2)]


def test_incremental_totals_replace_corrections_across_restarts(spark, tmp_path):
    inp, outp = str(tmp_path / "in"), str(tmp_path / "out")
    t0 = dt.datetime(2009, 3, 1)
    v1 = {"ClaimID": "C1", "Provider": "PRV00001", "ClaimStartDt": "2009-01-01", "ClaimEndDt": "2009-01-02",
          "InscClaimAmtReimbursed": 10.0, "BeneID": "B1", "received_at": t0}
    other = {**v1, "ClaimID": "C2", "InscClaimAmtReimbursed": None, "received_at": t0 + dt.timedelta(days=1)}
    _write_batch(spark, inp, [], RAW_INPATIENT)
    _write_batch(spark, outp, [v1, v1], RAW_OUTPATIENT)
    base = str(tmp_path / "job")

    def run():
        s = cs.claim_record_stream(spark, (inp, None), (outp, None))
        cs.maintain_provider_totals(spark, s, base, f"{base}/cp", compact_every=2)
        return {r.Provider: (r.claims, r.inpatient_claims, r.reimbursed, r.last_received_at)
                for r in cs.current_provider_totals(spark, base).collect()}

    assert run() == {"PRV00001": (1, 0, 10.0, t0)}
    late = t0 + dt.timedelta(days=365)
    _write_batch(spark, outp, [{**v1, "InscClaimAmtReimbursed": 15.0, "received_at": late}, other], RAW_OUTPATIENT)
    assert run() == {"PRV00001": (2, 0, 15.0, late)}
    _write_batch(spark, outp, [v1], RAW_OUTPATIENT)
    assert run() == {"PRV00001": (2, 0, 15.0, late)}
    moved = late + dt.timedelta(days=1)
    _write_batch(spark, outp, [{**v1, "Provider": "PRV00002", "received_at": moved}], RAW_OUTPATIENT)
    assert run() == {"PRV00001": (1, 0, 0.0, other["received_at"]), "PRV00002": (1, 0, 10.0, moved)}


def test_changes_of_a_batch_of_claims(spark):
    """Made-up claims: new, corrected, moved to another provider, arriving late, and not in the batch."""
    old = [("C2", (1, "P1", True, 5.0)), ("C2", (2, "P1", True, 6.0)), ("C3", (1, "P1", False, None)), ("C4", (9, "P2", False, 1.0)), ("C5", (1, "P2", False, 1.0))]
    new = [("C1", (3, "P1", False, 2.0)), ("C2", (3, "P1", True, 7.0)), ("C3", (3, None, False, 4.0)), ("C4", (3, "P2", False, 8.0))]
    before, batch = (spark.createDataFrame(rows, cs._CLAIM) for rows in (old, new))
    got = cs.claim_changes(batch, before).collect()
    assert {(r.Provider, r.inpatient, r.amount, r["at"], r.sign) for r in got} == {
        ("P1", False, 2.0, 3, 1), ("P1", True, 6.0, 2, -1), ("P1", True, 7.0, 3, 1), ("P1", False, None, 1, -1), (None, False, 4.0, 3, 1)}
    assert len(got) == 5


def test_compaction_keeps_newest_and_version_counts(spark, tmp_path):
    t = KeyedClaimsTable(spark, str(tmp_path / "claims"))
    t0, t1, t2 = dt.datetime(2009, 1, 1), dt.datetime(2009, 6, 1), dt.datetime(2010, 1, 1)
    t.upsert(spark.createDataFrame([("C1", t0, 10.0), ("C2", t0, 5.0)], RECS), "a")
    t.upsert(spark.createDataFrame([("C1", t1, 12.0)], RECS), "b")
    before = sorted(map(tuple, t.current().collect()))
    t.compact()
    assert sorted(map(tuple, t.current().collect())) == before
    t.upsert(spark.createDataFrame([("C1", t1, 12.0), ("C2", t2, 6.0), ("C3", t0, 1.0)], RECS), "c")
    t.upsert(spark.createDataFrame([("C1", t0, 10.0)], RECS), "a")
    cur = {r.ClaimID: (r.amount, r.versions) for r in t.current().collect()}
    assert cur == {"C1": (12.0, 2), "C2": (6.0, 2), "C3": (1.0, 1)}
    t.compact()
    assert {r.ClaimID: (r.amount, r.versions) for r in t.current().collect()} == cur


def test_streaming_jobs_read_files_and_folders_alike(spark, sf0001, tmp_path):
    import shutil
    from claimguard.plans import streaming_jobs as jobs

    for name in ("inpatient", "outpatient"):
        (tmp_path / "parts").mkdir(exist_ok=True)
        (tmp_path / "files").mkdir(exist_ok=True)
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path / "files")
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / "parts" / f"{name}.parquet"))
    for job in (jobs.streaming_claims_ingest, jobs.streaming_provider_totals, jobs.streaming_late_claims):
        results = [sorted(map(str, job(spark, str(tmp_path / layout)).collect())) for layout in ("files", "parts", "parts")]
        assert results[0] and results[0] == results[1] == results[2]
        (tmp_path / "nothing").mkdir(exist_ok=True)
        assert job(spark, str(tmp_path / "nothing")).count() == 0


def test_compressed_deliveries(spark, tmp_path):
    """Plain and compressed files are read together; a compressed file without any text is skipped."""
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "name string, n int")
    csv_sink(rows.filter("n = 1"), str(tmp_path / "in"))
    csv_sink(rows.filter("n = 2").select("n", "name"), str(tmp_path / "in"), mode="append", compression="gzip")
    (tmp_path / "in" / "empty.csv.gz").write_bytes(gzip.compress(b""))
    read = csv_multifile_scan(spark, str(tmp_path / "in"), {"n": T.IntegerType()})
    assert sorted((r.name, r.n) for r in read.collect()) == [("a", 1), ("b", 2)]


def test_csv_stages_are_compressed(spark, sf001, tmp_path):
    for name in delivery.CLEANERS:
        csv_sink(read_raw(spark, sf001, name), str(tmp_path / "in" / name))
    merged = delivery.csv_to_merged_claims(spark, str(tmp_path / "in"), str(tmp_path / "stages"))
    assert merged.count() == merged_claims_table(spark, sf001).count() > 0
    for name in delivery.CLEANERS:
        files = [f.name for f in (tmp_path / "stages" / name).glob("part-*")]
        assert files and all(f.endswith(".csv.gz") for f in files)
