"""Claims through time: hand-sized cases that the ordinary tables may lack."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from claimguard.operators import history, stays

STAY = "ClaimID string, BeneID string, Provider string, AdmissionDt date, DischargeDt date, InscClaimAmtReimbursed double"


def day(n: int) -> dt.date:
    return dt.date(2009, 1, 1) + dt.timedelta(days=n)


def test_episodes(spark):
    # Made up: a long stay with a short one inside, a transfer on the day of discharge,
    # a readmission after 30 days, a new episode after 31, and stays without usable days.
    rows = [("a", "x", "P1", 0, 20), ("b", "x", "P2", 2, 3), ("c", "x", "P1", 20, 25), ("d", "x", "P1", 55, 56), ("e", "x", "P3", 87, 88),
            ("f", "x", "P3", 90, 89), ("g", "y", None, None, 5), ("h", "y", None, 4, 4)]
    df = spark.createDataFrame([(c, b, p, None if s is None else day(s), day(e), 10.0) for c, b, p, s, e in rows], STAY)
    got = {(r.BeneID, r.episode_start): (r.episode_end, r.stays, r.providers, r.readmissions, r.reimbursed) for r in stays.care_episodes(df).collect()}
    assert got == {("x", day(0)): (day(56), 4, 2, 1, 40.0), ("x", day(87)): (day(88), 1, 1, 0, 10.0), ("y", day(4)): (day(4), 1, 0, 0, 10.0)}


def test_inside_stays_equals_pairing_all(spark):
    rng = random.Random(3)
    beds = [(f"s{i}", rng.choice("xy"), rng.choice(["P1", "P2", None]), s := rng.randrange(200), s + rng.choice([0, 1, 2, 5, 90])) for i in range(60)]
    claims = [(f"c{i}", rng.choice("xy"), rng.choice(["P1", "P2", None]), s := rng.randrange(250), s + rng.choice([-1, 0, 0, 3, 40])) for i in range(120)]
    stay_df = spark.createDataFrame([(c, b, p, day(s), day(e), 1.0) for c, b, p, s, e in beds], STAY)
    claim_df = spark.createDataFrame([(c, b, p, day(s), day(e)) for c, b, p, s, e in claims], "ClaimID string, BeneID string, Provider string, ClaimStartDt date, ClaimEndDt date")
    want = {(c[0], s[0]) for c, s in itertools.product(claims, beds) if c[1] == s[1] and c[2] and s[2] and c[2] != s[2] and s[3] < c[3] <= c[4] < s[4]}
    got = [(r.ClaimID, r.stay_ClaimID) for r in stays.inside_stays(claim_df, stay_df).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_totals_follow_corrections(spark):
    at = lambda month, d: dt.datetime(2009, month, d, tzinfo=dt.timezone.utc)
    rows = [("out", "c1", at(1, 5), "P1", "x", 10.0), ("out", "c1", at(1, 5), "P1", "x", 10.0),  # made up: a copy
            ("out", "c1", at(3, 1), "P2", "x", 0.1),  # corrected at the first moment of March: known from April on
            ("in", "c2", at(1, 6), "P1", "x", 0.2), ("out", "c3", at(2, 2), "P1", None, None)]
    records = spark.createDataFrame(rows, "kind string, ClaimID string, received_at timestamp, Provider string, BeneID string, InscClaimAmtReimbursed double")
    months = [f"2009-0{m}-01" for m in range(1, 5)]
    got = {(r.as_of.month, r.Provider): tuple(r)[2:] for r in history.totals_as_known(records, months).collect()}
    assert got == {(2, "P1"): (2, 1, 1, 10.2), (3, "P1"): (3, 1, 1, 10.2), (4, "P1"): (2, 1, 1, 0.2), (4, "P2"): (1, 0, 1, 0.1)}


def test_moved_nulls_are_changes_and_swapping_swaps(spark):
    at = lambda month: dt.datetime(2009, month, 5, tzinfo=dt.timezone.utc)
    rows = [("k1", at(1), "v", None), ("k1", at(3), None, "v"), ("k2", at(1), "v", None), ("k2", at(3), "v", None), ("k3", at(3), "v", "w"), ("k4", at(1), "v", "w")]
    records = spark.createDataFrame(rows, "ClaimID string, received_at timestamp, b string, a string")
    early, late = ("2009-01-01", "2009-02-01"), ("2009-02-01", "2009-04-01")
    got = {r.ClaimID: (r.change, r.changed_columns) for r in history.delivery_differences(records, early, late).collect()}
    assert got == {"k1": ("changed", ["a", "b"]), "k3": ("added", []), "k4": ("removed", [])}
    back = {r.ClaimID: r.change for r in history.delivery_differences(records, late, early).collect()}
    assert back == {"k1": "changed", "k3": "removed", "k4": "added"}
    assert history.delivery_differences(records, early, early).filter(F.lit(True)).count() == 0
