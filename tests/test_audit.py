"""Overlapping stays and feature drift against pairwise counts on small tables."""

from __future__ import annotations

import random

from claimguard.plans.audit import overlapping_stays
from claimguard.plans.modeling import feature_drift


def test_overlaps_match_pairwise_counts(spark):
    rng = random.Random(4)
    stays = []
    for i in range(200):
        start = rng.randint(0, 12)
        stays.append((f"C{i}", rng.choice("PQR"), rng.choice("XYZ"), start, start + rng.choice([0, 0, 1, 2, 5])))
    got = {r.ClaimID: r.others for r in overlapping_stays(
        spark.createDataFrame(stays, "ClaimID string, Provider string, BeneID string, admitted int, discharged int")).collect()}
    assert got == {a[0]: sum(a[2] == b[2] and a[1] != b[1] and a[3] < b[4] and b[3] < a[4] for b in stays) for a in stays}


def test_drift_distance(spark):
    a = spark.createDataFrame([(1.0, 1.0, None), (2.0, 1.0, None), (None, 1.0, None)], "x double, y double, z double")
    b = spark.createDataFrame([(2.0, 5.0, 1.0), (3.0, 6.0, 1.0)], "x double, y double, z double")
    got = {r.feature: (r.train_values, r.scored_values, r.train_mean, r.scored_mean, r.distance) for r in feature_drift(a, b, ["x", "y", "z"]).collect()}
    assert got == {"x": (2, 2, 1.5, 2.5, 0.5), "y": (3, 2, 1.0, 5.5, 1.0), "z": (0, 2, None, 1.0, None)}
