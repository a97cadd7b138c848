"""The searches on tiny grids: rows, best flags, resumption, refits."""

from __future__ import annotations

from claimguard.plans import tuning
from claimguard.sources.parquet import path_exists
from claimguard.plans.claims import MERGE_INPUTS, input_dir


def test_holdout_grid_marks_first_best_and_resumes(spark, sf001):
    grid = dict(max_depth=[2, 3], learning_rate=[0.1], row_sample=[1.0], feature_sample=[1.0])
    first = tuning.grid_search_holdout(spark, sf001, grid=grid, rounds=3, parallelism=2).collect()
    assert [r.trial for r in first] == [1, 2] and sum(r.best for r in first) == 1
    best = max(first, key=lambda r: (r.auc, -r.trial))
    assert next(r for r in first if r.best).trial == best.trial
    again = tuning.grid_search_holdout(spark, sf001, grid=grid, rounds=3, parallelism=2).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in first]
    import json
    path = input_dir(spark, "grid_search_holdout", sf001, MERGE_INPUTS, json.dumps(grid, sort_keys=True), "3")
    assert path_exists(spark, f"{path}/best_model")


def test_cv_grid_averages_folds(spark, sf001):
    grid = dict(rounds=[2], max_depth=[2], learning_rate=[0.1, 0.3], row_sample=[1.0], feature_sample=[1.0])
    rows = tuning.grid_search_cv(spark, sf001, grid=grid, parallelism=4).collect()
    assert len(rows) == 2 and sum(r.best for r in rows) == 1
    assert all(0.0 <= r.mean_recall <= 1.0 for r in rows)


def test_a_long_fit_holds_the_shorter_one(spark, sf001):
    grid = lambda *rounds: dict(rounds=list(rounds), max_depth=[2], learning_rate=[0.05], row_sample=[0.8], feature_sample=[0.8])
    both = tuning.grid_search_cv(spark, sf001, grid=grid(2, 6)).collect()
    assert [[r.mean_recall for r in tuning.grid_search_cv(spark, sf001, grid=grid(n)).collect()] for n in (2, 6)] == [[r.mean_recall] for r in both]


def test_budgeted_search_draws_are_stable(spark, sf001):
    assert tuning.draw_trials(5) == tuning.draw_trials(5)
    assert tuning.draw_trials(3) == tuning.draw_trials(5)[:3]
    for t in tuning.draw_trials(50):
        assert 3 <= t["max_depth"] <= 10 and 0.01 <= t["learning_rate"] <= 0.3
        assert 0.5 <= t["row_sample"] <= 1.0 and 0.5 <= t["feature_sample"] <= 1.0
        assert t["pos_weight"] in (5.0, 10.0, 15.0, 20.0)
    rows = tuning.budgeted_search(spark, sf001, n_trials=2, rounds=2, parallelism=2).collect()
    assert [r.trial for r in rows] == [0, 1] and sum(r.best for r in rows) == 1
    more = tuning.budgeted_search(spark, sf001, n_trials=3, rounds=2).collect()
    assert [r.asDict() | {"best": None} for r in more[:2]] == [r.asDict() | {"best": None} for r in rows] and len(more) == 3
