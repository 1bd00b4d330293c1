"""Cross-validated regularisation: every fold's model is at its optimum and only sees other folds."""

import json
import random

import numpy as np
import pytest

from pipeworks.operators import churn_selection as S

FOLDS = 3


def _users(spark, rows):
    return spark.createDataFrame([(i, i % FOLDS, y, x) for i, (y, x) in enumerate(rows)],
                                 "user_id long, fold int, label int, x array<double>")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    found = []
    for _ in range(150):
        x = [rng.gauss(0, 1), rng.gauss(500, 200), float(rng.random() < 0.3), 7.0]
        found.append((int(rng.random() < 1 / (1 + np.exp(-x[0] - x[2] + 1))), x))
    return found


def test_models_are_optimal_and_score_only_other_folds(spark, rows):
    users = _users(spark, rows)
    fitted = S.fit_all_folds(users, [0.1, 10.0], FOLDS)
    want = []
    for m in fitted.models:
        known = np.array([y for i, (y, _) in enumerate(rows) if i % FOLDS != m.fold])
        x = np.array([x for i, (_, x) in enumerate(rows) if i % FOLDS != m.fold])
        w = m.weights[:-1] / fitted.scale
        b = m.weights[-1] - w @ fitted.center
        p = 1 / (1 + np.exp(-(x @ w + b)))
        # The objective is convex, so a gradient of zero is its one minimum.
        assert np.abs((x.T @ (p - known) + w / m.c) / fitted.scale).max() < 1e-3 * len(x)
        assert abs((p - known).sum()) < 1e-3 * len(x)
        want += [(m.c, m.fold, y, round(float(1 / (1 + np.exp(-(np.array(v) @ w + b)))), 6))
                 for i, (y, v) in enumerate(rows) if i % FOLDS == m.fold]
    scores = S.held_out_scores(users, fitted)
    got = [(r.c, r.fold, r.label, round(r.churn_risk, 6)) for r in scores.collect()]
    assert sorted(got) == sorted(want)

    report = {r.c: r for r in S.selection_report(scores).collect()}
    for c, row in report.items():
        aucs = []
        for fold in range(FOLDS):
            ones, zeros = ([s for cc, f, y, s in want if (cc, f, y) == (c, fold, label)] for label in (1, 0))
            aucs.append(np.mean([(a > b) + 0.5 * (a == b) for a in ones for b in zeros]))
        assert row.auc == pytest.approx(np.mean(aucs), abs=1e-3)
        assert row.accuracy == pytest.approx(np.mean([(s >= 0.5) == (y == 1) for cc, _, y, s in want if cc == c]))
        assert (row.users, row.churners) == (len(rows), sum(y for y, _ in rows))
    assert [c for c, r in report.items() if r.selected] == [max(report, key=lambda c: (report[c].auc, -c))]


def test_folds_that_know_one_label_answer_with_it(spark):
    users = _users(spark, [(int(i % FOLDS == 0), [float(i)]) for i in range(12)])
    scores = S.held_out_scores(users, S.fit_all_folds(users, [1.0], FOLDS))
    assert {r.churn_risk for r in scores.where("fold = 0").collect()} == {0.0}
    (row,) = S.selection_report(scores).collect()
    assert row.auc is None and row.selected
