"""Cross-validation of the churn model's regularisation, all models in one pass per step.

A model for every candidate and fold is fitted by Newton's method. Each step reads the users
once, for all models together: tasks add up gradients and curvatures, whose size depends on
the number of features alone, and only their sums reach the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window, functions as F

from pipeworks.functions.shipping import ship_with_tasks
from pipeworks.operators.churn import auc_and_accuracy_by
from pipeworks.operators.churn_model import churn_pipeline, model_input

STEPS = 60
CLOSE_ENOUGH = 1e-8


@dataclass
class FoldModel:
    """Logistic regression on standardised inputs, fitted on every fold but ``fold``."""

    c: float
    fold: int
    weights: np.ndarray
    step: np.ndarray = field(default=None)
    loss: float = np.inf
    done: bool = False


@dataclass
class FoldModels:
    center: np.ndarray
    scale: np.ndarray
    models: list[FoldModel]


def encode_users(features: DataFrame, categoricals: Sequence[str], numerics: Sequence[str], label: str,
                 folds: int) -> DataFrame:
    """The model's inputs per user as an array ``x``, with the label and the user's fold."""
    data = model_input(features, numerics)
    encoder = Pipeline(stages=churn_pipeline(categoricals, numerics, label, 1).getStages()[:-1])
    return encoder.fit(data).transform(data).select(
        "user_id", F.pmod("user_id", F.lit(folds)).cast("int").alias("fold"),
        (F.col(label) == 1).cast("int").alias("label"), vector_to_array("features").alias("x"))


def _inputs(batch: pd.DataFrame, center: np.ndarray, scale: np.ndarray) -> np.ndarray:
    x = (np.stack(batch["x"].to_numpy()) - center) / scale
    return np.hstack([x, np.ones((len(x), 1))])


def _probability(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):  # far below zero the exponential overflows, which rightly gives 0
        return 1 / (1 + np.exp(-margin))


def _sums(users: DataFrame, fitted: FoldModels, active: list[int]) -> dict[int, np.ndarray]:
    """Per model its log-loss, gradient and curvature, summed over the users it learns from."""
    center, scale = fitted.center, fitted.scale
    models = [(m, fitted.models[m].fold, fitted.models[m].weights) for m in active]
    width = len(center) + 1

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {m: np.zeros(1 + width + width * width) for m, _, _ in models}
        for batch in batches:
            x, y, fold = _inputs(batch, center, scale), batch["label"].to_numpy(), batch["fold"].to_numpy()
            for m, held_out, weights in models:
                learn = fold != held_out
                z, known, margin = x[learn], y[learn], x[learn] @ weights
                p = _probability(margin)
                loss = np.logaddexp(0, margin).sum() - margin @ known
                curve = (z * (p * (1 - p))[:, None]).T @ z
                totals[m] += np.concatenate([[loss], z.T @ (p - known), curve.ravel()])
        yield pd.DataFrame({"model": list(totals), "sums": [t.tolist() for t in totals.values()]})

    parts = users.select("x", "label", "fold").mapInPandas(add_up, "model INT, sums ARRAY<DOUBLE>")
    cells = parts.select("model", F.posexplode("sums")).groupBy("model", "pos").agg(F.sum("col").alias("total"))
    rows = cells.groupBy("model").agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("cells"))
    return {r["model"]: np.array([c["total"] for c in r["cells"]]) for r in rows.collect()}


def fit_all_folds(users: DataFrame, candidates: Sequence[float], folds: int) -> FoldModels:
    """Minimise mean log-loss + |w|² / (2·c·n) for every candidate c and held-out fold.

    The penalty applies to the weights of the inputs as they are; standardising them only
    steadies the steps. A step that doesn't lower the loss is halved. Folds whose other users
    share one label get a model that always answers with that label.
    """
    width = len(users.first()["x"])
    moments = users.agg(*[f(F.col("x")[i]) for i in range(width) for f in (F.avg, F.stddev_pop)]).first()
    center, scale = np.array(moments[0::2]), np.array(moments[1::2])
    scale[scale == 0] = 1.0
    counts = {r["fold"]: (r["n"], r["ones"]) for r in
              users.groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("ones")).collect()}
    fitted = FoldModels(center, scale, [FoldModel(c, f, np.zeros(width + 1)) for c in candidates for f in range(folds)])
    learned_from = {}
    for m in fitted.models:
        n, ones = (sum(v[i] for f, v in counts.items() if f != m.fold) for i in (0, 1))
        learned_from[m.fold] = n
        if ones in (0, n):
            m.weights[-1], m.done = (np.inf if ones else -np.inf), True
    for _ in range(STEPS):
        active = [i for i, m in enumerate(fitted.models) if not m.done]
        if not active:
            break
        for i, sums in _sums(users, fitted, active).items():
            m = fitted.models[i]
            penalty = np.append(1 / (m.c * scale ** 2), 0.0)
            _advance(m, sums, penalty, learned_from[m.fold])
    return fitted


def _advance(m: FoldModel, sums: np.ndarray, penalty: np.ndarray, n: int) -> None:
    width = len(m.weights)
    loss = sums[0] + 0.5 * penalty @ m.weights ** 2
    if loss > m.loss + 1e-9 * abs(m.loss):
        m.step = m.step / 2
        m.weights = m.weights - m.step
        return
    gradient = sums[1:1 + width] + penalty * m.weights
    curve = sums[1 + width:].reshape(width, width) + np.diag(penalty)
    m.loss, m.step = loss, -np.linalg.lstsq(curve, gradient, rcond=None)[0]
    m.done = -gradient @ m.step <= CLOSE_ENOUGH * n
    m.weights = m.weights + m.step


def held_out_scores(users: DataFrame, fitted: FoldModels) -> DataFrame:
    """Each user's probability per candidate, from the model that didn't learn from them."""
    center, scale, models = fitted.center, fitted.scale, fitted.models

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, fold = _inputs(batch, center, scale), batch["fold"].to_numpy()
            for m in models:
                mine = fold == m.fold
                known = np.isfinite(m.weights[-1])
                margin = x[mine] @ m.weights if known else np.full(mine.sum(), m.weights[-1])
                yield pd.DataFrame({"c": m.c, "fold": m.fold, "label": batch["label"].to_numpy()[mine],
                                    "churn_risk": _probability(margin)})

    return users.select("x", "label", "fold").mapInPandas(score, "c DOUBLE, fold INT, label INT, churn_risk DOUBLE")


def selection_report(scores: DataFrame) -> DataFrame:
    """Per candidate the mean AUC of its folds and the accuracy over all users; the best AUC is selected."""
    grouped = scores.withColumn("model", F.struct("c", "fold"))
    folds = auc_and_accuracy_by(grouped, "model", "label", "churn_risk")
    rows = folds.groupBy(F.col("model.c").alias("c")).agg(
        F.sum("n").alias("users"), F.sum("positives").cast("bigint").alias("churners"), F.avg("auc").alias("auc"),
        F.try_divide(F.sum(F.col("accuracy") * F.col("n")), F.sum("n")).alias("accuracy"))
    # One row per candidate, so one task can rank them.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("auc"), "c"))
    return rows.withColumn("selected", rank == 1)


ship_with_tasks(sys.modules[__name__])
