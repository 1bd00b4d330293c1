"""Payment anomaly scoring: one-hot encoding, an isolation forest, batch-relative alerts.

The forest follows Liu, Ting and Zhou (2008): each tree isolates a sample of
ψ = min(256, n) rows with random splits on features that vary in the node, to depth
ceil(log2 ψ); a row's path length is its depth plus c(leaf size). Rows are carried as
category slot ids and the amount, never as dense one-hot vectors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from pipeworks.operators.ranking import running_totals, sorted_position
from pipeworks.operators.timeline import HOUR, trailing_sums

CATEGORY_COLUMNS = ["merchant_id", "country", "payment_method", "device"]
AMOUNT = "amount_usd"
NODE_SCHEMA = ("tree_id INT, node_id INT, feature INT, threshold DOUBLE, left_child INT, "
               "right_child INT, size INT, depth INT")
EULER_GAMMA = 0.5772156649015329


def category_slots(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> tuple[DataFrame, int]:
    """(column, value, slot) for every distinct non-null value, in column order, each
    column's values in code-point order; returns the table and the number of slots."""
    values = None
    for i, c in enumerate(cols):
        v = df.select(F.lit(i).alias("col_pos"), F.lit(c).alias("column"), F.col(c).alias("value")) \
            .where(F.col("value").isNotNull()).distinct()
        values = v if values is None else values.unionByName(v)
    ranked = sorted_position(values, ["col_pos", "value"], "slot")
    return ranked.select("column", "value", F.col("slot").cast("int").alias("slot")), ranked.count()


def attach_slots(df: DataFrame, slots: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Add ``slots`` = array of each category's slot id (NULL for a NULL or unseen value)."""
    out = df
    for c in cols:
        lookup = slots.where(F.col("column") == c).select(F.col("value").alias(c), F.col("slot").alias(f"_slot_{c}"))
        out = out.join(lookup, c, "left")
    return out.withColumn("slots", F.array(*[F.col(f"_slot_{c}") for c in cols])) \
        .drop(*[f"_slot_{c}" for c in cols])


def dense_features(with_slots: DataFrame, n_slots: int) -> DataFrame:
    """``features`` = one-hot slots followed by the raw amount."""
    hot = F.transform(F.sequence(F.lit(0), F.lit(n_slots - 1)),
                      lambda i: F.when(F.array_contains(F.col("slots"), i), F.lit(1.0)).otherwise(F.lit(0.0)))
    if n_slots == 0:
        hot = F.array().cast("array<double>")
    return with_slots.withColumn("features", F.concat(hot, F.array(F.col(AMOUNT).cast("double"))))


# --- the forest ----------------------------------------------------------------------

def c_factor(n):
    """Average path length of an unsuccessful search in a binary search tree of n items."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _fit_tree(tree_id: int, slots: np.ndarray, amount: np.ndarray, amount_feature: int,
              max_depth: int, rng: np.random.Generator) -> list[tuple]:
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append([tree_id, node_id, -1, 0.0, -1, -1, int(len(idx)), depth])
        if depth >= max_depth or len(idx) <= 1:
            return node_id
        present = slots[idx]
        vals, counts = np.unique(present[present >= 0], return_counts=True)
        candidates = list(vals[counts < len(idx)])
        a = amount[idx]
        if a.min() < a.max():
            candidates.append(amount_feature)
        if not candidates:
            return node_id
        feat = int(candidates[rng.integers(len(candidates))])
        if feat == amount_feature:
            thr = float(rng.uniform(a.min(), a.max()))
            go_left = a <= thr
        else:
            thr = float(rng.uniform(0.0, 1.0))
            go_left = ~(present == feat).any(axis=1)
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node_id][2:6] = [feat, thr, left, right]
        return node_id

    build(np.arange(len(amount)), 0)
    return [tuple(n) for n in nodes]


def forest_trainer(psi: int, amount_feature: int, seed: int):
    """Grouped-map function: one tree from the candidate rows of one tree id."""
    max_depth = int(math.ceil(math.log2(max(psi, 2))))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        sample = pdf.sort_values(["_key", "txn_id"]).head(psi)
        slots = np.array([[-1 if v is None or (isinstance(v, float) and np.isnan(v)) else int(v) for v in s]
                          for s in sample["slots"]], dtype=np.int64).reshape(len(sample), -1)
        rng = np.random.default_rng([seed, tree_id])
        rows = _fit_tree(tree_id, slots, sample[AMOUNT].to_numpy(float), amount_feature, max_depth, rng)
        return pd.DataFrame(rows, columns=["tree_id", "node_id", "feature", "threshold", "left_child",
                                           "right_child", "size", "depth"])

    return fit


def train_isolation_forest(rows: DataFrame, n_rows: int, n_slots: int, trees: int = 300,
                           sample_size: int = 256, seed: int = 42) -> DataFrame:
    """Fit the forest; returns its node table.

    Every row of the table is in every tree's draw with probability 2ψ / n, independently
    and by a seeded hash of its id; each tree's sample is the ψ drawn rows with the smallest
    second hash. One hash decides whether any tree draws a row, and which is the first, so
    a row that none draws costs one comparison.
    """
    psi = min(sample_size, n_rows)
    share = min(1 - 1e-9, 2.0 * psi / max(1, n_rows))
    missed = math.log1p(-share)

    def uniform(*keys) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(2.0**53)

    row = uniform(F.lit(seed), "txn_id")
    first = F.floor(F.ln(1 - row) / missed).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)),
                      lambda t: (t == first) | ((t > first) & (uniform(F.lit(seed), t, "txn_id") < share)))
    pairs = (rows.where(row < -math.expm1(trees * missed))
             .select("txn_id", "slots", AMOUNT, F.explode(others).alias("tree_id"))
             .withColumn("_key", F.xxhash64(F.lit(seed + 1), F.col("tree_id"), F.col("txn_id"))))
    return pairs.groupBy("tree_id").applyInPandas(forest_trainer(psi, n_slots, seed), NODE_SCHEMA)


def forest_scorer(nodes: pd.DataFrame, psi: int, offset: float, amount_feature: int):
    """mapInPandas function adding ``normality`` = −2^(−E[h]/c(ψ)) − offset per row.

    Every tree is walked level by level for a whole Arrow batch at once.
    """
    tables = []
    for _, nd in nodes.sort_values(["tree_id", "node_id"]).groupby("tree_id"):
        tables.append((nd["feature"].to_numpy(), nd["threshold"].to_numpy(), nd["left_child"].to_numpy(),
                       nd["right_child"].to_numpy(), nd["depth"].to_numpy() + c_factor(nd["size"].to_numpy())))
    norm = float(c_factor(np.array([psi]))[0]) or 1.0

    def score(batches):
        for pdf in batches:
            slots = np.array([[-1 if v is None or (isinstance(v, float) and np.isnan(v)) else int(v) for v in s]
                              for s in pdf["slots"]], dtype=np.int64).reshape(len(pdf), -1)
            amount = pdf[AMOUNT].to_numpy(float)
            total = np.zeros(len(pdf))
            for feat, thr, left, right, path in tables:
                node = np.zeros(len(pdf), dtype=np.int64)
                while True:
                    f = feat[node]
                    inner = f >= 0
                    if not inner.any():
                        break
                    has_slot = (slots == f[:, None]).any(axis=1)
                    go_left = np.where(f == amount_feature, amount <= thr[node], ~has_slot)
                    node = np.where(inner, np.where(go_left, left[node], right[node]), node)
                total += path[node]
            mean_h = total / max(1, len(tables))
            out = pdf.drop(columns=["slots"])
            out["normality"] = -np.power(2.0, -mean_h / norm) - offset
            yield out

    return score


def score_with_forest(rows: DataFrame, nodes: pd.DataFrame, psi: int, offset: float,
                      amount_feature: int) -> DataFrame:
    """Rows (with ``slots``) plus ``normality``; higher is more normal.

    The node table is bounded by trees × 2ψ rows whatever the data size, so it is
    shipped to every task with the function.
    """
    schema = rows.drop("slots").schema.add("normality", "double")
    return rows.mapInPandas(forest_scorer(nodes, psi, offset, amount_feature), schema)


# --- batch-relative alerts and monitoring --------------------------------------------

def anomaly_alerts(scored: DataFrame, lo: float, hi: float, scored_at, threshold: float = 0.8) -> DataFrame:
    """Inverted min-max score of ``normality`` rounded half-even to 4 places, and the alert."""
    span = F.lit(hi - lo + 1e-9) if lo is not None else F.lit(1.0)
    score = F.bround(F.lit(1.0) - (F.col("normality") - F.lit(lo)) / span, 4)
    return (scored.withColumn("scored_at", F.lit(scored_at).cast("timestamp"))
            .withColumn("anomaly_score", score)
            .withColumn("alert", (F.col("anomaly_score") >= threshold).cast("int"))
            .drop("normality"))


def alert_quality(scored: DataFrame, median: float | None, factor: float = 10.0) -> DataFrame:
    """One row: how well alerts find amounts above ``factor`` times the median."""
    inflated = F.col("amount_usd") > F.lit(median).cast("double") * factor
    counts = scored.agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(inflated).alias("inflated"),
        F.count_if(F.col("alert") == 1).alias("alerts"),
        F.count_if(inflated & (F.col("alert") == 1)).alias("inflated_alerts"),
        F.avg(F.when(inflated, F.col("anomaly_score"))).alias("mean_score_inflated"),
        F.avg(F.when(~inflated, F.col("anomaly_score"))).alias("mean_score_other"))
    return counts.select("payments", "inflated", "alerts", "inflated_alerts",
                         F.try_divide("inflated_alerts", "alerts").alias("alert_precision"),
                         F.try_divide("inflated_alerts", "inflated").alias("alert_recall"),
                         "mean_score_inflated", "mean_score_other")


def _day_and_week_before(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts ``n`` per ``txn_date`` and ``keys`` as ``day`` and, pooled over the 7 dates before it, ``week``."""
    later = counts.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(7))))
    return (later.groupBy(F.date_add("txn_date", F.col("later")).alias("txn_date"), *keys)
            .agg(F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("day"),
                 F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)).alias("week")))


def daily_stability(payments: DataFrame, categories: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Distance of each date's payments from those of the 7 dates before, per feature.

    Categories: half the summed differences of shares, NULL being a value. Amounts: the largest
    gap between the two cumulative distributions. Payments are counted per date and value first;
    only the counts are spread over the dates that they serve as a baseline for.
    """
    dated = payments.withColumn("txn_date", F.to_date("txn_ts"))
    one = F.count(F.lit(1)).alias("n")
    volumes = (_day_and_week_before(dated.groupBy("txn_date").agg(one), []).where("day > 0")
               .select("txn_date", F.col("day").alias("volume"), F.col("week").alias("baseline_volume")))
    group = ["txn_date", "feature", "volume", "baseline_volume"]

    def gap(day: str, week: str) -> Column:
        return F.abs(F.try_divide(F.col(day), F.col("volume")) - F.try_divide(F.col(week), F.col("baseline_volume")))

    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in categories]))
    shares = dated.select("txn_date", values.alias("v")).select("txn_date", "v.*")
    shares = _day_and_week_before(shares.groupBy("txn_date", "feature", "value").agg(one), ["feature", "value"])
    shares = shares.join(volumes, "txn_date").groupBy(*group).agg(
        F.when(F.col("baseline_volume") > 0, F.least(F.sum(gap("day", "week")) / 2, F.lit(1.0))).alias("distance"))
    amounts = _day_and_week_before(dated.groupBy("txn_date", AMOUNT).agg(one), [AMOUNT])
    amounts = amounts.join(volumes, "txn_date").withColumn("feature", F.lit(AMOUNT))
    amounts = running_totals(amounts, AMOUNT, {"day_to": F.col("day"), "week_to": F.col("week")}, "txn_date")
    amounts = amounts.groupBy(*group).agg(F.max(gap("day_to", "week_to")).alias("distance"))
    return shares.unionByName(amounts).select("txn_date", "feature", "volume", "baseline_volume", "distance")


def monitor_row(volume, mean_amount, p99, alerts, min_volume: int = 20_000, max_alert_rate: float = 0.02,
                max_p99: float = 2000.0):
    rate = (alerts / volume) if volume else 0.0
    violations = []
    if volume < min_volume:
        violations.append("volume_below_min")
    if rate > max_alert_rate:
        violations.append("alert_rate_too_high")
    if p99 is not None and p99 > max_p99:
        violations.append("p99_amount_guardrail_breached")
    return volume, mean_amount, p99, alerts, rate, violations


def velocity_features(payments: DataFrame) -> DataFrame:
    """Per payment, what its merchant did strictly before it: payments of the last hour and
    seven days, their mean amount, and whether the country is new to the merchant."""
    rows = payments.select("txn_id", "merchant_id", "txn_ts", "country", "amount_usd")
    one = F.lit(1).cast("bigint")
    rows = trailing_sums(rows, "merchant_id", "txn_ts", HOUR, {"payments_1h": one})
    rows = trailing_sums(rows, "merchant_id", "txn_ts", 7 * 24 * HOUR,
                         {"payments_7d": one, "_amount_7d": F.col("amount_usd")})
    first = payments.groupBy("merchant_id", "country").agg(F.min("txn_ts").alias("_first"))
    return rows.join(first, ["merchant_id", "country"]).select(
        "txn_id", "merchant_id", "txn_ts", "payments_1h", "payments_7d",
        F.try_divide("_amount_7d", "payments_7d").alias("mean_amount_7d"),
        (F.col("txn_ts") == F.col("_first")).alias("new_country"))


def _ship() -> None:
    import sys

    from pipeworks.functions.shipping import ship_with_tasks

    ship_with_tasks(sys.modules[__name__])


_ship()
