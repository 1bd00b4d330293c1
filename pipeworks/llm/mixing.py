"""Mixtures of sources with set weights, drawn by Pareto order sampling.

Each source gets a target number of words. It takes every document as often as the whole
part of target / size says, and draws the rest of its target without replacement: a
document's rank is its random odds divided by its inclusion odds, and the lowest ranks are
taken until the target is reached. Inclusion odds are those of the source, times the
document's own ``preference`` where the caller gives one. One more document, the one that
fits best, fills what the last step leaves open.

The draw depends on ``doc_id`` and the seed alone, so a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipeworks.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Ranks are cut into so many ranges; only one range of each source is sorted.
RANGES = 4096


def n_words(text: Column) -> Column:
    """Words between white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def longer_first(text: Column) -> Column:
    """A preference for longer texts: inclusion odds that grow with the logarithm of their words."""
    return F.log2(n_words(text) + 2)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, at_most: float) -> DataFrame:
    """Targets for the sources in ``sizes`` (source, source_size), as ``target``.

    Sources in code-point order, null last, take ``weights`` in turn and share ``share``
    times the summed sizes. None exceeds ``at_most`` times its size; what it would have had
    beyond goes to the others by weight. Filling all up to one common level per weight does
    this at once: the level is the highest that any number of full sources leaves.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1)
    out = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * at_most)
    full_first = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    full = full_first.rowsBetween(Window.unboundedPreceding, -1)
    others = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    open_words = F.sum("source_size").over(whole) * share - F.coalesce(F.sum("most").over(full), F.lit(0.0))
    out = out.withColumn("level", open_words / F.sum("weight").over(others))
    target = F.least("most", F.max("level").over(whole) * F.col("weight"))
    return out.select("source", "source_size", target.alias("target"))


def rank(doc_id: Column, preference: Column, seed: int) -> Column:
    """A document's place in its source's draw, from 0 to 1; lower ones are taken first.

    The source's own inclusion odds divide all its documents' odds alike and are left out.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / F.lit(2.0**53)
    odds = draw / (1 - draw) / preference
    return odds / (1 + odds)


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    at_most: float = 2.0,
    preference: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """What each source of ``docs`` (doc_id, source, text) contributes: a row per source.

    ``source_size`` and ``target`` are in words. A document is taken ``copies`` times, once
    more if its ``rank`` is at most ``last_rank``, and once more if it is ``filler``.
    """
    preference = F.lit(1.0) if preference is None else preference
    ranked = docs.select(
        "source", "doc_id", n_words(F.col("text")).alias("size"), rank(F.col("doc_id"), preference, seed).alias("rank")
    )
    ranked = stored(ranked.withColumn("range", F.floor(F.col("rank") * RANGES)), "ranked")
    ranges = stored(ranked.groupBy("source", "range").agg(F.sum("size").alias("size")), "ranges")
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, at_most)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("copies", copies.cast("int"))
    targets = stored(targets.withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")), "targets")

    same = F.col("t.source").eqNullSafe(F.col("r.source"))
    so_far = Window.partitionBy("source").orderBy("range")
    summed = ranges.withColumn("until", F.sum("size").over(so_far)).alias("r")
    border = summed.join(targets.alias("t"), same).where("until > rest").groupBy("r.source")
    border = border.agg(
        F.min("range").alias("range"), F.min_by(F.col("until") - F.col("size"), "range").alias("before"), F.first("rest").alias("rest")
    )
    inside = ranked.alias("r").join(
        border.alias("t"), same & (F.col("t.range") == F.col("r.range"))
    ).select("r.source", "doc_id", "rank", "size", "before", "rest")
    along = Window.partitionBy("source").orderBy("rank", "doc_id")
    inside = inside.withColumn("until", F.col("before") + F.sum("size").over(along))
    border = border.select("source", "range", "rest", "before").alias("b").join(
        inside.where("until <= rest").groupBy("source").agg(F.max("rank").alias("last"), F.max("until").alias("taken")).alias("i"),
        F.col("b.source").eqNullSafe(F.col("i.source")),
        "left",
    )
    border = border.select(
        "b.source",
        F.coalesce("last", F.col("range") / RANGES - 1e-12).alias("last_rank"),
        (F.col("rest") - F.coalesce("taken", "before")).alias("gap"),
    )
    border = stored(border, "border")
    misfit = F.abs(F.col("size") - F.col("gap"))
    fitting = ranked.alias("r").join(border.alias("t"), same).where(F.col("rank") > F.col("last_rank"))
    fitting = fitting.where(misfit < F.col("gap")).groupBy("r.source")
    fitting = fitting.agg(F.min(F.struct(misfit.alias("misfit"), "doc_id"))["doc_id"].alias("filler"))
    plan = targets.alias("t").join(border.alias("r"), same, "left").select("t.*", "last_rank")
    plan = plan.alias("t").join(fitting.alias("r"), same, "left")
    everything = F.when(F.col("rest") > 0, 1.0).otherwise(-1.0)
    plan = plan.select(
        "t.source", "source_size", "target", "copies", F.coalesce("last_rank", everything).alias("last_rank"), "filler"
    )
    # Once written its size is known, and the join with whole texts can leave them in place.
    return stored(plan, "plan")


def with_copies(docs: DataFrame, plan: DataFrame, preference: Column | None = None, seed: int = 17) -> DataFrame:
    """Rows (row, source_size, target, n_copies): each row of ``docs`` as a struct, and its share.

    Texts stay where they are: the plan has a row per source, and a document's copies follow
    from its own rank. A row with a null ``doc_id`` is drawn like any other.
    """
    preference = F.lit(1.0) if preference is None else preference
    drawn = rank(F.col("d.doc_id"), preference, seed) <= F.col("p.last_rank")
    fills = F.coalesce(F.col("d.doc_id") == F.col("p.filler"), F.lit(False))
    own = F.col("p.copies") + drawn.cast("int") + fills.cast("int")
    joined = docs.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    return joined.select(F.struct("d.*").alias("row"), "p.source_size", "p.target", own.alias("n_copies"))


def mixture(docs: DataFrame, plan: DataFrame, preference: Column | None = None, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` that the plan takes; one taken twice appears twice."""
    mixed = with_copies(docs, plan, preference, seed)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("n_copies")))).select("row.*")
