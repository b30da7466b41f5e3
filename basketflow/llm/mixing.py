"""Mixing sources to target shares with weights that change during training.

Every source has a share of the training words and a schedule that says how its weight
moves over the run. The integral of the schedule up to a moment is the part of the
source's words due by then. Inverting it gives each document the moment at which it is
due, and sorting all documents by that moment yields the training order. Everything is
DataFrame expressions; running totals are summed per portion of a source first, so no
task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
SHARE_WEIGHTS = (1, 2, 3)
PORTION_ROWS = 4_000
#: Relative weight in equal phases of the run, for sources at odd and at even places.
SCHEDULES = ((1.5, 1.0, 0.5), (0.5, 1.0, 1.5))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: DataFrame, weights: Sequence[float] = SHARE_WEIGHTS,
                  max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``place``, ``source_size`` and ``target`` to ``source, source_size`` rows.

    Sources take the weights in turn by code point order, null last, and share the sum of
    all sizes. A target stops at ``max_repeats`` times its source's size and the excess
    goes to the others by weight. With sources sorted by that limit per weight, the
    words per unit of weight that the earlier ones leave rise up to the first source
    whose limit covers its share and fall after it, so the largest such rate is right.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    earlier, later = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    return (sizes.withColumn("place", F.row_number().over(by_name) - 1)
            .withColumn("weight", turn)
            .withColumn("limit", F.col("source_size") * float(max_repeats))
            .withColumn("rate", (F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
                        / F.sum("weight").over(later))
            .withColumn("rate", F.max("rate").over(whole))
            .select("source", "place", "source_size",
                    F.least("limit", F.col("rate") * F.col("weight")).alias("target")))


def due_moment(part: Column, place: Column, schedules: Sequence[Sequence[float]] = SCHEDULES) -> Column:
    """Moment in [0, 1] by which a schedule has asked for ``part`` of its source's words.

    A schedule is constant within each of its phases, so its integral is made of straight
    pieces; the piece that holds ``part`` is inverted.
    """
    moment = F.lit(None).cast("double")
    for k, phases in enumerate(schedules):
        total, due = sum(phases), F.lit(1.0)
        for i, weight in reversed(list(enumerate(phases))):
            if weight > 0:
                inside = (i + (part - sum(phases[:i]) / total) * total / weight) / len(phases)
                due = F.when(part < sum(phases[:i + 1]) / total, inside).otherwise(due)
        moment = F.when(place % len(schedules) == k, due).otherwise(moment)
    return moment


def mix_sources(docs: DataFrame, weights: Sequence[float] = SHARE_WEIGHTS, max_repeats: int = MAX_REPEATS,
                schedules: Sequence[Sequence[float]] = SCHEDULES) -> DataFrame:
    """How many words of every document the mix takes, and when.

    Adds ``size, source_size, target, taken, positions`` to every row of ``docs``, which
    has ``doc_id, text, source``; columns already named so are replaced. ``positions``
    holds a moment in [0, 1] for each pass over the document, none if it isn't taken. A
    source goes round its documents in an order drawn from their ids until its target is
    met. The document at the end of the last round is cut to fit, so sources meet their
    targets to the word. Null sources form one source.
    """
    added = ("size", "source_size", "target", "taken", "positions")
    names = [c for c in docs.columns if c.lower() not in added]
    kept = [f"_{i}" for i in range(len(names))]  # out of the way of the names used here
    sized = docs.select(*[F.col(c).alias(k) for c, k in zip(names, kept)], F.col("source").cast("string").alias("source"),
                        word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", F.lit("mix")).alias("draw"))
    portions = max(1, docs.count() // PORTION_ROWS)
    sized = sized.withColumn("portion", F.pmod("draw", F.lit(portions)))
    sums = sized.groupBy("source", "portion").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("portion").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    targets = share_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    starts = (starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
              .select(F.col("s.source").alias("of"), F.col("portion").alias("p"), "start", "place", "source_size", "target"))
    inside = (Window.partitionBy("source", "portion").orderBy("draw", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    goal = F.floor(F.col("target") + 0.5)
    rounds = F.floor(goal / F.greatest("source_size", F.lit(1)))
    left = goal - rounds * F.col("source_size") - F.col("begin")
    passes = F.ceil(F.col("taken") / F.greatest("size", F.lit(1)))
    due = F.transform(F.sequence(F.lit(1).cast("long"), passes), lambda i: due_moment(
        (F.col("begin") + (i - 1) * F.col("source_size")) / F.col("target"), F.col("place"), schedules))
    return (sized.withColumn("ahead", F.sum("size").over(inside))
            .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("portion") == F.col("p")))
            .withColumn("begin", F.col("start") + F.coalesce("ahead", F.lit(0)))
            .withColumn("taken", (rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", left))).cast("long"))
            .withColumn("positions", F.when(F.col("taken") > 0, due).otherwise(F.array().cast("array<double>")))
            .select(*[F.col(k).alias(c) for c, k in zip(names, kept)], *added))


def mixed_documents(docs: DataFrame, **parameters) -> DataFrame:
    """The mix itself: a row per pass over a document, in training order.

    All columns of ``docs`` are kept. The text of a pass that is cut short is its first
    words, joined by single spaces, and ``n_chars``, if there, follows.
    """
    mixed = mix_sources(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source"), **parameters)
    words = F.col("taken") - F.col("pass") * F.col("size")
    short = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, words.cast("int")), " ")
    rows = mixed.select("row", "text", "size", "taken", F.posexplode("positions").alias("pass", "position"))
    rows = rows.withColumn("is_short", words < F.col("size")).withColumn("text", F.when(F.col("is_short"), short).otherwise(F.col("text")))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("is_short"), F.length("text").cast("long")).otherwise(F.col("row")["n_chars"])
               if "n_chars" in docs.columns else None}
    return rows.orderBy("position").select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
