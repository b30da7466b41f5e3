"""Text quality by the perplexity of an interpolated modified Kneser-Ney model.

The model is trained on trusted text and predicts each character from the five before
it, over all of Unicode and across word ends. Its table holds every n-gram of the trusted
texts and grows with them. A text's surprise is a sum of one value per n-gram, so texts
are scored by joining their n-gram counts with the table. N-grams that most texts share
are looked up in a copy of bounded size first, which saves their share of the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketflow.operators.joins import broadcast_if_bounded
from basketflow.llm.portions import for_python, in_portions
from basketflow.llm.storage import stored

ORDER = 6
EDGE = "\n" * (ORDER - 1)
PRIOR_CHARS = 100
#: Shares of trusted texts to stay within the limit; the highest that the number of texts bears.
QUANTILES = (0.9, 0.95, 0.98, 0.99, 0.995, 0.998)
#: A language's own limit counts as much as the overall one at so many texts.
EVEN_TEXTS = 30
LEAST_DISCOUNT = 0.1
SLOT_BITS, FILTER_BITS = 22, 26
CHOICES, MOVES, MANY = 4, 200, 1 << 20
#: Characters scored at a time; a worker's memory grows with them.
SCORED_CHARS = 250_000
_FACTORS = np.random.default_rng(6).integers(1, 1 << 63, ORDER + 2 + CHOICES, np.uint64) * np.uint64(2) + np.uint64(1)
_LENGTHS = np.arange(1, ORDER + 1, dtype=np.uint64) * _FACTORS[ORDER]


@dataclass
class Model:
    """``table``: ``key, value, seen`` of every n-gram, the last how often the trusted texts
    hold it; ``base``: bits of a character of which nothing is known, to which the values of
    its n-grams are added."""

    table: DataFrame
    base: float


@dataclass
class Shared:
    """Frequent n-grams, each in one of a few slots, and a bit filter of the keys of all others."""

    keys: np.ndarray
    values: np.ndarray
    others: np.ndarray


def text_points(texts: list[str]) -> np.ndarray:
    """Code points of all ``texts``, each between two edges of line breaks."""
    points = np.frombuffer((EDGE + "".join(t + EDGE for t in texts)).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    points[points == 0] = 0xFFFD
    return points


def window_keys(points: np.ndarray, order: int = ORDER) -> Iterator[np.ndarray]:
    """For each length up to ``order``, keys of the n-grams that end at each point from
    place ``order`` on."""
    n = len(points) - order + 1
    total = np.zeros(n, np.uint64)
    for back in range(order):
        total += points[order - 1 - back:order - 1 - back + n] * _FACTORS[back]
        yield total + _LENGTHS[back]


def longest_keys(points: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Keys of the n-grams of length ``order`` only, without holding those of shorter ones."""
    for keys in window_keys(points, order):
        pass
    return keys


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram, n`` over every row of ``text``; each task adds up its own rows first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in in_portions(batch["text"]):
                points = text_points([text for text in part if text])
                if len(points) < ORDER:
                    continue
                _, first, n = np.unique(longest_keys(points), return_index=True, return_counts=True)
                grams = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(points.astype(np.uint32), ORDER)[first])
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(f"<U{ORDER}").ravel().tolist(), pa.string()), pa.array(n)], ["gram", "n"])

    return (for_python(texts).select(F.col("text").cast("string")).mapInArrow(counted, "gram string, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


@F.arrow_udf(LongType())
def gram_key(grams: pa.Array) -> pa.Array:
    """The key that ``window_keys`` gives an n-gram."""
    texts = np.array(grams.to_pylist(), object)
    sizes = np.array([len(t) for t in texts], int)
    keys = np.zeros(len(texts), np.uint64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        points = np.frombuffer("".join(texts[at]).encode("utf-32-le"), np.uint32).astype(np.uint64)
        keys[at] = longest_keys(points, int(size))[::size]
    return pa.array(keys.view(np.int64))


def discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for counts of one, two and more."""
    n = counts.agg(*[F.count(F.when(F.col("n") == i, 1)) for i in range(1, 5)]).first()
    if not all(n):  # too few rare n-grams to estimate from
        return [0.5, 0.75, 1.0]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(float(i), max(LEAST_DISCOUNT, i - (i + 1) * y * n[i] / n[i - 1])) for i in (1, 2, 3)]


def train_model(trusted: DataFrame) -> Model:
    """The model of all n-grams of the trusted texts.

    Rows of ``text`` are all counted; null texts add nothing. Orders below the highest
    count the different characters seen before an n-gram.

    An n-gram's chance is its own share plus what its context leaves times the chance of
    the shorter n-gram. In bits this is a sum: the shorter one's bits, those the context
    leaves, and a correction for n-grams seen. Unseen ones have no correction and unseen
    contexts leave all, so whatever the table lacks counts zero.
    """
    counts = [stored(count_grams(trusted).withColumn("seen", F.col("n")), "grams")]
    for _ in range(ORDER - 1):
        counts.insert(0, stored(counts[0].groupBy(F.expr("substring(gram, 2)").alias("gram"))
                                .agg(F.count("*").alias("n"), F.sum("seen").alias("seen")), "grams"))
    unseen = 1 / (counts[0].count() + 1)
    base, shorter, values = -float(np.log2(unseen)), None, []
    for k, grams in enumerate(counts, 1):
        off = discounts(grams)
        cut = F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2])
        context = F.substring("gram", 1, k - 1).alias("context")
        totals = grams.groupBy(context).agg(F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("rest"))
        joined, below = grams.withColumn("context", context).join(totals, "context"), F.lit(unseen)
        if shorter is not None:
            joined, below = joined.join(shorter, F.expr("substring(gram, 2)") == F.col("short")), F.col("below")
        left = F.col("rest") * below
        chance = stored(joined.select("gram", "seen", left.alias("left"), ((F.col("n") - cut) / F.col("total") + left).alias("p")), "chances")
        shorter = chance.select(F.col("gram").alias("short"), F.col("p").alias("below"))
        values.append(chance.select("gram", "seen", F.log2(F.col("left") / F.col("p")).alias("value")))
        if k == 1:
            base -= float(np.log2((totals.first() or {"rest": 1.0})["rest"]))
        else:
            values.append(totals.select(F.col("context").alias("gram"), F.lit(0).cast("long").alias("seen"), (-F.log2("rest")).alias("value")))
    table = values[0]
    for more in values[1:]:
        table = table.union(more)
    table = table.groupBy("gram").agg(F.sum("value").alias("value"), F.max("seen").alias("seen"))
    return Model(stored(table.select(gram_key("gram").alias("key"), "value", "seen"), "model"), base)


def slot_of(keys: np.ndarray, choice: int | np.ndarray, slot_bits: int) -> np.ndarray:
    """Where each key may be; it has ``CHOICES`` such slots."""
    return (keys * _FACTORS[ORDER + 2 + choice] >> np.uint64(64 - slot_bits)).astype(np.int64)


def fill_slots(keys: np.ndarray, slot_bits: int) -> np.ndarray:
    """The index of the key in each slot, or -1. A key takes its slot from the one that has
    it, which moves on to its own next slot, so that nearly all slots can be filled."""
    held, choice = np.full(1 << slot_bits, -1, np.int32), np.zeros(len(keys), np.int8)
    left = np.arange(len(keys), dtype=np.int32)
    for _ in range(MOVES):
        slot = slot_of(keys[left], choice[left], slot_bits)
        before = np.unique(held[slot])
        held[slot] = left
        left = np.concatenate([left[held[slot] != left], before[before >= 0]])
        if not len(left):
            break
        choice[left] = (choice[left] + 1) % CHOICES
    return held


def share_frequent(model: Model, slot_bits: int) -> Shared:
    """The most frequent n-grams, for seven in eight slots at most. The few for which no slot
    is found are left to the join, as are all rarer ones. The filter has two bits for each of
    these, so that few other keys are joined."""
    rank = -F.least("seen", F.lit(MANY))
    sizes = np.array(sorted(map(tuple, model.table.groupBy(rank.alias("rank")).count().collect())), np.int64).reshape(-1, 2)
    chosen = int(sizes[np.cumsum(sizes[:, 1]) <= (7 << slot_bits) // 8, 0].max(initial=-MANY - 1))
    best = model.table.filter(rank <= chosen).select("key", F.col("value").cast("float")).toArrow()
    found, weights = best["key"].to_numpy().view(np.uint64), best["value"].to_numpy()
    held = fill_slots(found, slot_bits)
    full = held >= 0
    keys, values = np.zeros(len(held), np.uint64), np.zeros(len(held), np.float32)
    keys[full], values[full] = found[held[full]], weights[held[full]]
    left = np.delete(found, held[full])

    @F.arrow_udf("array<long>")
    def places(found: pa.Array) -> pa.Array:
        return pa.array(np.stack(filter_places(found.to_numpy(zero_copy_only=False).view(np.uint64)), 1).tolist(), pa.list_(pa.int64()))

    at = model.table.filter(rank > chosen).select(F.explode(places("key")).alias("at"))
    words = at.groupBy(F.shiftright("at", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at & 31 as int))")).alias("bits")).toArrow()
    others = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    others[words["word"].to_numpy()] = words["bits"].to_numpy()
    for at in filter_places(left):
        np.bitwise_or.at(others, at >> 5, np.uint32(1) << (at & 31).astype(np.uint32))
    return Shared(keys, values, others)


def filter_places(keys: np.ndarray) -> list[np.ndarray]:
    """The two bits of each key."""
    return [((keys ^ keys >> np.uint64(shift)) * _FACTORS[ORDER + 1] >> np.uint64(64 - FILTER_BITS)).astype(np.int64) for shift in (0, 29)]


def text_id() -> list[Column]:
    """96 bits that stand for a text."""
    return [F.xxhash64("text").alias("text_id"), F.hash("text").alias("text_check")]


def surprise(docs: DataFrame, model: Model, slot_bits: int = SLOT_BITS) -> DataFrame:
    """``text_id, text_check, bits, chars`` of each different text that isn't empty."""
    sent = docs.sparkSession.sparkContext.broadcast(share_frequent(model, slot_bits))
    base = model.base

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = sent.value
        for batch in batches:
            for start, part in in_portions(batch["text"], SCORED_CHARS):
                sizes = np.array([len(text) for text in part]) + len(EDGE)
                starts = np.cumsum(sizes) - sizes
                bits, places, rest = np.full(sizes.sum(), base), [], []
                for keys in window_keys(text_points(part)):
                    missed = np.arange(len(keys))
                    for choice in range(CHOICES):
                        slot = slot_of(keys[missed], choice, slot_bits)
                        hit = shared.keys[slot] == keys[missed]
                        bits[missed[hit]] += shared.values[slot[hit]]
                        missed = missed[~hit]
                    for choice in range(2):
                        at = filter_places(keys[missed])[choice]
                        missed = missed[(shared.others[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool)]
                    places.append(missed)
                    rest.append(keys[missed])
                text = np.searchsorted(starts, np.concatenate(places), "right") - 1
                rest = np.concatenate(rest)
                order = np.lexsort((rest, text))
                text, rest = text[order], rest[order]
                # a text's repeats of an n-gram are one row of the join
                first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(rest, prepend=rest[:1]) != 0))
                times = np.diff(first, append=len(rest))
                ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(text[first], minlength=len(part)))]).astype(np.int32))
                ids = batch.slice(start, len(part))
                yield pa.RecordBatch.from_arrays(
                    [ids["text_id"], ids["text_check"], pa.array(np.add.reduceat(bits, starts)), pa.array(sizes),
                     pa.ListArray.from_arrays(ends, pa.array(rest[first].view(np.int64))),
                     pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))],
                    ["text_id", "text_check", "bits", "chars", "key", "times"])

    texts = for_python(docs).select(F.col("text").cast("string")).filter("text != ''").select("text", *text_id())
    ids = ["text_id", "text_check"]
    found = stored(texts.mapInArrow(scored, "text_id long, text_check int, bits double, chars long, key array<long>, times array<int>")
                   .dropDuplicates(ids), "surprise")
    # rare n-grams only, as the frequent ones were looked up
    more = (found.select(*ids, F.inline(F.arrays_zip("key", "times"))).join(model.table.select("key", "value"), "key")
            .groupBy(*ids).agg(F.sum(F.col("value") * F.col("times")).alias("more")))
    sent.destroy()  # executors would hold it until the driver's next collection
    return stored(found.drop("key", "times").join(more, ids, "left").select(
        *ids, (F.col("bits") + F.coalesce("more", F.lit(0.0))).alias("bits"), "chars"), "surprise")


def perplexity_limit(quantiles: Sequence[float]) -> tuple[Column, Column]:
    """``texts, limit`` of a group: the highest quantile of ``perplexity`` that leaves a text
    above it. Few texts show less of the tail, so it is raised by one part in the root of
    their number."""
    n = F.count(F.lit(1))
    borne = sum(((n * (1 - q) >= 1).cast("int") for q in quantiles[1:]), F.lit(1))
    return n.alias("texts"), (F.element_at(F.percentile_approx("perplexity", list(quantiles), 10_000), borne) * (1 + 1 / F.sqrt(n))).alias("limit")


def classify_quality(docs: DataFrame, trusted_ids: DataFrame, quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """``docs`` with ``perplexity, limit, accepted``; other columns stay, all rows too.

    ``docs`` has ``doc_id, text, lang``. The trusted documents are those whose doc_id is
    in the one column of ``trusted_ids``: three quarters of them train the model, and the
    others, new to it as the rest of the corpus is, set the limits: the perplexity that
    nearly all of a language's texts stay within. The fewer texts a language has, the more
    its limit is drawn to that over all languages. Without any trusted text, nothing can be
    judged and every document is accepted.

    Perplexity is two to the power of the mean bits per character, where ``PRIOR_CHARS``
    characters of the trusted texts' mean keep short texts from scattering. A null or
    empty text has that mean.
    """
    kept = [c for c in docs.columns if c.lower() not in ("perplexity", "limit", "accepted")]
    docs = docs.select(F.struct(*kept).alias("doc"), "doc_id", "text", "lang")
    trusted_ids = broadcast_if_bounded(trusted_ids.toDF("trusted_id").distinct())
    new_to_model = F.pmod(F.xxhash64("doc_id", F.lit("limits")), F.lit(4)) == 0
    trusted = lambda rows: rows.join(trusted_ids, F.col("doc_id") == F.col("trusted_id"), "left_semi")
    model = train_model(trusted(docs.filter(~new_to_model)))
    found = broadcast_if_bounded(surprise(docs, model))
    scored = docs.withColumns(dict(zip(("text_id", "text_check"), text_id()))).join(found, ["text_id", "text_check"], "left")
    new = stored(trusted(scored.filter(new_to_model)).select("lang", "bits", "chars"), "trusted")
    mean = new.agg(F.sum("bits") / F.sum("chars")).first()[0] or 0.0
    bits, chars = F.coalesce("bits", F.lit(0.0)), F.coalesce("chars", F.lit(0))
    perplexity = F.pow(F.lit(2.0), (bits + PRIOR_CHARS * mean) / (chars + PRIOR_CHARS)).alias("perplexity")
    new = new.select("lang", perplexity)
    overall = F.lit(new.agg(*perplexity_limit(quantiles)).first()["limit"]).cast("double")
    own = F.col("texts") / (F.col("texts") + EVEN_TEXTS)
    limits = stored(new.filter("lang is not null").groupBy(F.col("lang").alias("known")).agg(*perplexity_limit(quantiles))
                    .select("known", (overall + (F.col("limit") - overall) * own).alias("limit")), "limits")
    return (scored.select("doc", "lang", perplexity).join(broadcast_if_bounded(limits), F.col("lang") == F.col("known"), "left")
            .select("doc", "perplexity", F.coalesce("limit", overall).alias("limit"))
            .select("doc.*", "perplexity", "limit", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)).alias("accepted")))


def keep_fluent(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The accepted documents, with the columns of ``docs``."""
    judged = classify_quality(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "lang"), trusted_ids)
    return judged.filter("accepted").select("row.*")
