"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams, most frequent first. A document's
own list is compared with each profile: every n-gram counts the places between its two
ranks, or the profile's length if the profile lacks it. The smallest sum wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.portions import for_python, in_portions

PROFILE_GRAMS = 300
MAX_LANGUAGES = 2_000
UNKNOWN = "und"
MIN_SCORE = 0.2
SPACE = 32


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(text: str | None) -> np.ndarray:
    """Codes of all n-grams of one to three characters, repeats included.

    Letters are lower-cased and everything else is a word boundary, written as a space.
    An n-gram stays within one word and the boundaries beside it. A code holds 21 bits a
    character.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.where(_is_letter()[points], points, SPACE)
    points = np.concatenate([[SPACE], points, [SPACE]]).astype(np.int64)
    points = points[np.concatenate([[True], (points[1:] != SPACE) | (points[:-1] != SPACE)])]
    two = points[:-1] << 21 | points[1:]
    three = (two[:-1] << 21 | points[2:])[points[1:-1] != SPACE]
    return np.concatenate([points[points != SPACE], two if len(points) > 2 else two[:0], three])


def most_frequent(codes: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` most frequent codes, most frequent first, ties to the smaller code."""
    found, counts = np.unique(codes, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:k]]


def learn_profiles(docs: DataFrame, k: int = PROFILE_GRAMS) -> dict[str, np.ndarray]:
    """The ``k`` most frequent n-grams of each ``lang`` over all rows of ``text, lang``.

    Rows without text or language teach nothing. Each task adds up its own documents
    first; what is fetched is ``k`` codes for each of at most ``MAX_LANGUAGES`` languages.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for at, texts in in_portions(batch["text"]):
                codes = defaultdict(list)
                for lang, text in zip(langs[at:], texts):
                    codes[lang].append(grams(text))
                for lang, found in codes.items():
                    found, counts = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts)],
                                                     ["lang", "gram", "n"])

    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (for_python(docs).select(F.col("lang").cast("string"), F.col("text").cast("string")).filter("lang is not null and text is not null")
           .mapInArrow(counted, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))
    rows = top.select("lang", "rank", "gram").limit(MAX_LANGUAGES * k + 1).collect()
    if len(rows) > MAX_LANGUAGES * k:
        raise ValueError(f"column lang holds more than {MAX_LANGUAGES} languages")
    profiles: dict[str, list[int]] = {}
    for lang, _, gram in sorted(rows):
        profiles.setdefault(lang, []).append(gram)
    return {lang: np.array(codes) for lang, codes in profiles.items()}


class Profiles:
    """Language profiles laid out for comparing one document with all of them."""

    def __init__(self, profiles: dict[str, np.ndarray], k: int = PROFILE_GRAMS):
        self.langs, self.k = list(profiles), k
        self.known = np.unique(np.concatenate([*profiles.values(), np.array([-1])]))
        self.ranks = np.full((len(self.langs), len(self.known)), -1)
        for i, codes in enumerate(profiles.values()):
            self.ranks[i, np.searchsorted(self.known, codes)] = np.arange(len(codes))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score from 0, nothing in common, to 1, equal ranks.
        Ties go to the first language by name; text without letters is unknown, score 0."""
        codes = most_frequent(grams(text), self.k)
        if not len(codes) or not self.langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        ranks = np.where(self.known[at] == codes, self.ranks[:, at], -1)
        apart = np.where(ranks < 0, self.k, np.abs(ranks - np.arange(len(codes)))).sum(1)
        best = int(np.argmin(apart))
        return self.langs[best], 1.0 - float(apart[best]) / (self.k * len(codes))


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], k: int = PROFILE_GRAMS) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` of each whole text; other columns stay.

    Columns already named so are replaced. Null texts and texts without a letter get
    ``und`` and 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Profiles(profiles, k))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [sent.value.predict(t) for _, part in in_portions(texts) for t in part]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["lang_pred", "score"])

    # a deterministic function would run again for a filter on its result
    predict = predict.asNondeterministic()
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found = for_python(docs).select(*kept, predict(F.col("text")).alias("_found"))
    return found.select(*kept, "_found.lang_pred", "_found.score")


def keep_known_languages(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Documents in a language that ``docs`` itself teaches, with ``lang`` set to it.

    Texts without letters, and those whose n-grams resemble no language's, are left out.
    All columns are kept.
    """
    profiles = learn_profiles(docs)
    found = identify_language(docs.select(F.struct(*docs.columns).alias("doc"), "text"), profiles)
    return (found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score))
            .select("doc.*", F.col("lang_pred").alias("_lang"))
            .select(*[F.col("_lang").alias("lang") if c == "lang" else F.col(c) for c in docs.columns]))
