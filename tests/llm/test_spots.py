"""Fingerprints from word chains: hand-worked chains and likeness of edited texts."""

import pytest
from pyspark.sql import functions as F

from basketflow.llm import spots


def test_chains_follow_common_words():
    assert spots.chains("The quick fox, and a dog jumps.", 2) == {"the quick fox", "and dog jumps", "a dog jumps"}
    assert spots.chains("Red green blue.", 1) == {"red green", "green blue"}
    assert spots.chains("to be", 4) == {"to", "be"}
    assert spots.chains("") == spots.chains(" ,\n") == {""}


def test_likeness_equals_set_overlap(spark):
    words = [f"w{i}" for i in range(60)]
    text = " the ".join(words)
    texts = {"same": text, "half": " the ".join(words[:30] + [f"x{i}" for i in range(30)]), "other": "nothing of the kind",
             "upper": text.upper(), "null": None, "empty": "", "long": text * 3_000}
    rows = spark.createDataFrame(list(texts.items()), "name string, text string").select("name", spots.spot_signatures("text").alias("b"))
    own = spark.createDataFrame([(text,)], "text string").select(spots.spot_signatures("text").alias("a"))
    a, b = F.col("a"), F.col("b")
    got = {r["name"]: r for r in rows.join(F.broadcast(own)).select(
        "name", spots.fingerprint(a).alias("x"), spots.fingerprint(b).alias("y"), spots.likeness(a, b).alias("all"),
        spots.likeness(a, b, 0.9).alias("near")).collect()}
    for name, row in got.items():
        one, two = spots.chains(text), spots.chains(texts[name] or "")
        assert row["all"] == pytest.approx(len(one & two) / len(one | two))
        assert (row["x"] == row["y"]) == (one == two)
        assert row["near"] in (0.0, row["all"])
    assert got["half"]["all"] < got["upper"]["all"] == 1.0 == got["same"]["near"]
    assert got["null"]["y"] == got["empty"]["y"]
