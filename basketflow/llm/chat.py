"""Conversations rebuilt from messages that quote each other.

Quoted lines start with one ``>`` per level. A passage is a paragraph at one level; its
normalised text is hashed and looked up among the paragraphs that messages wrote
themselves. A message replies to an earlier message that it quotes, at the shallowest
level that has one, and the chains of replies form the conversations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.storage import stored

_QUOTE = re.compile(r"(?:\s?>)+")
MAX_DEPTH_BITS = 60


def passages(text: str | None) -> list[tuple[int, str]]:
    """``(level, paragraph)`` in order of appearance; level 0 is the message's own text.

    Lines of one level form a paragraph until an empty line or another level. A line that
    announces a quote ("... wrote:") counts as own text only if no quote follows.
    """
    found: list[tuple[int, list[str]]] = []
    fresh = True
    for line in (text or "").splitlines():
        mark = _QUOTE.match(line)
        level, words = (mark[0].count(">"), line[mark.end():].strip()) if mark else (0, line.strip())
        if not words:
            fresh = True
            continue
        if level and found and found[-1][0] < level and found[-1][1][-1].endswith("wrote:"):
            found[-1][1].pop()
            if not found[-1][1]:
                found.pop()
        if fresh or not found or found[-1][0] != level:
            found.append((level, []))
        found[-1][1].append(words)
        fresh = False
    return [(level, "\n".join(lines)) for level, lines in found]


def passage_hash(paragraph: str) -> int | None:
    """Signed 64-bit hash of a paragraph's letters and digits, case and spacing aside;
    None if it has none."""
    normal = " ".join(re.findall(r"\w+", paragraph.casefold()))
    return xxhash.xxh64_intdigest(normal.encode("utf-8", "replace")) - (1 << 63) if normal else None


def search_keys(levels: list[list[int]]) -> list[int]:
    """What a message is looked up by, given its passages by level, its own first.

    Beside each own passage these are neighbouring own passages, own passages with what
    they answer, and everything together, so that a message is also found among many that
    share one of its passages.
    """
    own, answered = levels[0], levels[1] if len(levels) > 1 else []
    if not own:
        return []
    groups = [*zip(own, own[1:]), *((p, 0, answered[-1]) for p in own if answered), *((own[0], 0, q) for q in answered), tuple(map(tuple, levels))]
    return list({*own, *(xxhash.xxh64_intdigest(repr(group)) - (1 << 63) for group in groups)})


def parse_messages(messages: DataFrame) -> DataFrame:
    """``message_id, own`` (text without quotes), ``levels`` (hashes of its passages by
    quote level, 0 its own) and ``keys`` (what to look up each level by) of every row of
    ``message_id, text``."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                parts = passages(text)
                levels = [[] for _ in range(1 + max((level for level, _ in parts), default=0))]
                for level, paragraph in parts:
                    if (found := passage_hash(paragraph)) is not None:
                        levels[level].append(found)
                rows.append(("\n\n".join(p for level, p in parts if not level), levels,
                             [search_keys(levels[at:]) for at in range(len(levels))]))
            yield pd.DataFrame(rows, columns=["own", "levels", "keys"]).assign(message_id=batch["message_id"].to_numpy())[
                ["message_id", "own", "levels", "keys"]]

    return (messages.select(F.col("message_id").cast("long"), "text").filter("message_id is not null")
            .mapInPandas(parse, "message_id long, own string, levels array<array<long>>, keys array<array<long>>"))


def nearest_earlier(parsed: DataFrame) -> DataFrame:
    """``message_id, level, parent_id``: for each key of a quote, the last message before
    that has the key itself.

    Rows are dealt by ranges of key and id, so a key that very many messages share is
    spread over tasks; each range starts from the last message of the ranges before.
    """
    rows = parsed.select("message_id", F.posexplode("keys").alias("level", "found")).select(
        "message_id", "level", F.explode("found").alias("key"))
    parts = int(parsed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(rows.repartitionByRange(parts, "key", "message_id").select("*", F.spark_partition_id().alias("part")), "keys")
    stated = F.when(F.col("level") == 0, F.col("message_id"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("key", "part").agg(F.max(stated).alias("last"))
               .select("key", "part", F.last("last", True).over(before).alias("carried")).filter("carried is not null"))
    # own passages sort last, so a message never finds itself
    so_far = Window.partitionBy("part", "key").orderBy("message_id", F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("near", F.last(stated, True).over(so_far)).filter("level > 0")
            .join(F.broadcast(carried), ["key", "part"], "left")  # at most one row per range
            .select("message_id", "level", F.coalesce("near", "carried").alias("parent_id"))
            .filter("parent_id < message_id").distinct())


def link_quotes(parsed: DataFrame) -> DataFrame:
    """``message_id, parent_id`` of messages that quote an earlier one.

    The shallowest quote level with an origin counts. Among its candidates the one that
    stated most of the quoted passages wins, then the one that itself quotes most of the
    deeper ones, then the latest. Message ids rise with time.
    """
    found = nearest_earlier(parsed)
    shared = lambda depth: F.size(F.array_intersect(F.get("levels", F.col("level") + depth), F.get("parent_levels", depth)))
    deeper = F.aggregate(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size("levels") - F.col("level"), F.size("parent_levels")) - 1)),
                         F.lit(0), lambda n, depth: n + F.greatest(F.lit(0), F.coalesce(shared(depth), F.lit(0))))
    return (found.join(parsed.select("message_id", "levels"), "message_id")
            .join(parsed.select(F.col("message_id").alias("parent_id"), F.col("levels").alias("parent_levels")), "parent_id")
            .groupBy("message_id").agg(F.max(F.struct(-F.col("level"), shared(F.lit(0)), deeper, "parent_id")).alias("best"))
            .select("message_id", "best.parent_id"))


def build_conversations(messages: DataFrame) -> DataFrame:
    """Every message of ``message_id, text`` in its conversation, without quotes.

    Returns ``conversation_id`` (its first message), ``depth`` (replies from there),
    ``message_id, parent_id, text``, sorted so that every reply follows what it answers.
    A message that quotes nothing known starts a conversation. Null and empty texts are
    messages without text; rows with a null id are left out; repeated ids count once.
    """
    parsed = stored(parse_messages(messages).dropDuplicates(["message_id"]), "messages")
    replies = parsed.select("message_id").join(link_quotes(parsed), "message_id", "left")
    at = stored(replies.select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"),
                               F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth")), "replies")
    for _ in range(MAX_DEPTH_BITS):  # each step doubles the distance looked up
        above = at.filter("depth > 0").select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        if not at.join(above, "top", "left_semi").limit(1).count():
            break
        at = stored(at.join(above, "top", "left").select(
            "message_id", "parent_id", F.coalesce("next", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "replies")
    return (at.join(parsed.select("message_id", "own"), "message_id")
            .select(F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", F.col("own").alias("text"))
            .orderBy("conversation_id", "depth", "message_id"))
