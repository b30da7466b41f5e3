"""Repairing conversations so that user and assistant take turns.

A repaired conversation is empty or holds pairs of a user and an assistant message, with one
system message ahead of them at most. The cheapest edits are found by divide and conquer:
costs of reaching each of four states from the front meet the costs of finishing from
there in the middle of the conversation. That fixes the state in the middle, and both halves
are solved alike. So memory holds two vectors of four costs, however long the conversation.

Long conversations are cut into stretches of turns that tasks handle apart. Each tells what
it costs to get through it from any state to any other, which is enough to fix the states
at the cuts.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from basketflow.llm.storage import stored

STRETCH_TURNS = 1024
TEXT = r"[^\x20\x09-\x0D]"
SENTENCE_END = (".", "!", "?")
LEGAL_PAIRS = "(?=su|ua|au)"
#: Cost of each edit, and what an edit other than a deletion costs more for a truncated message.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3

# States: nothing yet, after the system message, after a user's, after an assistant's.
STATES = range(4)
NEXT_ROLE = "uuau"
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
#: Insertions that end a conversation properly, by state.
ENDINGS = ("", "II", "I", "")
NEVER = 1 << 40
ROLES = {"u": "user", "a": "assistant"}


@lru_cache(None)
def moves(role: str, fault: str) -> list[tuple[int, int, int, str]]:
    """``from, to, cost, edits`` of all ways past one message, insertions ahead of it included."""
    found = []
    for state in STATES:
        found.append((state, state, COSTS["D"], "D"))
        if fault in "bd":
            continue
        more = TRUNCATED_COST if fault == "t" else 0
        for ahead, at in (("", state), ("I", AFTER[state, NEXT_ROLE[state]])):
            cost = more + COSTS["I"] * len(ahead)
            found.append((state, AFTER[at, NEXT_ROLE[at]], cost + COSTS["R"], ahead + "R"))
            if (at, role) in AFTER:
                found.append((state, AFTER[at, role], cost + COSTS["K"], ahead + "K"))
    return found


def ranked(best: list[tuple]) -> tuple[list[int], list[int]]:
    """Costs, and places in the order of the edits, of the best ``cost, place before, edits`` per state."""
    order = sorted(STATES, key=lambda state: best[state][1:])
    places = [0] * 4
    for place, state in enumerate(order):
        places[state] = place
    return [b[0] for b in best], places


def forward(messages: list[tuple[str, str]], start: int) -> tuple[list[int], list[int]]:
    """Least cost of getting from ``start`` past all messages to each state, and how the
    least edits that do so compare. All end with a message, so none begins another."""
    costs, places = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for role, fault in messages:
        best = [(NEVER, 4, "")] * 4
        for a, b, cost, edits in moves(role, fault):
            if costs[a] < NEVER:
                best[b] = min(best[b], (costs[a] + cost, places[a], edits))
        costs, places = ranked(best)
    return costs, places


def backward(messages: list[tuple[str, str]], end: int) -> list[int]:
    """Least cost of getting from each state past all messages to ``end``."""
    costs = [NEVER] * 4
    costs[end] = 0
    for role, fault in reversed(messages):
        before = [NEVER] * 4
        for a, b, cost, _ in moves(role, fault):
            before[a] = min(before[a], cost + costs[b])
        costs = before
    return costs


def cheapest_edits(messages: list[tuple[str, str]], start: int, end: int) -> str:
    """The cheapest edits from ``start`` past all messages to ``end``, the first by text order."""
    if len(messages) == 1:
        return min((cost, edits) for a, b, cost, edits in moves(*messages[0]) if (a, b) == (start, end))[1]
    half = len(messages) // 2
    costs, places = forward(messages[:half], start)
    rest = backward(messages[half:], end)
    middle = min(STATES, key=lambda state: (costs[state] + rest[state], places[state]))
    return cheapest_edits(messages[:half], start, middle) + cheapest_edits(messages[half:], middle, end)


@lru_cache(10_000)
def crossing(roles: str, faults: str) -> list[int]:
    """Costs from each state to each, then the places of their edits."""
    found = [forward(list(zip(roles, faults)), start) for start in STATES]
    return [x for part in (0, 1) for pair in found for x in pair[part]]


def states_at_cuts(crossings: list[list[int]]) -> list[int]:
    """The state before each stretch and at the end, on the cheapest way through all of them."""
    costs, places, steps = [0] + [NEVER] * 3, [0] * 4, []
    for through in crossings:
        best = [(NEVER, 4, 4, 0)] * 4
        for a in STATES:
            for b in STATES:
                if costs[a] + through[4 * a + b] < NEVER:
                    best[b] = min(best[b], (costs[a] + through[4 * a + b], places[a], through[16 + 4 * a + b], a))
        costs, places = ranked(best)
        steps.append([b[3] for b in best])
    states = [min(STATES, key=lambda state: (costs[state] + COSTS["I"] * len(ENDINGS[state]), places[state]))]
    for step in reversed(steps):
        states.append(step[states[-1]])
    return states[::-1]


@lru_cache(10_000)
def edits_between(roles: str, faults: str, start: int, end: int, last: bool) -> tuple[list[dict], int]:
    """Edits of a stretch with the role that each gives and the message it concerns, and their cost."""
    letters = cheapest_edits(list(zip(roles, faults)), start, end) + (ENDINGS[end] if last else "")
    state, at, found, cost = start, 0, [], 0
    for letter in letters:
        role = roles[at] if letter == "K" else NEXT_ROLE[state]
        cost += COSTS[letter] + (TRUNCATED_COST if letter in "KR" and faults[at] == "t" else 0)
        found.append({"edit": letter, "role": ROLES[role] if letter in "RI" else None, "at": None if letter == "I" else at})
        state = state if letter == "D" else AFTER[state, role]
        at += letter != "I"
    return found, cost


@F.arrow_udf(ArrayType(LongType()))
def crossing_of(roles: pa.Array, faults: pa.Array) -> pa.Array:
    return pa.array([crossing(r, f) for r, f in zip(roles.to_pylist(), faults.to_pylist())], pa.list_(pa.int64()))


@F.arrow_udf(ArrayType(IntegerType()))
def cuts_of(crossings: pa.Array) -> pa.Array:
    return pa.array([states_at_cuts(c) for c in crossings.to_pylist()], pa.list_(pa.int32()))


_EDIT = StructType().add("edit", StringType()).add("role", StringType()).add("at", IntegerType())
_EDITS = StructType().add("edits", ArrayType(_EDIT)).add("cost", LongType())


@F.arrow_udf(_EDITS)
def edits_of(roles: pa.Array, faults: pa.Array, start: pa.Array, end: pa.Array, last: pa.Array) -> pa.Array:
    rows = zip(*(column.to_pylist() for column in (roles, faults, start, end, last)))
    edits, costs = zip(*(edits_between(*row) for row in rows)) if len(roles) else ((), ())
    edit = pa.struct([("edit", pa.string()), ("role", pa.string()), ("at", pa.int32())])
    return pa.StructArray.from_arrays([pa.array(edits, pa.list_(edit)), pa.array(costs, pa.int64())], ["edits", "cost"])


def fault(text: Column, seen: Column) -> Column:
    """First fault of a message: (b)lank, (d)uplicate, (t)runcated, or a dot for none."""
    last = F.regexp_extract(text, rf"({TEXT})[\x20\x09-\x0D]*\z", 1)
    return F.when(last == "", "b").when(seen, "d").when(~last.isin(*SENTENCE_END), "t").otherwise(".")


def stretches(messages: DataFrame, turns: int = STRETCH_TURNS) -> DataFrame:
    """``conv_id, stretch, roles, faults, messages`` of every run of ``turns`` turn numbers.

    ``messages`` is in order; ``roles`` and ``faults`` have a letter for each.
    """
    rows = messages.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                           F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    initial = F.substring("role", 1, 1)
    rows = (rows.withColumn("copy", F.row_number().over(same))
            .withColumn("fault", fault(F.col("text"), F.col("copy") > 1))
            .withColumn("initial", F.when(initial.isin("s", "u", "a"), initial).otherwise("?"))
            .withColumn("stretch", F.coalesce(F.floor(F.col("turn") / turns), F.lit(-1 << 62))))
    message = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text", "copy", "initial", "fault")
    found = rows.groupBy("conv_id", "stretch").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    letters = lambda name: F.array_join(F.col(f"messages.{name}"), "")
    return found.select("conv_id", "stretch", letters("initial").alias("roles"), letters("fault").alias("faults"), "messages")


def repair_conversations(messages: DataFrame, turns: int = STRETCH_TURNS) -> DataFrame:
    """The cheapest edits that give every conversation proper turns.

    ``messages`` has ``conv_id, turn, role, text``. A conversation's messages are taken by
    turn, nulls first; within a turn by role and text. Its rows in the result are stretches
    of up to ``turns`` turn numbers, in the order of ``stretch``:

    * ``roles, faults``: a letter for each message: s, u, a or ? for its role, and its first
      fault: blank, duplicate of an earlier message, truncated, or a dot.
    * ``turn_numbers, first_turn, last_turn``: different turn numbers, least and greatest.
    * ``edits``: ``edit, turn, role, text`` of each edit: (K)eep, (R)erole, (D)elete or
      (I)nsert an empty message; role and text are those it leaves. Equally cheap edits are
      decided by the order of their letters.
    * ``cost``: what the stretch's edits cost by ``COSTS`` and ``TRUNCATED_COST``.

    Null roles and texts count as empty. Rows with a null conv_id form one conversation.
    """
    parts = stored(stretches(messages, turns), "stretches")
    through = F.struct("stretch", crossing_of("roles", "faults").alias("through"))
    cuts = (parts.select("conv_id", through.alias("part")).groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
            .withColumn("states", cuts_of("parts.through"))
            .select(F.col("conv_id").alias("of"), "states", F.size("parts").alias("n"), F.posexplode("parts.stretch").alias("i", "cut"))
            .select("of", "cut", F.get("states", "i").alias("start"), F.get("states", F.col("i") + 1).alias("end"),
                    (F.col("i") + 1 == F.col("n")).alias("last")))
    found = (parts.join(cuts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("cut")))
             .withColumn("found", edits_of("roles", "faults", "start", "end", "last")))
    message = lambda e, name: F.get("messages", e["at"])[name]
    edits = F.transform("found.edits", lambda e: F.struct(
        e["edit"].alias("edit"), message(e, "turn").alias("turn"), F.coalesce(e["role"], message(e, "role")).alias("role"),
        F.coalesce(message(e, "text"), F.lit("")).alias("text")))
    turn = F.col("messages.turn")
    return found.select("conv_id", "stretch", "roles", "faults", F.size(F.array_compact(F.array_distinct(turn))).alias("turn_numbers"),
                        F.array_min(turn).alias("first_turn"), F.array_max(turn).alias("last_turn"), edits.alias("edits"), "found.cost")


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """A row per conversation of ``repair_conversations``: ``conv_id, gaps, blank, duplicate,
    truncated, illegal, cost, audit``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't follow each
    other, and ``audit`` is the letters of all edits.
    """
    number = lambda letter: F.sum(F.length(F.regexp_replace("faults", f"[^{letter}]", "")))
    legal = F.regexp_count("roles", F.lit(LEGAL_PAIRS))
    ends = F.struct("stretch", F.left("roles", F.lit(1)).alias("first"), F.right("roles", F.lit(1)).alias("last"),
                    F.array_join("edits.edit", "").alias("edits"))
    found = repaired.groupBy("conv_id").agg(
        F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turn_numbers"), F.lit(0)).alias("gaps"),
        number("b").alias("blank"), number("d").alias("duplicate"), number("t").alias("truncated"),
        F.sum(F.length("roles") - 1 - legal).alias("inside"), F.sum("cost").alias("cost"), F.sort_array(F.collect_list(ends)).alias("ends"))
    borders = F.zip_with(F.col("ends.last"), F.slice("ends.first", 2, F.size("ends")), lambda a, b: F.concat(a, b))
    illegal = F.size(F.filter(borders, lambda pair: ~pair.isin("su", "ua", "au")))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("inside") + illegal).alias("illegal"), "cost",
                        F.array_join("ends.edits", "").alias("audit"))
