"""Conversation repair against a plain search that keeps every edit string."""

import random

import pytest

from basketflow.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string"
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
ROLES = {"u": "user", "a": "assistant"}
IMPOSSIBLE = (10 ** 9, "", ())


def plain_repair(messages):
    """Least ``cost, edits, lines`` from the back, for ``role, text, fault`` messages."""

    def with_insertions(best):
        for _ in range(3):
            for state in range(4):
                for r, role in ROLES.items():
                    if (state, r) in AFTER:
                        cost, edits, lines = best[AFTER[state, r]]
                        best[state] = min(best[state], (cost + 3, "I" + edits, ((role, ""),) + lines))
        return best

    best = with_insertions([(0, "", ()), IMPOSSIBLE, IMPOSSIBLE, (0, "", ())])
    for role, text, fault in reversed(messages):
        before = []
        for state in range(4):
            cost, edits, lines = best[state]
            ways = [(cost + 4, "D" + edits, lines)]
            for r in "sua" if fault in ".t" else "":
                if (state, r) in AFTER:
                    cost, edits, lines = best[AFTER[state, r]]
                    cost += 3 * (fault == "t")
                    if role[:1] == r:
                        ways.append((cost, "K" + edits, ((role, text),) + lines))
                    if r in ROLES:
                        ways.append((cost + 3, "R" + edits, ((ROLES[r], text),) + lines))
            before.append(min(ways))
        best = with_insertions(before)
    return best[0]


@pytest.fixture(scope="module")
def conversations():
    """Random conversations, made up for the test, with every kind of fault."""
    rng = random.Random(5)
    found = {}
    for conv in range(150):
        rows = []
        for turn in range(rng.randrange(14)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "bot", ""])
            text = rng.choice(["Yes.", "No!", "Why", " \n", "", "Fine. \t", "é?", f"Text {turn}.", f"Text {turn}", "　"])
            rows += [(conv, rng.choice([turn, turn, turn + 1, None]), role, text)] * rng.choice([1, 1, 1, 2])
        found[conv] = rows
    return found


@pytest.mark.parametrize("stretch", [2, 1024])
def test_repair_equals_plain_search(spark, conversations, stretch):
    rows = [row for conv in conversations.values() for row in conv]
    repaired = turns.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), stretch)
    edits = {}
    for part in sorted(repaired.collect(), key=lambda r: (r["conv_id"], r["stretch"])):
        edits.setdefault(part["conv_id"], []).extend(part["edits"])
    reports = {r["conv_id"]: r for r in turns.conversation_reports(repaired).collect()}
    assert reports.keys() == {row[0] for row in rows}
    for conv, messages in conversations.items():
        if not messages:
            continue
        messages = sorted((t is not None, t or 0, role, text) for _, t, role, text in messages)
        seen, judged = set(), []
        for _, _, role, text in messages:
            last = text.strip(" \t\n\r\v\f")[-1:]
            fault = "b" if not last else "d" if (role, text) in seen else "." if last in ".!?" else "t"
            seen.add((role, text))
            judged.append((role, text, fault))
        cost, audit, lines = plain_repair(judged)
        report, faults = reports[conv], [fault for *_, fault in judged]
        assert (report["cost"], report["audit"]) == (cost, audit)
        assert [(e["role"], e["text"]) for e in edits[conv] if e["edit"] != "D"] == list(lines)
        assert [report[c] for c in ("blank", "duplicate", "truncated")] == [faults.count(x) for x in "bdt"]
        roles = [role[:1] for role, *_ in judged]
        assert report["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        numbers = {t for known, t, *_ in messages if known}
        assert report["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_odd_rows(spark):
    """Nulls in every column, a very long text, and no rows at all."""
    long_text = "word " * 100_000 + "end."
    rows = spark.createDataFrame([(None, None, None, None), (None, 1, "user", long_text), (1, None, None, "Hi.")], SCHEMA)
    rows = rows.selectExpr("*", "'x' as stretch", "1 as edits")
    got = {r["conv_id"]: [tuple(e) for e in r["edits"]] for r in turns.repair_conversations(rows, 5_000).collect() if r["stretch"] >= 0 or r["conv_id"]}
    assert got == {None: [("K", 1, "user", long_text), ("I", None, "assistant", "")], 1: [("D", None, "", "Hi.")]}
    assert turns.conversation_reports(turns.repair_conversations(rows.limit(0))).collect() == []
