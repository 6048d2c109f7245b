import itertools
import random
import re

from reelfit.llm.conversation_repair import Survivors, repair_conversations, repair_summaries

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string, cost string"


def cheapest(rows):
    """Every way to edit ``rows`` (initial, must go, truncated), tried out."""
    best = None
    for edits in itertools.product("KRD", repeat=len(rows)):
        if any(e != "D" and must_go for e, (_, must_go, _) in zip(edits, rows)):
            continue
        # Inserted turns: up to two before each row and at the end.
        for inserted in itertools.product(range(3), repeat=len(rows) + 1):
            cost, audit, roles = 0, "", ""
            for i, n in enumerate(inserted):
                for e in "I" * n + (edits[i] if i < len(rows) else ""):
                    initial, _, truncated = rows[i] if e != "I" else (None, None, False)
                    audit += e
                    cost += {"K": 0, "R": 2, "D": 3, "I": 2}[e] + (truncated and e != "D")
                    if e != "D":
                        roles += initial if e == "K" else ("a" if roles[-1:] == "u" else "u")
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = (cost, audit)
    return best


def test_edits_are_the_cheapest_and_first_in_order():
    draw = random.Random(1)
    for n in (0, 1, 2, 3, 4):
        for _ in range(1 if n == 0 else 40):
            rows = [(draw.choice("suaax"), draw.random() < 0.15, draw.random() < 0.2) for _ in range(n)]
            rows = [(initial, gone, cut and not gone) for initial, gone, cut in rows]
            survivors, edits = Survivors(), []
            for row in rows:
                survivors.add(row, *row)
                edits += survivors.settled()
            cost = min(survivors.best[s][0] for s in (0, 3) if s in survivors.best)
            edits += survivors.finish()
            assert (cost, "".join(e.name for e in edits)) == cheapest(rows), rows


def test_few_edits_stay_undecided():
    draw = random.Random(2)
    for roles in ("ua", "suax"):
        survivors, settled = Survivors(), 0
        for i in range(5000):
            survivors.add((i,), draw.choice(roles), draw.random() < 0.1, draw.random() < 0.1)
            settled += sum(edit.row is not None for edit in survivors.settled())
            assert i - settled < 100, roles


def test_a_run_of_system_turns_is_decided_by_its_end():
    for n, audit in ((20_000, "DK" + "R" * 19_998), (20_001, "K" + "R" * 20_000)):
        survivors = Survivors()
        for i in range(n):
            survivors.add((i,), "s", False, False)
        edits = [*survivors.settled(), *survivors.finish()]
        assert "".join(e.name for e in edits) == audit


def test_faults_and_repaired_turns(spark):
    # Made-up conversations.
    rows = [
        (1, None, "system", "Be brief."), (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."),
        (1, 4, "user", "And now"), (1, 5, "user", " \n"), (1, 6, "assistant", "Hi. "),
        (2, 3, "assistant", None), (2, 3, None, "Yes!"),
        (3, 0, "user", "Why?"), (3, 0, "user", "Why?"), (3, 9, "user", "Why?"), (None, 1, "user", "Who?"),
    ]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    edits = repair_conversations(table).collect()
    of = {i: [e for e in edits if e["conv_id"] == i] for i in (1, 2, 3)}
    assert len(edits) == sum(map(len, of.values()))
    assert [(e["edit"], e["role"], e["fault"]) for e in of[1]] == [
        ("K", "system", None), ("K", "user", None), ("K", "assistant", None), ("D", "assistant", "duplicate"),
        ("K", "user", "truncated"), ("D", "user", "blank"), ("K", "assistant", None),
    ]
    assert [(e["edit"], e["fault"]) for e in of[2]] == [("D", None), ("D", "blank")]
    assert [(e["edit"], e["fault"], e["text"]) for e in of[3]] == [
        ("K", None, "Why?"), ("D", "duplicate", "Why?"), ("D", "duplicate", "Why?"), ("I", None, ""),
    ]
    got = {r["conv_id"]: r for r in repair_summaries(repair_conversations(table)).collect()}
    assert [tuple(got[i])[1:8] for i in (1, 2, 3)] == [
        (2, 1, 1, 1, 2, 7, "KKKDKDK"), (0, 1, 0, 0, 1, 6, "DD"), (8, 0, 2, 0, 2, 8, "KDDI"),
    ]
    assert repair_summaries(repair_conversations(table.limit(0))).count() == 0
