"""Formatting and repair of conversations; all turns are made up for the tests."""

import itertools
import random

from pyspark.sql import functions as F

from strideframe.llm import chat_format, conversation_repair, queries

SCHEMA = "conv_id long, turn long, role string, text string, segments string, state long"


def frame(spark, rows):
    """Turns with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA).repartition(3)


def odd_texts():
    marks = [m for pair in (*chat_format.ROLE_MARKS.values(), chat_format.NAME_MARKS, chat_format.TEXT_MARKS) for m in pair]
    rng = random.Random(1)
    pieces = [*marks, "<s>", "\\", "[", "<", "/", "INST]", "s>", "\n", " ", "word", "é", "$1"]
    mixed = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(300)]
    return [*marks, "[\\INST]", "[\\\\INST]", "<\\/s>", "", None, " ", "x" * 200_000, "[INST]" * 5_000, *mixed]


def test_conversations_come_back_from_their_format(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "system", "tool [TEXT]", "", None]
    rows = [(k % 40, rng.choice([None, k, k, 7]), rng.choice(roles), t) for k, t in enumerate(odd_texts())]
    rows += [rows[0], (None, 1, "user", "no id"), (None, 2, "assistant", "none")]
    out = chat_format.format_conversations(frame(spark, rows)).withColumn("read", chat_format.read_turns(F.col("formatted"))).collect()
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    assert len(out) == 41
    for c in out:
        expected = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == c["conv_id"]), key=key)]
        assert [tuple(t) for t in c["read"]] == expected
        assert "".join(s["text"] for s in c["segments"]) == c["formatted"]
        assert c["formatted"].count("[INST]") == sum(role == "user" for role, _ in expected)
        assert sum(s["loss"] for s in c["segments"]) == sum(role == "assistant" for role, _ in expected)


def test_plain_texts_stay_as_they_are(spark):
    rows = [(1, 0, "user", "a [b] </b> \\ c"), (1, 1, "assistant", "ok")]
    assert chat_format.format_conversations(frame(spark, rows)).first()["formatted"] == "[INST]a [b] </b> \\ c[/INST][OUT]ok</s>"


def cheapest(letters):
    """The least cost and audit over all edit sequences, by trying them in order of cost."""
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {(0, ""): (0, "")}
    done = {}
    while best:
        place = min(best, key=lambda k: (best[k], k))
        cost, audit = best.pop(place)
        done[place] = (cost, audit)
        at, state = place
        steps = [(at, following[state], 2, "I")]
        if at < len(letters):
            letter = letters[at]
            steps.append((at + 1, state, 3, "D"))
            if letter != "x":
                extra = letter.isupper()
                steps.append((at + 1, following[state], 2 + extra, "R"))
                if letter.lower() == following[state] or (letter.lower() == "s" and not state):
                    steps.append((at + 1, letter.lower(), extra, "K"))
        for a, s, c, edit in steps:
            new = (cost + c, audit + edit)
            if (a, s) not in done and new < best.get((a, s), (1 << 60, "")):
                best[(a, s)] = new
    return min(done[(len(letters), s)] for s in ("", "a"))


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(4)
    signatures = ["".join(p) for n in range(4) for p in itertools.product("xsuaoSUAO", repeat=n)]
    signatures += ["".join(rng.choice("xsuaSUA") for _ in range(rng.randint(4, 30))) for _ in range(300)]
    given = spark.createDataFrame([(s[::-1],) for s in signatures], "ending string")
    found = conversation_repair.plan_repairs(given).collect()
    assert len(found) == len(set(signatures))
    for r in found:
        assert (r["cost"], r["audit"]) == cheapest(r["ending"][::-1]), r


def test_a_very_long_conversation(spark):
    given = spark.createDataFrame([("au" * 100_000,)], "ending string")
    row = conversation_repair.plan_repairs(given).first()
    assert (row["cost"], row["audit"]) == (0, "K" * 200_000)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Cut sho"),
        (1, 1, "assistant", "Cut sho"),
        (1, 4, "assistant", "Done."),
        (2, 0, "user", " \n"),
        (2, None, None, None),
        (None, 3, "user", "Hello?"),
    ]
    out = {r["conv_id"]: r for r in conversation_repair.repair_conversations(frame(spark, rows)).collect()}
    first = out[1]
    assert [first[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [2, 0, 1, 1, 3, 6, "KRDK"]
    assert [tuple(t) for t in first["turns"]] == [("system", "Be brief."), ("user", "Cut sho"), ("assistant", "Done.")]
    assert (out[2]["blank"], out[2]["audit"], out[2]["turns"]) == (2, "DD", [])
    assert [tuple(t) for t in out[None]["turns"]] == [("user", "Hello?"), ("assistant", "")]
    digests = queries.repaired_conversations(frame(spark, rows), spark.createDataFrame([(1,), (1,), (9,)], "conv_id long")).collect()
    assert sorted((r["conv_id"], r["cost"], r["audit"]) for r in digests) == [(1, 6, "KRDK"), (9, 0, "")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert chat_format.format_conversations(none).collect() == []
    assert conversation_repair.repair_conversations(none).collect() == []
