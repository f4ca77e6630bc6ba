import hashlib
import itertools
import random
import re

import pytest

from shelfwise.llm.conversations import repair, repair_report

SOUND = re.compile(r"(s?(ua)+)?")


def plain_report(turns):
    """The same by trying all edits of a short conversation, cheapest and first by letter."""
    rows = sorted(((t, r or " ", x or " ") if x != "" else (t, r or " ", "") for t, r, x in turns),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen
                      else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    most = 4 * len(rows)
    best = None

    def go(i, out, cost, audit):
        nonlocal best
        if cost > (best[0] if best else most):
            return
        if i == len(rows) and SOUND.fullmatch("".join(o[0][:1] or "?" for o in out)):
            found = (cost, audit, "\n".join(f"{r}:{t}" for r, t in out))
            best = min(best or found, found)
        for role in ("user", "assistant"):
            go(i, [*out, (role, "")], cost + 3, audit + "I")
        if i < len(rows):
            _, role, text = rows[i]
            go(i + 1, out, cost + 4, audit + "D")
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 if faults[i] else 0
                go(i + 1, [*out, (role, text)], cost + extra, audit + "K")
                for other in ("user", "assistant"):
                    go(i + 1, [*out, (other, text)], cost + extra + 3, audit + "R")

    go(0, [], 0, "")
    numbers = {t for t, *_ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows)]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in (
        "blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), best[0], best[1],
        hashlib.sha256(best[2].encode()).hexdigest())


def test_repair_equals_trying_all_edits(spark):
    rng = random.Random(5)  # made-up turns
    roles, texts = ["user", "assistant", "system", "tool", None], ["Hi.", "Yes!", "Well", "And then", " \n", "", None, "ok. ", "a.b"]
    conversations = {c: [(rng.choice([None, *range(6)]), rng.choices(roles, [4, 4, 2, 1, 1])[0], rng.choice(texts))
                         for _ in range(rng.randint(1, 5))] for c in range(250)}
    rows = [(c, *t, c) for c, turns in conversations.items() for t in turns]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int").repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(df).collect()}
    assert found == {c: plain_report(turns) for c, turns in conversations.items()}


def test_long_conversation_over_many_batches(spark):
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(30_001)]
    df = spark.createDataFrame([*turns, (None, 0, "user", "Alone?")], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in repair_report(df).collect()}
    assert found[1].cost == 3 and found[1].audit == "K" * 30_001 + "I" and found[1].duplicate == 0
    assert found[None].audit == "KI"
    want = "\n".join([*(f"{r}:{t}" for _, _, r, t in turns), "assistant:"])
    assert found[1].repaired_sha256 == hashlib.sha256(want.encode()).hexdigest()


def test_edits_keep_their_texts(spark):
    df = spark.createDataFrame([(1, 1, "assistant", "Hello."), (1, 2, "user", "Help me."), (1, 3, "user", "Help me.")],
                               "conv_id long, turn long, role string, text string")
    assert [(r.edit, r.role, r.text, r.fault) for r in repair(df).collect()] == [
        ("I", "user", "", None), ("K", "assistant", "Hello.", None), ("K", "user", "Help me.", None),
        ("D", None, "Help me.", "duplicate"), ("I", "assistant", "", None)]


@pytest.mark.parametrize("function", [repair, repair_report])
def test_no_turns(spark, function):
    assert function(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
