"""Cheapest repairs of conversations, against a search over all edits; the turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from payrisk.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string"
COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def first_faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else
                      "truncated" if words[-1] not in ".!?" else "sound")
        seen.add((role, text))
    return faults


def cheapest(turns, faults):
    """Try edits in order of cost and then of audit, until one gives a well-formed conversation."""
    queue, tried = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, initials, lines = heapq.heappop(queue)
        state = at, initials[-1:], len(initials) == 1
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, "\n".join(lines)
        if state in tried or not re.fullmatch("s?(ua)*u?", initials):
            continue
        tried.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, initials + role[0], (*lines, f"{role}:")))
        if at == len(turns):
            continue
        (role, text), fault = turns[at], faults[at]
        heapq.heappush(queue, (cost + 4, audit + "D", at + 1, initials, lines))
        if fault in ("sound", "truncated"):
            extra = 3 * (fault == "truncated")
            heapq.heappush(queue, (cost + extra, audit + "K", at + 1, initials + role[0], (*lines, f"{role}:{text}")))
            for other in ("user", "assistant"):
                heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, initials + other[0], (*lines, f"{other}:{text}")))


def by_hand(rows, ids):
    groups = defaultdict(list)
    for conv, turn, role, text in rows:
        groups[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    result = {}
    for conv in ids:
        ordered = sorted(groups[conv])
        turns, numbers = [r[2:] for r in ordered], {r[1] for r in ordered if r[0]}
        faults, roles = first_faults(turns), [r[0] for r, _ in turns]
        cost, audit, text = cheapest(turns, faults)
        result[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                        sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                        cost, audit, hashlib.sha256(text.encode()).hexdigest())
    return result


def results(df):
    return {r.conv_id: tuple(r[c] for c in COLUMNS) for r in df.collect()}


def test_repairs_are_the_cheapest(spark):
    random.seed(3)
    roles, texts = ["user", "assistant", "assistant", "user", "system", "tool", None], ["Hi.", "Yes!", "no", " ", "", None, "é?\n", "a.b"]
    rows = [(conv, random.choice([None, *range(12)]), random.choice(roles), random.choice(texts) if random.random() < .5 else f"{i}.")
            for conv in range(300) for i in range(random.randrange(1, 9))]
    rows += [(None, 1, "user", "Hello."), (None, 2, "assistant", "Hello.")]
    ids = [*range(302), None]
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert results(got) == by_hand(rows, ids)


def test_a_long_conversation_and_none(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(30_000)]
    got = results(repair_conversations(spark.createDataFrame(rows, SCHEMA)))
    assert got[1][-3:-1] == (0, "K" * 30_000)
    assert got[1][-1] == hashlib.sha256("\n".join(f"{r}:{t}" for *_, r, t in rows).encode()).hexdigest()
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
