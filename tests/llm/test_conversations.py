"""Conversation repair against a search of all edit lists. All turns are made up."""

import hashlib
import itertools
import random
import re

import pytest

from leaguelens.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(turns):
    """Tries every list of edits with at most two insertions in a row."""
    best = None
    places = [[""] + [e for e in ("K", "R", "D")] for _ in turns]
    for edits in itertools.product(*[p[1:] for p in places]):
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            cost, audit, options = 3 * sum(inserts), "", [""]
            for i, n in enumerate(inserts):
                audit += "I" * n
                options = [o + "".join(x) for o in options for x in itertools.product("ua", repeat=n)]
                if i == len(turns):
                    break
                initial, fault = turns[i]
                edit = edits[i]
                audit += edit
                if edit != "D" and fault in "bd":
                    cost = 10**6
                cost += {"K": 0, "R": 3, "D": 4}[edit] + (3 if edit != "D" and fault == "t" else 0)
                if edit == "K":
                    options = [o + initial for o in options]
                elif edit == "R":
                    options = [o + x for o in options for x in "ua"]
            if any(re.fullmatch("(s?(ua)+)?", o) for o in options):
                best = min(best or (10**9, ""), (cost, audit))
    return best


def test_cheapest_edits_match_a_search_of_all():
    draw = random.Random(5)
    for _ in range(60):
        turns = [(draw.choice("sua-"), draw.choice("----btd")) for _ in range(draw.randint(0, 3))]
        assert c.cheapest_edits("".join(a + b for a, b in turns)) == brute_force(turns), turns


def test_long_conversations_are_repaired_in_stretches(monkeypatch):
    draw = random.Random(6)
    turns = "".join(draw.choice("sua-") + draw.choice("---btd") for _ in range(300))
    whole = c.cheapest_edits(turns)
    monkeypatch.setattr(c, "STRETCH", 7)
    c.cheapest_edits.cache_clear()
    assert c.cheapest_edits(turns) == whole
    c.cheapest_edits.cache_clear()


def plain(rows):
    """The report and digest of one conversation, by the definition."""
    rows = sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))
    seen, turns, faults = set(), [], {"b": 0, "d": 0, "t": 0, "-": 0}
    for _, role, text in rows:
        end = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        fault = "b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t"
        seen.add((role, text))
        faults[fault] += 1
        turns.append((role[0] if role and role[0] in "sua" else "-", fault))
    cost, audit = c.cheapest_edits("".join(a + b for a, b in turns))
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    lines, left = [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit in "IR":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, faults["b"], faults["d"], faults["t"], illegal, cost, audit, digest


def test_repair_matches_the_definition(spark):
    draw = random.Random(7)
    texts = ["Made up.", "Not ended", "", None, " \t\n", "Is it?", "Yes!  \n", "é.", "long " * 5000 + "."]
    rows = [(k, draw.choice([None, *range(6)]), draw.choice(["user", "assistant", "system", "tool", "", None]), draw.choice(texts))
            for k in range(80) for _ in range(draw.randint(1, 9))]
    rows += rows[:20]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", cost long, place string")
    got = {r[0]: tuple(r)[1:] for r in c.repair_digests(df).collect()}
    want = {k: plain([r[1:] for r in rows if r[0] == k]) for k in {r[0] for r in rows}}
    assert got == want


def test_no_conversations_and_no_ids(spark):
    assert c.repair_digests(spark.createDataFrame([], SCHEMA)).collect() == []
    nameless = c.repair_digests(spark.createDataFrame([(None, 1, "user", "Made up."), (None, 2, "assistant", "So it is.")], SCHEMA)).collect()
    assert [(r.conv_id, r.audit) for r in nameless] == [(None, "KK")]


@pytest.mark.parametrize("row", [("user", "x."), ("system", "x."), ("assistant", "x")])
def test_one_turn(spark, row):
    r = c.repair_digests(spark.createDataFrame([(1, 0, *row)], SCHEMA)).first()
    assert (r.cost, r.audit) == brute_force([(row[0][0], "-" if row[1][-1] == "." else "t")])
