import hashlib
import itertools
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from quayside.llm import conversations
from quayside.llm.conversations import EMPTY, MISSING, plan_repairs, repaired_digests, repaired_turns, report

SPACE = " \t\n\x0b\f\r"


def plain_faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        stripped = text.rstrip(SPACE)
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen else "" if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def plain_repair(rows, faults):
    """Cheapest edits, found by trying all; the state is what has been said so far, in short."""

    @lru_cache(None)
    def best(i, said, inserted):
        options = [(0, "", ())] if i == len(rows) and said in ("", "a") else []
        if inserted < 3:
            for role in ("user", "assistant"):
                options += follow(i, said, role, "", "I", 3, i, inserted + 1)
        if i < len(rows):
            _, role, text = rows[i]
            options.append(joined(4, "D", (), best(i + 1, said, 0)))
            if faults[i] not in ("blank", "duplicate"):
                late = 3 * (faults[i] == "truncated")
                options += follow(i, said, role, text, "K", late, i + 1, 0)
                for new in ("user", "assistant"):
                    options += follow(i, said, new, text, "R", 3 + late, i + 1, 0)
        return min((o for o in options if o), key=lambda o: o[:2], default=None)

    def joined(cost, edit, lines, rest):
        return rest and (cost + rest[0], edit + rest[1], (*lines, *rest[2]))

    def follow(i, said, role, text, edit, cost, after, inserted):
        if not role or said + role[0] not in ("s", "u", "su", "ua", "au"):
            return []
        return [joined(cost, edit, (f"{role}:{text}",), best(after, role[:1], inserted))]

    return best(0, "", 0)


def plain_report(rows):
    """rows: (turn, role, text) of one conversation."""
    rows = [(t, r or "", x or "") for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    faults = plain_faults(rows)
    turns = {t for t, _, _ in rows if t is not None}
    cost, edits, lines = plain_repair(rows, faults)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, edits, digest


# Made-up turns for the test.
TEXTS = ["Hi.", "Hi.", "Yes!", "No", "and", "", " \n", "Ok?  ", "é", None]


@pytest.mark.parametrize("block", [4096, 3, 1])
def test_same_as_trying_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    rows = []
    for conv_id in [None, *range(150)]:
        for turn in range(rng.randint(1, 11)):
            number = None if rng.random() < 0.05 else turn + (rng.random() < 0.1)
            text = rng.choice(TEXTS) if rng.random() < 0.5 else f"{turn} {rng.choice('ab')}."
            rows.append((conv_id, number, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]), text, 0, "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block int, digest string")
    plan = plan_repairs(turns)
    digests = repaired_digests(turns, plan)
    found = report(plan).alias("r").join(digests.alias("d"), F.col("r.conv_id").eqNullSafe(F.col("d.conv_id")), "left").select("r.*", "sha256").collect()
    assert len(found) == 151
    for conv_id, *got in map(tuple, found):
        assert tuple(got) == plain_report([r[1:4] for r in rows if r[0] == conv_id]), conv_id
    spread = sorted(repaired_turns(turns, plan).collect(), key=lambda r: (r.conv_id is not None, r.conv_id or 0, r.block, r.place))
    lines = {c: "\n".join(f"{r.role}:{r.text}" for r in own) for c, own in itertools.groupby(spread, lambda r: r.conv_id)}
    assert {c: hashlib.sha256(t.encode()).hexdigest() for c, t in lines.items()} == dict(map(tuple, digests.collect()))


def test_halves_meet_at_the_first_of_the_cheapest_edits():
    rng = random.Random(1)
    for _ in range(300):
        marks = "".join(rng.choice("sua?") + rng.choice("---tbd") for _ in range(rng.randint(1, 40)))
        paths = {EMPTY: (0, "")}
        for i in range(0, len(marks), 2):
            options = [(to, (cost + c, edits + e)) for s, (cost, edits) in paths.items() for to, (c, e) in conversations._steps(marks[i : i + 2], s).items()]
            paths = {to: min(o for t, o in options if t == to) for to, _ in options}
        end = min(paths, key=lambda s: (paths[s][0] + 3 * MISSING[s], paths[s][1]))
        assert conversations.least_edits(marks, EMPTY, end) == paths[end][1]


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    plan = plan_repairs(turns)
    assert report(plan).count() == repaired_turns(turns, plan).count() == repaired_digests(turns, plan).count() == 0
