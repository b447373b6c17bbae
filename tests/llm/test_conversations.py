"""Conversation repair against every possible list of edits on short rows."""

import hashlib
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from blotter.llm import conversations

# Made up for the test: (conv_id, turn, role, text).
TURNS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
    (2, 0, "user", "One"), (2, 1, "user", "Two."), (2, 3, "assistant", "   "),
    (3, None, "system", "Rules."), (3, 2, "assistant", "Yes."), (3, 5, None, None),
    (4, 0, "assistant", "A."), (4, 0, "assistant", "A."), (4, 7, "assistant", "A."),
    (5, 1, "tool", "x"), (5, 2, "system", "y?"), (5, 3, "user", "z. \n"),
    (6, None, "user", ""), (7, 0, "user", "a\nb."), (7, 1, "user", "c."), (7, 2, "user", "d"),
    (8, 1, "", "No role."), (8, 2, "assistant", "End"), (None, 1, "user", "Nobody's."),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        body = re.sub(r"[ \t\n\v\f\r]+\Z", "", text)
        out.append("blank" if not re.search(r"[^\x20\x09-\x0D]", text) else "duplicate" if (role, text) in seen
                   else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """Try all lists of edits with all roles they may give."""
    found, best = faults(rows), None
    for n in range(len(rows) + 4):
        for edits in product("DIKR", repeat=n):
            if sum(e != "I" for e in edits) != len(rows):
                continue
            for roles in product(("user", "assistant"), repeat=sum(e in "IR" for e in edits)):
                given, i, out, cost = iter(roles), 0, [], 0
                for e in edits:
                    if e == "I":
                        out.append((next(given), ""))
                        cost += 2
                        continue
                    if e == "D":
                        cost += 3
                    else:
                        cost += 2 * (e == "R") + (found[i] == "truncated") + 1000 * (found[i] in ("blank", "duplicate"))
                        out.append((next(given) if e == "R" else rows[i][0], rows[i][1]))
                    i += 1
                initials = "".join(role[:1] or "-" for role, _ in out)
                if re.fullmatch("(s?(ua)+)?", initials):
                    best = min(best or (10 ** 9,), (cost, "".join(edits), "\n".join(f"{r}:{t}" for r, t in out)))
    return best


@pytest.mark.parametrize("chunk_turns", [1, 2, 10_000])
def test_repairs_match_every_possible_list_of_edits(spark, chunk_turns):
    turns = spark.createDataFrame(TURNS, SCHEMA).withColumn("chunk", F.lit("own column"))
    got = {r.conv_id: r for r in conversations.audit_conversations(turns, chunk_turns).collect()}
    by_conv = {}
    for conv, turn, role, text in TURNS:
        if conv is not None:
            by_conv.setdefault(conv, []).append((turn, role or " " if role is None else role, " " if text is None else text))
    assert set(got) == set(by_conv)
    for conv, rows in by_conv.items():
        numbers = [t for t, _, _ in rows if t is not None]
        said = [(role, text) for _, role, text in rows]
        cost, audit, text = cheapest(said)
        initials = "".join(r[:1] or "-" for r, _ in said)
        found = faults(said)
        r = got[conv]
        assert (r.cost, r.audit) == (cost, audit), conv
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest(), conv
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert [r.blank, r.duplicate, r.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))


def test_chunks_give_the_same_edits_as_whole_conversations(spark):
    """Made-up roles in a long conversation, cut at any place."""
    letters = "".join(r + f for r, f in zip("uausuaxaauua" * 30, "..t.b..d.t" * 36))
    whole = conversations.trace(letters, conversations.FINISH, True)[0]
    after, pieces = conversations.FINISH, []
    for start in range(len(letters) - 14, -1, -14):
        pieces.append((letters[start:start + 14], after, start + 14 == len(letters)))
        after = conversations.costs_before(letters[start:start + 14], after)
    rest = letters[:len(letters) % 14]
    if rest:
        pieces.append((rest, after, False))
    state, edits, cost = 0, "", 0
    for piece in reversed(pieces):
        more, state, paid = conversations.trace(*piece)[state]
        edits, cost = edits + more, cost + paid
    assert (edits, cost) == (whole[0], whole[2])


def test_no_turns_give_no_conversations(spark):
    assert conversations.audit_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
