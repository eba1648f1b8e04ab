import hashlib
import random
import re
from itertools import product

from jobtrail.llm import conversation_repair as R

LEGAL = re.compile("(s?(ua)+)?")
SPACES = "\t\n\x0b\x0c\r "


def all_edits(turns):
    """Cost and audit of every way to repair turns given as (role initial, fault), with two insertions a gap at most."""
    gaps = ["", "u", "a", "ua", "au"]
    choices = []
    for initial, fault in turns:
        cut = 3 if fault == "truncated" else 0
        stay = [(cut, "K", initial), (3 + cut, "R", "u"), (3 + cut, "R", "a")]
        choices.append([(4, "D", "")] + (stay if fault not in ("blank", "duplicate") else []))
    for added in product(gaps, repeat=len(turns) + 1):
        for edits in product(*choices):
            roles = added[0] + "".join(role + more for (*_, role), more in zip(edits, added[1:]))
            if LEGAL.fullmatch(roles):
                audit = "I" * len(added[0]) + "".join(e + "I" * len(more) for (_, e, _), more in zip(edits, added[1:]))
                yield sum(c for c, *_ in edits) + 3 * sum(map(len, added)), audit


def kinds(turns):
    return bytes((R.LAST.index(i) if i in R.LAST else 0) + 4 * R.FAULTS.index(f) for i, f in turns)


def test_cheapest_edits_are_the_least_of_all():
    random.seed(4)
    assert R.cheapest_edits(b"") == (0, "")
    for n in (1, 2, 3):
        for _ in range(30 if n < 3 else 12):
            turns = [(random.choice("suat"), random.choice(["", "", *R.FAULTS])) for _ in range(n)]
            assert R.cheapest_edits(kinds(turns)) == min(all_edits(turns)), turns


def test_blocks_change_nothing():
    random.seed(6)
    for n in (5, 40, 300):
        for _ in range(20):
            own = bytes(random.randrange(16) if random.random() < 0.5 else 2 + i % 2 for i in range(n))
            whole = R.cheapest_edits(own)
            assert all(R.cheapest_edits(own, block) == whole for block in (1, 2, 3, 7, 64))


#: Conversations made up for the tests.
TURNS = [
    (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hello!"), (1, 2, "user", "What is up?"),
    (2, 0, "system", "Be brief."), (2, 1, "user", "Why? "), (2, 1, "user", "Why? "), (2, 5, "assistant", "It was cut"),
    (3, 1, "assistant", " \n"), (3, 2, None, None), (4, None, "user", "No number."), (4, None, "tool", "x."),
    (4, 3, "assistant", "Three."), (None, 0, "user", "No id."), (6, 0, "assistant", "漢字 \x00 odd."), (7, 0, "", "."),
]


def plain_report(turns):
    turns = sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0))
    own, seen = [], set()
    for _, _, role, text in turns:
        role, text = " " if role is None else role, " " if text is None else text
        fault = "blank" if not text.strip(SPACES) else "duplicate" if (role, text) in seen else \
            "truncated" if text.strip(SPACES)[-1] not in ".!?" else ""
        seen.add((role, text))
        own.append((role, text, fault))
    numbers = {t[1] for t in turns} - {None}
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(own, own[1:])]
    cost, audit = min(all_edits([(r[:1] or "?", f) for r, _, f in own]))
    lines, last, rest = [], "", iter(own)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)[:2]
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            lines.append(f"{role}:{text}")
            last = role[0]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(f == fault for *_, f in own) for fault in R.FAULTS[1:]),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, "\n".join(lines))


def test_reports_and_turns_of_odd_conversations(spark):
    schema = "conv_id bigint, turn bigint, role string, text string, audit string, counts int"
    turns = spark.createDataFrame([(*t, "x", 1) for t in TURNS], schema).repartition(4)
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id bigint")
    got = {r.conv_id: tuple(r)[1:] for r in R.repaired_conversations(turns, ids).collect()}
    want = {i: plain_report([t for t in TURNS if t[0] == i]) for i in {t[0] for t in TURNS} - {4}}
    want[9] = (0,) * 6 + ("", "")
    # the two turns without number stand in the order of a hash
    want[4] = min((plain_report([t for t in order if t[0] == 4]) for order in (TURNS, TURNS[::-1])),
                  key=lambda r: hashlib.sha256(r[-1].encode()).hexdigest() != got[4][-1])
    assert got == {i: (*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest()) for i, r in want.items()}
    lines = {}
    for r in sorted(R.repaired_turns(turns).collect(), key=lambda r: r.position):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {i: r[-1].split("\n") if i != 3 else [] for i, r in want.items() if r[-1]}
    assert R.repaired_conversations(turns.limit(0)).collect() == []
