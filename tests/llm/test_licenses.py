import math
import random
import re

from jobtrail.llm import licenses as L
from tests.llm.conftest import ODD

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def blocks(words, template, threshold, slack):
    """Every stretch between two of the template's words that holds enough of them, overlapping ones joined."""
    t = WORD.findall(lowered(template))
    width, found = max(len(t), math.floor(len(t) * slack)), []
    for i in (i for i, w in enumerate(words) if w in t):
        held = set()
        for j in range(i, min(i + width, len(words))):
            held |= {words[j]} & set(t)
            if words[j] in t and len(held) / len(set(t)) >= threshold - 1e-9:
                if found and i <= found[-1][1]:
                    found[-1] = (found[-1][0], max(found[-1][1], j), max(found[-1][2], len(held) / len(set(t))))
                else:
                    found.append((i, j, len(held) / len(set(t))))
    return found


def brute(doc_id, text, threshold=0.8, slack=1.25):
    words = WORD.findall(lowered(text))
    places, base = [], set()
    for phrase, label in L.PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(p)] == p]
        places += at
        base |= {label} if at else set()
    found = sorted(((label, *block) for template, label in L.TEMPLATES.items()
                    for block in blocks(words, template, threshold, slack)), key=lambda b: (b[1], b[2], b[0]))
    score = 1.0 if base else max((b[3] for b in found), default=0.0)
    return (doc_id, len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | {b[0] for b in found})), score, found)


def plain(row):
    return (*row[:-1], [tuple(b) for b in row.blocks])


def test_same_as_trying_every_block(table):
    rng = random.Random(6)
    pool = [*L.PHRASES, *L.TEMPLATES, "Under the MIT License", "the", "license", "rights", "é", "word", "CC BY-NC 4.0"]
    rows = []
    for i in range(200):
        words = " ".join(rng.choices(pool, k=rng.randrange(6))).split()
        rows.append((i, "-".join(w for w in words if rng.random() > 0.12)))
    got = sorted((plain(r) for r in L.license_statements(table(rows)).collect()), key=lambda r: r[0])
    assert got == [brute(*r) for r in rows]
    assert len({r[6] for r in got}) > 10 and max(len(r[8]) for r in got) > 3


def test_every_block_of_a_long_text_is_found(spark, table):
    # a license text made up for the test, given as a table
    words = [f"w{i}" for i in range(300)]
    templates = spark.createDataFrame([(" ".join(words), "long"), (None, "none")], "text string, label string")
    filler = ["x"] * 1000
    text = " ".join([*filler, *words, *filler, *words[:230], *filler, *words[60:], "w5"])
    got = L.license_blocks(table([(7, text), (7, None), (None, " ".join(words).upper())]), templates).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0] is None, r[2])) == [
        (7, "long", 1000, 1299, 1.0), (7, "long", 3530, 3770, 241 / 300), (None, "long", 0, 299, 1.0)]


def test_overlapping_places_all_count():
    assert L.phrase_places(b"a b a b a".split(), b"a b a".split()) == [0, 2]


def test_odd_rows(odd, table):
    got = sorted((plain(r) for r in L.license_statements(odd).collect()), key=str)
    assert got == sorted((brute(*r) for r in ODD), key=str)
    assert L.license_statements(table([])).collect() == []
