import random

import numpy as np

from jobtrail.llm import decontamination as D
from jobtrail.llm.common import arrow_schema


def distance_inside(item, text):
    """Fewest edits between the item and any stretch of the text, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def made_up(n, rng):
    return " ".join("".join(rng.choices("aeinorst", k=rng.randrange(2, 8))) for _ in range(n))


def damaged(text, edits, rng):
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = rng.choice([text[:i] + text[i + 1:], text[:i] + "z" + text[i:], text[:i] + "q" + text[i + 1:]])
    return text


def test_alignment_is_the_plain_tables():
    rng = random.Random(1)
    for _ in range(60):
        item, text = made_up(6, rng), made_up(9, rng)
        text = text[:20] + damaged(item, rng.randrange(6), rng) + text[20:]
        start, end, edits = D.align(item.encode(), text.encode(), 1000)
        assert edits == distance_inside(item, text) == distance_inside(item, text[start:end])


def test_every_place_within_the_budget_is_found(table, spark):
    rng = random.Random(2)
    items = [(i, made_up(rng.randrange(8, 40), rng)) for i in range(12)]
    docs = []
    for n in range(70):
        i, item = rng.choice(items)
        docs.append((n, made_up(rng.randrange(30), rng) + "\n" + damaged(item, rng.randrange(14), rng).upper() + "  "
                     + made_up(rng.randrange(30), rng)))
    index = D.Items(items, 0.06)
    expected = set()
    for n, text in docs:
        for (i, item), most in zip(index.items, index.edits):
            edits = distance_inside(item.decode(), D.plain(text)[0].decode())
            if edits <= most:
                expected.add((n, i, edits))
    got = D.benchmark_leaks(table(docs), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in got} == expected and len(got) == len(expected) > 15
    text = dict(docs)
    for r in got:
        assert distance_inside(dict(items)[r.item_id], D.plain(text[r.doc_id][r.start_byte:r.end_byte])[0].decode()
                               ) == r.edits


def test_blocks_of_items_find_the_same(table, spark, monkeypatch):
    rng = random.Random(3)
    items = [(i, made_up(20, rng)) for i in range(6)]
    docs = table([(i, t + " and more") for i, t in items])
    monkeypatch.setattr(D, "ITEM_BYTES", 300)
    got = D.benchmark_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(6)]


def test_odd_rows(odd, table, spark):
    item = "word " * 20
    items = spark.createDataFrame([(1, None), (2, ""), (None, item), (3, "short"), (4, item), (4, item)],
                                  "item_id bigint, text string")
    got = D.benchmark_leaks(odd, items).collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in got] == [(7, 4, 0)]
    assert D.benchmark_leaks(table([]), items).collect() == []
    assert D.benchmark_leaks(odd, items.limit(0)).collect() == []
    assert len(D.plain(" a  b \n")[0]) == len(D.plain(" a  b \n")[1]) and np.all(np.diff(D.plain("a  b")[1]) > 0)


def test_short_items_are_found_as_they_are(table, spark):
    items = spark.createDataFrame([(1, "Ja \n nein"), (2, "ja"), (3, "é"), (4, "JA")], "item_id bigint, text string")
    docs = table([(1, "ja"), (2, "Sag  JA\tNEIN und é"), (3, "jawohl, neinja"), (4, " ja neinnein ja  nein ")])
    got = D.benchmark_leaks(docs, items).collect()
    texts = {1: "ja", 2: "Sag  JA\tNEIN und é", 4: " ja neinnein ja  nein "}
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 2), (1, 4), (2, 1), (2, 2), (2, 3), (2, 4), (4, 1), (4, 2), (4, 4)]
    for r in got:
        found = texts[r.doc_id].encode()[r.start_byte:r.end_byte].decode().lower().split()
        assert r.edits == 0 and found == {1: ["ja", "nein"], 3: ["é"]}.get(r.item_id, ["ja"])


def test_ruled_lines_cost_little_and_change_nothing(table, spark, monkeypatch):
    rng = random.Random(7)
    # made up for the test: forms with a blank line to fill in, and a text full of such lines
    items = [(i, made_up(12, rng) + " " + "_" * 60 + " " + made_up(12, rng)) for i in range(30)] + [(99, "_" * 50)]
    docs = [(1, "_" * 4000), (2, "a " + damaged(items[4][1], 5, rng)), (3, items[7][1].replace("_", "")), (4, "_" * 47)]
    sizes = []
    unique = np.unique
    monkeypatch.setattr(np, "unique", lambda a, **k: sizes.append(len(a)) or unique(a, **k))
    monkeypatch.setattr(D, "HITS", 20_000)
    found = list(D._scan(iter(table(docs, 1).select("doc_id", "text").toArrow().to_batches()), arrow_schema(D.LEAKS),
                         D.Items(items, 0.06)))
    assert {(r["doc_id"], r["item_id"]) for b in found for r in b.to_pylist()} == {(1, 99), (2, 4), (2, 99), (4, 99)}
    assert max(sizes) < 100_000
