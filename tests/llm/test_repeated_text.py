import hashlib
import random

import pyarrow as pa

from jobtrail.llm import repeated_text as R
from jobtrail.llm.common import arrow_schema
from tests.llm.conftest import ODD


def brute(rows):
    seen, out = set(), []
    for i, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        body = (text or "").encode()
        gone = [False] * len(body)
        for s in range(len(body) - 99):
            part = body[s:s + 100]
            if part in seen:
                gone[s:s + 100] = [True] * 100
            seen.add(part)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(body, gone) if not g)
        row = (i, len(body), sum(gone), spans, kept)
        out += [row] * rows.count((i, text))
    return sorted(out, key=str)


def made_up(n, rng):
    return " ".join("".join(rng.choices("aeinorst", k=rng.randrange(2, 8))) for _ in range(n))


def repeated_rows(n, rng):
    """Texts made of invented passages, copies, lines of about the compared length, and short periods."""
    passages = [made_up(rng.randrange(10, 60), rng) for _ in range(8)] + ["ab" * 90, "é" * 51, "x" * 101, "y" * 99]
    rows = []
    for i in range(n):
        parts = [rng.choice([made_up(rng.randrange(1, 40), rng), rng.choice(passages), rng.choice(passages)[:rng.randrange(90, 130)]])
                 for _ in range(rng.randrange(5))]
        rows.append((2 * i, "\n".join(parts)))
    return rows


def test_same_as_looking_up_every_string(table, monkeypatch):
    rng = random.Random(1)
    rows = repeated_rows(120, rng) + 2 * [(31, made_up(60, rng))] + 3 * [(None, made_up(60, rng))]
    expected = brute(rows)
    assert sum(r[2] > 0 for r in expected) > 40
    got = sorted((tuple(r) for r in R.without_repeated_text(table(rows)).collect()), key=str)
    assert got == expected


def test_full_shards_carry_on_within_a_mark(monkeypatch):
    rng = random.Random(2)
    schema = arrow_schema(R.STRETCHES)
    same = made_up(40, rng).encode()[:120]
    rows = [(5, n, n, 0, 21, same[:100] + bytes([97 + n % 3]) * 20) for n in range(9)]
    batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    whole = {tuple(r.values()) for b in R._first_stay(iter([batch]), arrow_schema(R.SPANS)) for r in b.to_pylist()}
    monkeypatch.setattr(R, "SHARD_BYTES", 1)
    cut = {tuple(r.values()) for b in R._first_stay(iter([batch]), arrow_schema(R.SPANS)) for r in b.to_pylist()}
    assert cut == whole and len(whole) == 8


def test_checksums_are_those_of_the_remaining_text(spark, table, scratch):
    rows = [(1, "z" * 150), (2, None), (3, "short é")]
    table(rows).write.parquet(f"{scratch}/documents.parquet")
    expected = [(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in brute(rows)]
    assert sorted(tuple(r) for r in R.documents_without_repeated_text(spark, scratch).collect()) == expected


def test_odd_rows(odd, table):
    got = sorted((tuple(r) for r in R.without_repeated_text(odd).collect()), key=str)
    assert got == brute(ODD)
    assert R.without_repeated_text(table([])).collect() == []
