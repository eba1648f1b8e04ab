import hashlib
import random
import re

import pyarrow as pa

from jobtrail.llm import exact_copies as X
from jobtrail.llm.common import arrow_schema
from tests.llm.conftest import ODD


def brute(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i or 0, i))
    out = []
    for i, t in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", t or "")
        keep = min(groups[body])[3]
        out.append((i, keep, len(groups[body]), i == keep, hashlib.sha256(body.encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_keeps_texts_apart_that_share_a_branch():
    trie, texts = X.OwnerTrie(), [b"abcd", b"abce", b"ab", b"", b"abcdx", b"b"]
    for n, text in enumerate(texts * 2):
        trie.insert(4, 99, text, (1, n, 1))
    stored = {text: owner for _, _, text, owner in trie.spill()}
    assert stored == {text: (1, n, 2) for n, text in enumerate(texts)}
    assert trie.bytes == 0 and not trie.branches


def test_same_as_brute_force(table):
    random.seed(3)
    rows = [(i, random.choice(["a b", "ab", "a  b", "abc", "é e", "ée", None, ""])) for i in range(300)]
    assert sorted((tuple(r) for r in X.exact_copies(table(rows)).collect()), key=str) == brute(rows)


def test_full_tries_write_finished_branches_and_keep_the_open_one(monkeypatch):
    monkeypatch.setattr(X, "TRIE_BYTES", 1)
    schema = arrow_schema(X.OWNERS)
    rows = [(length, 0, b"x" * length, 5, doc_id, 1) for length in (1, 2, 3) for doc_id in (9, 7, 8)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows[i:i + 2]], schema=schema)
               for i in range(0, len(rows), 2)]
    out = [r for b in X._merge_sorted(iter(batches), arrow_schema(X.KEEPERS)) for r in b.to_pylist()]
    assert sorted((r["keep_id"], r["group_size"]) for r in out) == [(7, 3)] * 3


def test_odd_rows(odd, table):
    assert sorted((tuple(r) for r in X.exact_copies(odd).collect()), key=str) == brute(ODD)
    assert X.exact_copies(table([])).collect() == []
