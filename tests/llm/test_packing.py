import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobtrail.llm import packing
from jobtrail.llm.vocabularies import vocabulary_bytes
from tests.llm.conftest import ODD


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_bytes("word_bpe_49k.json")


def test_word_ids_are_the_tokenizers(vocabulary, monkeypatch):
    tokenizer, words = Tokenizer.from_str(vocabulary.decode()), packing.WordIds(vocabulary.decode())
    for text in ["It's x'll'd don'T '''s", "Über ß µ 12³ ½%%% ÀÉ", "Σίσυφος ΣΑΣ İ éa", "a\x1cb x\x85y\xa0z",
                 "<|endoftext|> a<|startoftext|>b", "", " \n ", *(t for _, t in ODD if t)]:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        for memory in (1 << 20, 0):
            monkeypatch.setattr(packing, "MEMORY_BYTES", memory)
            got, empty = words.texts([text, ""])
            assert np.frombuffer(got, "<u4").tolist() == want and not empty


def test_merging_parts_together_changes_no_id(vocabulary):
    random.seed(8)
    tokenizer, words = Tokenizer.from_str(vocabulary.decode()), packing.WordIds(vocabulary.decode())
    known = [t.removesuffix("</w>") for t in tokenizer.get_vocab() if t.isascii()]
    made = {"".join(random.choices(known, k=random.randrange(1, 5))) for _ in range(20_000)}
    made |= {"".join(random.choices("abcdefghijklmnopqrstuvwxyzéüß'-.,17", k=random.randrange(1, 14))) for _ in range(20_000)}
    made = sorted(made)
    got = words.texts(made)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [
        e.ids for e in tokenizer.encode_batch(made, add_special_tokens=False)]


def test_plain_words_take_no_lasting_memory(vocabulary):
    words = packing.WordIds(vocabulary.decode())
    words.texts(["It's plain, every word of it"])
    assert words.size == 0
    words.texts(["Σίσυφος"])
    assert words.size > 0


def test_cuts_cost_as_little_as_any_others():
    random.seed(1)
    for _ in range(60):
        places = np.array(sorted(random.sample(range(1, 30), 9)) + [30])
        costs = np.array([random.randrange(6) for _ in places])
        if np.diff(places, prepend=0).max() > 12:
            continue

        def total(cuts):
            widths = np.diff([0, *cuts])
            return sum(12 - widths) + sum(costs[list(places).index(c)] for c in cuts) if max(widths) <= 12 else 10**9

        best = min(total([*c, 30]) for n in range(10) for c in combinations(places[:-1].tolist(), n))
        assert total(packing.best_cuts(places, costs, 12)) == best


def check(rows, got, vocabulary, capacity):
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    left = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows]
    pieces = sorted(got, key=lambda r: (str(r.doc_id), r.sequence_id, r.offset))
    assert sum(r.length for r in pieces) == sum(len(ids) for _, ids in left)
    for i, ids in left:
        at = 0
        while at < len(ids):
            piece = next(r for r in pieces if (r.doc_id, r.start, r.doc_tokens) == (i, at, len(ids)))
            pieces.remove(piece)
            raw = np.array(ids[at:at + piece.length], "<u4").tobytes()
            assert piece.ids == raw
            at += piece.length
    assert not pieces
    by_sequence = {}
    for r in got:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return sum(r.length for r in got) / (capacity * len(by_sequence))


def test_every_id_lies_in_one_piece(table, vocabulary, monkeypatch):
    random.seed(2)
    rows = [(i, ". ".join("some words here" for _ in range(random.randrange(40)))) for i in range(200)]
    got = packing.pack_documents(table(rows, 2), vocabulary, capacity=128).collect()
    assert check(rows, got, vocabulary, 128) > 0.9


def test_checksums_are_those_of_the_ids(spark, table, vocabulary, scratch):
    table([(1, "Some words. More words."), (2, None)], 1).write.parquet(f"{scratch}/documents.parquet")
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    ids = {1: tokenizer.encode("Some words. More words.", add_special_tokens=False).ids + [1], 2: [1]}
    got = {r.doc_id: (r.length, r.ids_crc32) for r in packing.packed_sequences(spark, scratch).collect()}
    assert got == {i: (len(t), zlib.crc32(np.array(t, "<u4").tobytes())) for i, t in ids.items()}


def test_odd_rows(odd, table, vocabulary):
    check(ODD, packing.pack_documents(odd, vocabulary, capacity=64).collect(), vocabulary, 64)
    assert packing.pack_documents(table([]), vocabulary).collect() == []
