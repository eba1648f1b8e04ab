import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobtrail.llm import token_alignment as T
from jobtrail.llm.vocabularies import vocabulary_bytes
from tests.llm.conftest import ODD

#: Made up for the tests: white space runs, contractions, special tokens as text, and the pieces' own space mark.
TEXTS = ["It's the unbelievable antidisestablishmentarianism, isn't it?", " lead  and trail \n", "a \n  b\n\n\tc 　 d ",
         "<s> </s> <|endoftext|> <0x41>", "the mark ▁ itself", "12345 6,789.00 $x&&y", "ﬁ ½ naïve 漢字かな 😀👍🏽", "\x00\x01 \x1c x",
         "the same the same the same", "the", "x" * 5000, " ", "'s 't ''", "▁"]


@pytest.fixture(scope="module")
def vocabularies():
    return vocabulary_bytes("byte_bpe_50k.json"), vocabulary_bytes("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain(vocabularies):
    """Ids with the byte range of each token, by the tokenizers themselves; None where the bytes differ."""
    a = Tokenizer.from_str(vocabularies[0].decode())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=vocabularies[1])
    back = {c: i for i, c in T.AlignedWords(*vocabularies).a._mergeable_ranks.items()}

    def ranges(ids, tokens):
        ends = np.cumsum([len(t) for t in tokens]).tolist()
        return list(zip(ids, [0, *ends], ends))

    def tokens(text):
        body = (" " + text).encode()
        ids = a.encode(" " + text, add_special_tokens=False).ids
        pieces = b.encode(text)
        raw = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in pieces]
        raw_a = [back[i] for i in ids]
        assert b"".join(raw_a) == body
        return (ranges(ids, raw_a), ranges(pieces, raw)) if text and b"".join(raw) == body else ([], [])

    return tokens


def brute_force(texts, tokens):
    both = [tokens(t or "") for t in texts]
    links = [[(x, y) for x, s, e in a for y, p, q in b if s < q and p < e] for a, b in both]
    documents = defaultdict(int)
    for pairs in links:
        for pair in set(pairs):
            documents[pair] += 1
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    for (a, b), pairs in zip(both, links):
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [(",".join(str(x) for x, _, e in a if low < e <= high), ",".join(str(y) for y, _, e in b if low < e <= high))
                  for low, high in zip([0, *ends], ends)]
        text = ";".join(f"{x}|{y}" for x, y in groups)
        yield (len(a), len(b), len(groups), len(pairs), sum(documents[p] == best[p[0]] for p in pairs),
               sum(documents[p] for p in pairs), hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_links_are_all_overlaps():
    random.seed(3)
    for share in (0.05, 0.5, 0.95, 1.0):
        for n in (1, 2, 17, 400):
            common = {i for i in range(1, n) if random.random() < share}
            a, b = (np.array(sorted({i for i in range(1, n) if i in common or random.random() < 0.3} | {n})) for _ in "ab")
            got = list(zip(*(x.tolist() for x in T.shared_ends(a, b))))
            assert got == [(i, j) for i in range(len(a)) for j in range(len(b))
                           if (a[i - 1] if i else 0) < b[j] and (b[j - 1] if j else 0) < a[i]]


@pytest.mark.parametrize("frequent", [0, 9, 10**6])
def test_columns_are_those_of_a_brute_force_count(table, vocabularies, plain, frequent):
    texts = TEXTS + [t for _, t in ODD if len(t or "") < 1000] + [" ".join(random.choices(TEXTS, k=3)) for _ in range(20)]
    aligned = T.stored(T.align_tokens(table(list(enumerate(texts))), *vocabularies))
    got = aligned.join(T.link_counts(aligned, frequent), "row").collect()
    want = dict(enumerate(brute_force(texts, plain)))
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum,
                       hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "") for r in got} == want


def test_odd_rows_and_full_memory(spark, odd, table, vocabularies, scratch, monkeypatch):
    got = T.align_tokens(odd, *vocabularies).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in ODD)
    words = T.AlignedWords(*vocabularies)
    monkeypatch.setattr(T, "MEMORY_BYTES", 10)
    words.learn({"one", "two"})
    first = words["two"]
    words.learn({"two", "three"})
    assert "one" not in words and words["two"] == first
    table([]).write.parquet(f"{scratch}/documents.parquet")
    assert T.document_token_alignment(spark, scratch).collect() == []
