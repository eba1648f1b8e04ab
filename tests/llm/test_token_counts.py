import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from jobtrail.llm import token_counts as T
from jobtrail.llm.vocabularies import vocabulary_bytes
from tests.llm.conftest import ODD


@pytest.fixture(scope="module")
def model():
    return vocabulary_bytes("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def unigram(model):
    """A full unigram tokenizer over the same pieces and scores."""
    loaded = SentencePieceProcessor(model_proto=model)
    pieces = [(loaded.id_to_piece(i), loaded.get_score(i)) for i in range(loaded.get_piece_size())]
    return Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))


def whole(unigram, text):
    return len(unigram.encode("▁" + text.replace(" ", "▁")).ids) if text else 0


def test_same_as_the_full_tokenizer(model, unigram):
    counts, rng = T.word_counts(model), random.Random(4)
    letters = "aaabcdeefghiinorsstt  é漢😀ñ.\n\t1"
    texts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(1500)]
    for text in [*texts, "  two  spaces   ", " ", "threhe " * 50, "ａ😀😀b"]:
        assert counts.text(text) == whole(unigram, text), text


def test_ties_go_to_the_longest_last_piece():
    counts = T.WordCounts([("▁a", -1.0), ("b", -1.0), ("c", -1.0), ("bc", -2.0), ("▁ab", -2.0), ("▁", -1.0),
                           ("a", 0.0)])
    assert counts.text("abc") == 2  # ▁a + bc, though ▁a + b + c scores the same


def test_odd_rows(odd, table, model, unigram):
    got = sorted((str(r.doc_id), r.n_tokens, r.n_chars) for r in T.token_counts(odd, model).collect())
    assert got == sorted((str(i), whole(unigram, t or ""), len(t or "")) for i, t in ODD)
    assert T.token_counts(table([]), model).collect() == []
