import itertools
import random

import numpy as np
import pytest

from jobtrail.llm import languages as G
from tests.llm.conftest import ODD

# Made-up vocabularies that stand for two languages.
WORDS = {"aa": ["thea", "onthe", "ingon", "thering", "eaon"], "bb": ["schü", "verich", "ungsch", "einver", "üich"]}


def made_up(lang, n, rng):
    return " ".join(rng.choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    return G.train([(made_up(lang, 60, rng), lang) for lang in WORDS for _ in range(20)])


def test_probabilities_are_those_of_all_labellings():
    rng = np.random.default_rng(0)
    scores, changes = rng.normal(size=(5, 1, 3)), rng.normal(size=(3, 3))
    total = np.zeros((5, 3))
    for path in itertools.product(range(3), repeat=5):
        weight = np.exp(sum(scores[t, 0, y] for t, y in enumerate(path)) +
                        sum(changes[a, b] for a, b in zip(path, path[1:])))
        for t, y in enumerate(path):
            total[t, y] += weight
    expected = total / total.sum(axis=1, keepdims=True)
    assert np.allclose(G.forward_backward(scores, changes)[:, 0], expected)


def test_long_texts_are_one_chain(monkeypatch):
    rng = np.random.default_rng(2)
    sizes = np.array([0, 3, 40, 1, 16, 9, 8])
    scores, changes = rng.normal(size=(sizes.sum(), 3)), 2 * rng.normal(size=(3, 3))
    monkeypatch.setattr(G, "CHAIN", 1000)
    whole = G.word_probabilities(scores, sizes, changes)
    begin = 0
    for size in sizes[sizes > 0]:
        alone = G.forward_backward(scores[begin:begin + size, None], changes)[:, 0]
        assert np.allclose(whole[begin:begin + size], alone)
        begin += size
    for chain in (1, 2, 4, 8, 15):
        monkeypatch.setattr(G, "CHAIN", chain)
        assert np.allclose(G.word_probabilities(scores, sizes, changes), whole)


def test_neighbour_counts_are_those_of_all_labellings(monkeypatch):
    monkeypatch.setattr(G, "CHAIN", 4)
    rng = np.random.default_rng(1)
    scores, changes = rng.normal(size=(4, 2)), rng.normal(size=(2, 2))
    pairs, total = np.zeros((2, 2)), 0.0
    for path in itertools.product(range(2), repeat=4):
        weight = np.exp(sum(scores[t, y] for t, y in enumerate(path)) +
                        sum(changes[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for a, b in zip(path, path[1:]):
            pairs[a, b] += weight
    assert np.allclose(G._neighbour_counts(scores, changes, np.array([4])), pairs / total)


def test_features_stay_inside_their_word():
    def sums(text):
        starts, features, lexicon = G.word_features(text)
        cut = starts - starts[0]
        return [sorted(np.concatenate([f[a:b][f[a:b] > 0] for f in features] + [lexicon[i:i + 1]]).tolist())
                for i, (a, b) in enumerate(zip(cut, [*cut[1:], None]))]

    assert sums(b" the  cat\n sat ") == [sums(b" the ")[0], sums(b" cat ")[0], sums(b" sat ")[0]]


def test_chains_hold_every_word_once_and_one_text_each():
    sizes = np.array([0, 3, 130, 0, 64])
    places, ahead = G.in_chains(sizes)
    assert ahead.tolist() == [0, 0, 1, 2, 0]
    used = places[places >= 0]
    assert sorted(used) == list(range(197))
    text = np.repeat(np.arange(5), sizes)
    for column in places.T:
        assert len(set(text[column[column >= 0]])) == 1


def test_held_out_texts_and_switches(table, model):
    rng = random.Random(2)
    rows = [(i, made_up("aa" if i % 2 else "bb", 30, rng)) for i in range(60)]
    rows.append((99, made_up("aa", 40, rng) + " " + made_up("bb", 20, rng)))
    got = {r.doc_id: r for r in G.identify_languages(table(rows), model).collect()}
    assert all(got[i].lang_pred == ("aa" if i % 2 else "bb") and got[i].score > 0.8 for i in range(60))
    assert got[99].lang_pred == "aa" and got[99].n_switches == 1 and got[99].n_words == 60


def test_texts_of_several_known_languages_are_known(table):
    # made-up words for four languages, and for one that is not learned
    words = {**WORDS, "cc": ["ñomí", "ciónar", "ajaró", "íguel", "ozamí"], "dd": ["kwyk", "zkrow", "wykz", "rkzy", "ykwo"]}
    rng = random.Random(3)
    model = G.train([(" ".join(rng.choices(words[lang], k=60)), lang) for lang in words for _ in range(20)])
    mixed = " ".join(" ".join(rng.choices(words[lang], k=30)) for lang in words)
    docs = table([(1, mixed), (2, "γρήγ αλεπ πηδά σκυλ " * 20), (3, " ".join(rng.choices(words["cc"], k=30)))])
    assert sorted(r.doc_id for r in G.in_known_language(docs, model).collect()) == [1, 3]


def test_long_texts_are_learned_beyond_their_opening(spark):
    rng = random.Random(4)
    rows = [(i, made_up("bb", 300, rng) + " " + made_up("aa", 2000, rng), "aa") for i in range(20)]
    rows += [(i, made_up("bb", 2000, rng), "bb") for i in range(20, 40)]
    model = G.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    texts = spark.createDataFrame([(1, made_up("aa", 50, rng)), (2, made_up("bb", 50, rng))], "doc_id bigint, text string")
    assert {r.doc_id: r.lang_pred for r in G.identify_languages(texts, model).collect()} == {1: "aa", 2: "bb"}


def test_odd_rows(odd, table, model):
    got = G.identify_languages(odd, model).collect()
    assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {1, 2, 5}
    assert G.identify_languages(table([]), model).collect() == []
    nothing = G.learn_languages(table([]))
    assert {r.lang_pred for r in G.identify_languages(odd, nothing).collect()} == {"und"}
    assert {r.lang_pred for r in G.identify_languages(odd, G.learn_languages(odd)).collect()} == {"und", "en"}
