import random
import zlib

import numpy as np
import pytest

from jobtrail.llm import quality as Q
from tests.llm.conftest import ODD


def made_up(good, rng):
    """Invented text: good prose, or shouting, sign noise and repeated words."""
    words = ["".join(rng.choices("aeinorst", k=rng.randrange(2, 8))) for _ in range(rng.randrange(20, 80))]
    if good:
        return ". ".join(" ".join(words[i:i + 8]).capitalize() for i in range(0, len(words), 8)) + "."
    kind = rng.randrange(3)
    return " ".join([w.upper() + "!!" for w in words] if kind == 0 else [w + "$$$" for w in words] if kind == 1
                    else [w for w in words[:8] for _ in range(6)])


@pytest.fixture(scope="module")
def corpus(spark, table):
    rng = random.Random(5)
    marks = {i: int(rng.random() < 0.7) for i in range(400)}
    docs = table([(i, made_up(m, rng)) for i, m in marks.items()])
    return docs, spark.createDataFrame([*marks.items(), (None, 1), (7, None)], "doc_id bigint, quality int"), marks


def test_held_out_accuracy(corpus):
    docs, labels, marks = corpus
    got = Q.quality_scores(docs, Q.learn_quality(docs, labels, each=100)).collect()
    held = [r for r in got if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert len(held) > 60
    assert np.mean([(r.score >= 0.7) == marks[r.doc_id] for r in held]) > 0.95


def test_votes_are_those_of_all_pairs(corpus):
    rng = random.Random(6)
    known = Q.fit(Q.term_counts([made_up(i % 2, rng) for i in range(50)]), np.arange(50) % 2)
    counts = Q.term_counts([made_up(i % 2, rng) for i in range(9)])
    got, nearest = Q.vote(counts, known, 5)
    for i in range(9):
        v = (Q.shares(counts[i:i + 1]) * known.weights) @ known.axes
        cosines = [float(v[0] @ u / np.linalg.norm(v)) for u in known.vectors]
        top = sorted(range(50), key=lambda j: -cosines[j])[:5]
        weights = [cosines[j] ** 8 for j in top]
        assert abs(got[i] - sum(w * (j % 2) for w, j in zip(weights, top)) / sum(weights)) < 1e-3
        assert abs(nearest[i] - max(cosines)) < 1e-4


def test_odd_rows(odd, table, corpus, spark):
    docs, labels, _ = corpus
    got = Q.quality_scores(odd, Q.learn_quality(docs, labels)).collect()
    assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert all(r.score == 0 for r in got if r.doc_id in (1, 2, 5))
    assert Q.quality_scores(table([]), None).collect() == []
    nothing = Q.learn_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r.score for r in Q.quality_scores(odd, nothing).collect()} == {0.0}
