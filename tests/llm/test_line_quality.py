import random
import re
from collections import Counter, defaultdict

import pytest

from jobtrail.llm import line_quality as Q

WORD = re.compile("[^\x20\x09-\x0D]+")

#: Made up for the test: notices that many texts of one host carry, and hosts that share a line with few.
FOOTER, MENU = "All  rights RESERVED.", "home news contact about us search login"


@pytest.fixture(scope="module")
def hosted(spark):
    def make(rows):
        schema = "doc_id bigint, text string, source string, host string, row string, kept boolean"
        return spark.createDataFrame([(i, t, s, "x", "x", False) for i, t, s in rows], schema).repartition(3)
    return make


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def plain_verdicts(rows, most, share, least):
    texts, holding = defaultdict(set), defaultdict(set)
    norm = lambda line: " ".join(WORD.findall(line.lower()))
    for _, text, host in rows:
        texts[host or ""].add(text or "")
        for line in (text or "").split("\n"):
            if norm(line):
                holding[host or "", norm(line)].add(text)
    for _, text, host in rows:
        gone = [line for line in (text or "").split("\n")
                if len(holding[host or "", norm(line)]) > max(most, share * len(texts[host or ""]))]
        n, removed = len(WORD.findall(text or "")), sum(len(WORD.findall(line)) for line in gone)
        yield not plain_measures(text)[-1] and n - removed >= least * n, removed


def made_rows():
    random.seed(5)
    prose = lambda n: " ".join(random.choice("ab cd ef gh ij kl mn op qr st uv wx yz # é漢 <b>".split()) for _ in range(n))
    rows = [(i, "\n".join([prose(random.randrange(20, 90)), FOOTER if i % 2 else FOOTER.lower(), MENU * (i % 9)]),
             f"h{i % 3}") for i in range(90)]
    rows += [(200 + i, rows[4][1], "h1") for i in range(20)]  # copies of one text
    rows += [(300 + i, "\n".join([MENU] * 9 + [prose(12)]), "h2") for i in range(12)]
    return rows + [(1, None, "h0"), (2, "", None), (None, prose(70), None), (None, prose(70), None), (7, "a b c " * 3000, "h0"),
                   (8, " \r\n\x0b\x1c \x85\xa0 ", "h1"), (8, " \r\n\x0b\x1c \x85\xa0 ", "h1")]


def test_measures_and_verdicts_are_those_of_a_plain_count(hosted):
    rows = made_rows()
    got = Q.line_quality(hosted(rows), most_documents=10, most_share=0.2).collect()
    want = [(i, *plain_measures(t), *v) for (i, t, _), v in zip(rows, plain_verdicts(rows, 10, 0.2, 0.5))]
    cells = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept n_removed_words".split()
    assert sorted(([r[c] for c in cells] for r in got), key=str) == sorted(map(list, want), key=str)
    assert {r.kept for r in got if r.doc_id and r.doc_id >= 300} == {False}


def test_shared_lines_leave_the_texts(hosted):
    rows = made_rows()
    got = {r.doc_id: r.text for r in Q.without_shared_lines(hosted(rows), most_documents=10, most_share=0.2).collect()}
    kept = {i for (i, *_), (stays, _) in zip(rows, plain_verdicts(rows, 10, 0.2, 0.5)) if stays}
    assert set(got) == kept
    assert not any(FOOTER.lower() in text.lower() for text in got.values())
    assert got[10].split("\n") == [rows[10][1].split("\n")[0], MENU]


def test_no_documents(hosted):
    assert Q.line_quality(hosted([])).collect() == []
    assert Q.without_shared_lines(hosted([])).collect() == []
