import pytest


@pytest.fixture(scope="session")
def table(spark):
    """A documents table of (doc_id, text) pairs, with the other columns and one that clashes with inner names."""

    def make(rows, partitions=3):
        data = [(i, t, "en", "made up", len(t or ""), "x") for i, t in rows]
        schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, keep_id string"
        return spark.createDataFrame(data, schema).repartition(partitions) if data else spark.createDataFrame([], schema)

    return make


#: Odd rows, made up for the tests: null and empty texts, a null id, repeated rows, wide characters, a long text.
ODD = [(1, None), (2, ""), (None, "no id here."), (4, "same row twice"), (4, "same row twice"), (5, " \n\t "),
       (6, "ünïcode 漢字 😀 \x00 end"), (7, "word " * 30000), (8, "same  row twice")]


@pytest.fixture(scope="session")
def odd(table):
    return table(ODD)
