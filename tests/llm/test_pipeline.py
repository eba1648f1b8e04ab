import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from jobtrail.llm.vocabularies import vocabulary_bytes


def test_each_decision_takes_effect_and_clean_documents_stay(spark, scratch):
    rng = random.Random(4)

    def made_up(n):  # invented words
        return " ".join("".join(rng.choices("aeinorst", k=rng.randrange(2, 8))) for _ in range(n))

    clean = [(i, made_up(80) + ".", "en") for i in range(40)]
    item = made_up(25)
    near = clean[3][1].split()
    near[40] = "changed"
    extra = [(50, "12345 678", "en"), (51, None, "en"), (52, clean[1][1] + " \n", "en"), (53, " ".join(near), "en"),
             (54, made_up(30) + " " + item + " " + made_up(10), "en"), (5, clean[5][1], "en"), (None, made_up(60), None)]
    docs = spark.createDataFrame([(*r, "made up", 0) for r in clean + extra],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == docs.columns, name
        left = spark.createDataFrame(left.collect(), docs.schema)
    kept = [r.doc_id for r in left.collect()]
    # the copy with more characters stays, and of near copies the smaller id
    assert sorted(kept, key=str) == sorted([*(i for i in range(40) if i != 1), 52, None], key=str)
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == set(kept)
    tokenizer = Tokenizer.from_str(vocabulary_bytes("word_bpe_49k.json").decode())
    ids = b"".join(r.ids for r in sorted(pieces, key=lambda r: r.start) if r.doc_id == 7)
    assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(clean[7][1], add_special_tokens=False).ids + [1]


def test_rows_without_id_or_with_a_shared_one_are_judged_by_their_text(spark, scratch):
    rng = random.Random(5)
    one, other, item = ([f"w{rng.randrange(10**6)}" for _ in range(60)] for _ in range(3))  # invented words
    spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def left(stage, *rows):
        docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id bigint, text string")
        return sorted(((r.doc_id, r.text.split()) for r in stage(spark, docs, scratch).collect()), key=str)

    assert left(corpus_pipeline.without_benchmark, (None, item), (1, item), (1, one), (None, other)) == [
        (1, one), (None, other)]
    assert left(corpus_pipeline.without_near_copies, (7, one), (None, [*one, "more"]), (7, other), (3, [*other, "more"])
                ) == [(3, [*other, "more"]), (7, one)]
    assert left(corpus_pipeline.without_exact_copies, (7, one), (None, one), (None, other)) == [(7, one), (None, other)]


def test_columns_of_any_name_come_through_unchanged(spark, scratch):
    rng = random.Random(6)
    names = ["_row", "_body", "_id", "__id", "text_sha256", "component_id", "kept", "_ROW2"]
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(3)]  # invented words
    rows = [(i, text, "en", *[f"{name}{i}" for name in names]) for i, text in enumerate([*texts, texts[0], texts[1] + " x"])]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    spark.createDataFrame([(1, texts[2])], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for stage, kept in ((corpus_pipeline.without_exact_copies, {0, 1, 2, 4}), (corpus_pipeline.without_near_copies, {0, 1, 2}),
                        (corpus_pipeline.without_benchmark, {0, 1})):
        docs = spark.createDataFrame(stage(spark, docs, scratch).collect(), docs.schema)
        assert sorted(map(tuple, docs.collect())) == [rows[i] for i in sorted(kept)]
