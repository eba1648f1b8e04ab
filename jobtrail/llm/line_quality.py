"""Text measures, and lines that too many documents of one host share.

Menus, notices and footers pass any test of a single text; they show only across documents.
Every line is normalised and hashed, and for each host the distinct documents holding it are
counted.  Lines above the limits are removed, and a document that loses most of its words with
them is rejected.  The texts are read once: what is counted, joined and summed afterwards is one
small row for each document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.common import arrow_pass, checkpointed, steps

#: ASCII white space, which separates words.
WHITE_SPACE = b"\t\n\x0b\x0c\r "
#: Signs that prose rarely holds.
SYMBOLS = b"#*$%&|<>"
#: A line is shared too widely in more documents of its host than both limits allow.
MOST_DOCUMENTS, MOST_SHARE = 20, 0.001
#: Share of a document's words that has to be left without such lines.
LEAST_LEFT = 0.5
#: Parts into which the documents that hold one line are split when its count comes back to them.
PARTS = 16

MEASURES = ("row bigint, doc_id bigint, host string, content bigint, n_words bigint, word_chars bigint, "
            "n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, lines array<bigint>, "
            "line_words array<bigint>")


def signed_hash(data: bytes) -> int:
    """A 64-bit hash as Spark's bigint holds it."""
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text holds twice or more."""
    windows = Counter(zip(words, words[1:], words[2:]))
    if len(windows) == max(0, len(words) - 2):
        return 0
    covered = end = 0
    for start, window in enumerate(zip(words, words[1:], words[2:])):
        if windows[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def normalised(line: bytes) -> bytes:
    """A line's words in lower case, one space apart; empty for a line without words."""
    return b" ".join(line.decode().lower().encode().split())


def _measure(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    context = TaskContext.get()
    row = (context.partitionId() if context else 0) << 33
    for batch in steps(batches):
        out = []
        for doc_id, host, content, text in zip(*(c.to_pylist() for c in batch.columns)):
            body = text.encode()
            words = body.split()
            symbols = len(body) - len(body.translate(None, SYMBOLS))
            spaces = len(body) - len(body.translate(None, WHITE_SPACE))
            lines = [line for line in body.split(b"\n") if line.split()]
            own = Counter(map(normalised, lines))
            out.append((row, doc_id, host, content, len(words), len(text) - spaces, symbols,
                        len(lines) - len(set(lines)), repeated_words(words), [signed_hash(line) for line in own],
                        [(line.count(b" ") + 1) * n for line, n in own.items()]))
            row += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def with_content(docs: DataFrame, host: str) -> DataFrame:
    """``doc_id, host, content, text``, where ``content`` is a hash of the text; a null host or text is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                       F.xxhash64(text).alias("content"), text.alias("text"))


def text_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row for each document: its measures, and the hash and word count of each distinct line."""
    return arrow_pass(with_content(docs, host), _measure, MEASURES)


def shared_lines(measured: DataFrame, most_documents: int = MOST_DOCUMENTS,
                 most_share: float = MOST_SHARE) -> DataFrame:
    """``host, line, n_documents`` of the lines in more documents of their host than the limits allow.

    Documents with equal text count as one, so that copies don't make their own lines common.
    """
    limits = measured.groupBy("host").agg(
        F.greatest(F.lit(most_documents), most_share * F.count_distinct("content")).alias("most"))
    counts = measured.select("host", "content", F.explode("lines").alias("line")).groupBy("host", "line").agg(
        F.count_distinct("content").alias("n_documents")).where(F.col("n_documents") > most_documents)
    return counts.join(limits, "host").where(F.col("n_documents") > F.col("most")).select("host", "line", "n_documents")


def line_quality(docs: DataFrame, host: str = "source", most_documents: int = MOST_DOCUMENTS,
                 most_share: float = MOST_SHARE, least_left: float = LEAST_LEFT) -> DataFrame:
    """Measures of every document, the lines that it shares too widely, and whether it stays.

    ``removed`` holds the hashes of those lines, ``n_removed_words`` the words that go with them.
    ``kept`` is false for a document that fails on its own measures (fewer than 50 words, or more
    than half of them in repeated three-word windows) and for one that keeps less than
    ``least_left`` of its words.  A null text counts as empty and fails; documents without host
    count as one host.  Every row gives one row, repeated or null ids included, and an empty table
    an empty result.
    """
    measured = checkpointed(text_measures(docs, host))
    # a line that half a host's documents hold is met in several parts by its documents
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    shared = shared_lines(measured, most_documents, most_share).select("host", "line", part.alias("part"))
    held = measured.select("row", "host", F.pmod("row", F.lit(PARTS)).cast("int").alias("part"),
                           F.inline(F.arrays_zip(F.col("lines").alias("line"), F.col("line_words").alias("words"))))
    removed = held.join(shared, ["host", "line", "part"]).groupBy("row").agg(
        F.sum("words").alias("n_removed_words"), F.collect_list("line").alias("removed"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_removed_words")
    return measured.join(removed, "row", "left").withColumns({
        "n_removed_words": F.coalesce("n_removed_words", F.lit(0)), "base_failed": failed,
        "removed": F.coalesce("removed", F.array().cast("array<bigint>")),
    }).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
              (~failed & (left >= least_left * F.col("n_words"))).alias("kept"), "n_removed_words", "removed",
              "host", "content")


def _without(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        left = []
        for text, removed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            gone = set(removed)
            left.append("\n".join(line for line in text.split("\n")
                                  if not gone or signed_hash(normalised(line.encode())) not in gone))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(left, pa.string())], schema=schema)


def without_shared_lines(docs: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """``doc_id`` and remaining ``text`` of the documents that stay; equal rows become one."""
    key = ["doc_id", "host", "content"]
    judged = line_quality(docs, host, **limits).where("kept").select(*key, "removed").dropDuplicates(key)
    texts = with_content(docs, host).dropDuplicates(key)
    same = [texts[k].eqNullSafe(judged[k]) for k in key]
    return arrow_pass(texts.join(judged, same).select(texts["doc_id"], "text", "removed"), _without,
                      "doc_id bigint, text string")


def document_line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document, with its source as host."""
    return line_quality(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_removed_words")
