"""Text quality by nearest-neighbour voting in a latent-semantic space.

A text's terms describe its form: trigrams of character classes (every ASCII sign is its own
class), pairs of letters, and words that repeat the word before them.  Weighted terms of a
labelled sample are reduced by a singular value decomposition to a few dimensions.  The
sample's vectors go to every task, whose documents are compared with all of them in blocks of
exact cosine products; the labels of the nearest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.common import arrow_pass, documents, steps
from jobtrail.llm.sampling import held_out, labelled_sample

FORMS, PAIRS = 4096, 27 * 27
TERMS = FORMS + PAIRS + 2
#: Text bytes and documents whose terms are counted at a time.
BLOCK_BYTES, BLOCK_DOCS = 1 << 20, 512

#: Character classes: blank, line end, a-z, A-Z, digit, beyond ASCII, then every other ASCII byte.
CLASSES = np.array([1 if b == 10 else 0 if b <= 32 else 2 if 97 <= b <= 122 else 3 if 65 <= b <= 90
                    else 4 if 48 <= b <= 57 else 5 if b > 127 else 6 + b for b in range(256)], np.int64)
#: a-z and A-Z as 1 to 26, all else 0.
LETTERS = np.array([(b | 32) - 96 if 97 <= b | 32 <= 122 and b < 128 else 0 for b in range(256)], np.int64)

SCORES = "doc_id bigint, score double, nearest double"


@dataclass
class Neighbours:
    weights: np.ndarray  # of the terms
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # sample x dimensions, of length one
    labels: np.ndarray


def term_counts(texts: list[str]) -> np.ndarray:
    """How often each term occurs in each text (texts x terms)."""
    bodies = [f" {t} ".encode() for t in texts]
    raw = np.frombuffer(b"".join(bodies), np.uint8)
    text = np.repeat(np.arange(len(texts)), [len(b) for b in bodies])
    form = CLASSES[raw]
    triple = (form[2:] * 18919 + form[1:-1] * 137 + form[:-2]) % FORMS
    letter = LETTERS[raw]
    pair = FORMS + letter[1:-1] * 27 + letter[2:]
    same = text[2:] == text[:-2]
    base = text[2:][same] * TERMS
    counts = np.bincount(np.concatenate([base + triple[same], base + pair[same]]), minlength=len(texts) * TERMS)
    counts = counts.reshape(len(texts), TERMS).astype(np.float32)
    counts[:, FORMS] = 0  # no letters at all
    for i, t in enumerate(texts):
        words = t.split()
        repeated = sum(map(eq, words[1:], words))
        counts[i, -2:] = repeated, max(len(words) - repeated, 0)
    return counts


def shares(counts: np.ndarray) -> np.ndarray:
    """Square roots of each term's share within its kind, so that long and short texts compare."""
    parts = np.split(counts, [FORMS, FORMS + PAIRS], axis=1)
    return np.hstack([np.sqrt(p / np.maximum(p.sum(axis=1, keepdims=True), 1)) for p in parts])


def fit(counts: np.ndarray, labels: np.ndarray, dimensions: int = 48) -> Neighbours:
    """The latent space of a labelled sample and the sample's place in it."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = shares(counts) * weights
    _, values, axes = np.linalg.svd(weighted, full_matrices=False)
    axes = axes[:dimensions][values[:dimensions] > 1e-6 * max(values.max(initial=0), 1e-30)].T
    vectors = weighted @ axes
    return Neighbours(weights, axes, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9),
                      labels.astype(np.float32))


def vote(counts: np.ndarray, known: Neighbours, voters: int) -> tuple[np.ndarray, np.ndarray]:
    """Share of label 1 among each text's nearest ``voters``, weighted by similarity, and the best similarity."""
    vectors = (shares(counts) * known.weights) @ known.axes
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    cosines = vectors @ known.vectors.T
    voters = min(voters, cosines.shape[1])
    near = np.argpartition(cosines, -voters, axis=1)[:, -voters:]
    weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6) ** 8
    return (weight * known.labels[near]).sum(axis=1) / weight.sum(axis=1), cosines.max(axis=1)


def _score(batches: Iterator[pa.RecordBatch], schema: pa.Schema, known: Neighbours | None, voters: int
           ) -> Iterator[pa.RecordBatch]:
    for part in steps(batches, most=BLOCK_BYTES):
        for start in range(0, part.num_rows, BLOCK_DOCS):
            batch = part.slice(start, BLOCK_DOCS)
            texts = [t or "" for t in batch.column(1).to_pylist()]
            if known is None:
                score = nearest = np.zeros(len(texts))
            else:
                score, nearest = vote(term_counts(texts), known, voters)
            written = np.array([bool(t.strip()) for t in texts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.clip(np.where(written, score, 0), 0, 1), pa.float64()),
                 pa.array(np.where(written, nearest, 0), pa.float64())], schema=schema)


def learn_quality(docs: DataFrame, labels: DataFrame, each: int = 800) -> Neighbours | None:
    """Fit on about ``each`` labelled documents of either quality; held-out ids are not used.

    None if no labelled document has a text.  A document that is labelled twice takes its
    lower label.
    """
    marks = (labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), "quality")
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    chosen = labelled_sample(marks, "quality", each)  # at most 4 * each ids, so every task can hold them
    rows = documents(docs).join(F.broadcast(chosen), "doc_id").where(F.length(F.trim("text")) > 0).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    if not rows:
        return None
    counts = np.vstack([term_counts([r["text"] for r in rows[i:i + 64]]) for i in range(0, len(rows), 64)])
    return fit(counts, np.array([r["quality"] for r in rows]))


def quality_scores(docs: DataFrame, known: Neighbours | None, voters: int = 15) -> DataFrame:
    """``score`` (0 to 1, higher is better) and ``nearest`` (similarity to the nearest labelled text) of every row.

    Null and blank texts score 0, as does everything if nothing was learned.  Every row gives
    one row, repeated or null ids included; an empty table gives an empty result.
    """
    return arrow_pass(documents(docs), lambda batches, schema: _score(batches, schema, known, voters), SCORES)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    known = learn_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return quality_scores(docs, known).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "nearest")
