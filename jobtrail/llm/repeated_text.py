"""Removing long strings that the corpus already holds, with suffix arrays over shards.

Every 100-byte string has a mark: the smallest hash of the 32-byte strings inside it.  Equal
strings have equal marks, so only stretches whose mark occurs more than once anywhere need
comparing, and all stretches with the same mark meet in one shard.  A shard joins its stretches
in corpus order and builds their suffix array by induced sorting; neighbouring suffixes that
share 100 bytes are one string, of which the first place in the text stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrail.llm.common import arrow_pass, documents, steps
from jobtrail.llm.shingles import mixed
from jobtrail.llm.suffix_arrays import shared_with_previous, suffix_array

#: Length of the strings that are compared, and of those hashed inside them.
LENGTH, INNER = 100, 32
WINDOWS = LENGTH - INNER + 1
#: Text bytes that are marked at a time, and those of one suffix array.
BLOCK_BYTES, SHARD_BYTES = 1 << 20, 4 << 20

MARKS = "row bigint, marks array<bigint>"
STRETCHES = "mark bigint, place bigint, row bigint, start bigint, end bigint, body binary"
SPANS = "row bigint, start bigint, end bigint"
KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def marks(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every inner string and the mark of every string of a text."""
    if len(raw) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes, reach = raw.astype(np.uint64) + np.uint64(1), 1
    while reach < INNER:  # INNER is a power of two
        hashes = hashes[:-reach] * np.uint64(0x9E3779B97F4A7C15 + 2 * reach) + (hashes[reach:] ^ (hashes[reach:] >> np.uint64(29)))
        reach *= 2
    hashes = mixed(hashes)
    return hashes, _smallest(hashes, WINDOWS)


def _marks(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Each text's marks, twice those that several of its places set."""
    for batch in steps(batches, most=BLOCK_BYTES):
        found = []
        for text in batch.column(1).to_pylist():
            hashes, least = marks(np.frombuffer((text or "").encode(), np.uint8))
            if len(least):
                # a place sets a mark if no string around it has a smaller one: the largest mark of them equals its hash
                edge = np.zeros(WINDOWS - 1, np.uint64)
                around = ~_smallest(~np.concatenate([edge, least, edge]), WINDOWS)
                values, counts = np.unique(hashes[around == hashes].view(np.int64), return_counts=True)
                found.append(np.concatenate([values, values[counts > 1]]))
            else:
                found.append(np.zeros(0, np.int64))
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))], schema=schema)


def _stretches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The stretches of each text whose mark occurs elsewhere too.

    Rows come in corpus order, so a stretch that this task has sent before is a repetition as a
    whole; only its place is sent on.
    """
    sent: set[bytes] = set()
    for batch in steps(batches, most=BLOCK_BYTES):
        rows = []
        for row, text, place, repeated in zip(*(c.to_pylist() for c in batch.columns)):
            body = text.encode()
            _, least = marks(np.frombuffer(body, np.uint8))
            least = least.view(np.int64)
            starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
            stops = np.append(starts[1:], len(least))
            wanted = np.isin(least[starts], np.array(repeated, np.int64))
            for start, stop in zip(starts[wanted].tolist(), stops[wanted].tolist()):
                part = body[start:stop + LENGTH - 1]
                digest = hashlib.blake2b(part, digest_size=16).digest()
                rows.append((int(least[start]), place, row, start, stop, None if digest in sent else part))
                sent.add(digest)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def repeated_places(bodies: list[bytes]) -> list[np.ndarray]:
    """For each stretch, which of its strings stand earlier in the same list."""
    letters = np.frombuffer(b"".join(bodies), np.uint8)
    order = suffix_array(letters)
    begins = np.cumsum([0, *map(len, bodies)])
    inside = np.ones(len(letters), bool)
    for end in begins[1:]:
        inside[max(end - LENGTH + 1, 0):end] = False  # strings that would run into the next stretch
    same = shared_with_previous(letters, order, LENGTH)[order]
    string = np.cumsum(~same)  # the number of the string that begins at each suffix
    place = np.where(inside[order], order, len(letters))
    first = np.minimum.reduceat(place, np.flatnonzero(~same))
    repeated = np.zeros(len(letters), bool)
    repeated[order] = inside[order] & (first[string - 1] < order)
    return [repeated[a:b] for a, b in zip(begins, begins[1:])]


def _first_stay(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Spans to remove; rows come by mark, then in corpus order.

    A shard that fills up within a mark goes on with those of its stretches that hold the first
    place of a string, which is all that later ones are compared with.
    """
    held: list[tuple[int, int, int, bytes]] = []  # mark, row, start, body
    size, spans, current, known = 0, [], None, set()

    def close(open_mark: int | None) -> None:
        nonlocal held, size
        rest = []
        if held:
            for (mark, row, start, body), repeated in zip(held, repeated_places([h[3] for h in held])):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
                spans.extend((row, start + a, start + b + LENGTH - 1) for a, b in edges.reshape(-1, 2).tolist())
                if mark == open_mark and not repeated[:len(body) - LENGTH + 1].all():
                    rest.append((mark, row, start, body))
        held, size = rest, 0

    for batch in batches:
        for mark, _, row, start, stop, body in zip(*(c.to_pylist() for c in batch.columns)):
            if mark != current:
                current, known = mark, set()
            if body is None or body in known:
                spans.append((row, start, stop + LENGTH - 1))
                continue
            known.add(body)
            if size > SHARD_BYTES:
                close(mark)
            held.append((mark, row, start, body))
            size += len(body)
        if spans:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*spans)], schema=schema)
            spans.clear()
    close(None)
    if spans:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*spans)], schema=schema)


def _cut(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        rows = []
        for doc_id, text, starts, ends in zip(*(c.to_pylist() for c in batch.columns)):
            body = (text or "").encode()
            kept, at, spans, removed = [], 0, 0, 0
            until = -1
            for start, end in sorted(zip(starts or (), ends or ())):
                if start > until:  # spans that touch are one
                    kept.append(body[at:start])
                    spans += 1
                    until = at = start
                if end > until:
                    removed += end - until
                    until = at = end
            kept.append(body[at:])
            rows.append((doc_id, len(body), removed, spans, b"".join(kept)))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def repeated_spans(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts with their row keys, and the byte spans (``row``, ``start``, ``end``) that repeat earlier text."""
    texts = documents(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    long = texts.where(F.octet_length("text") >= LENGTH)
    there = Window.partitionBy("mark")
    repeated = (arrow_pass(long.select("row", "text"), _marks, MARKS).select("row", F.explode("marks").alias("mark"))
                .withColumn("n", F.count("*").over(there)).where("n > 1")
                .groupBy("row").agg(F.collect_set("mark").alias("marks")))
    place = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    # rows that repeat both id and text share their key: they are compared once, as one document
    found = (texts.join(repeated, "row").dropDuplicates(["row"]).select("row", "text", place.alias("place"), "marks")
             .sortWithinPartitions("place", "row"))
    stretches = (arrow_pass(found, _stretches, STRETCHES).repartition("mark")
                 .sortWithinPartitions("mark", "place", "row", "start"))
    return texts, arrow_pass(stretches, _first_stay, SPANS)


def without_repeated_text(docs: DataFrame) -> DataFrame:
    """``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, what stays of every row's text.

    Removed is each byte inside a 100-byte string that also begins earlier: in a document with a
    smaller ``doc_id``, or further ahead in the same one.  Null and short texts lose nothing; a
    null ``doc_id`` comes after all others.  Rows that repeat both id and text are one document.
    ``kept`` is in bytes, because a repeated string can begin or end inside a character.
    An empty table gives an empty result.
    """
    texts, spans = repeated_spans(docs)
    by_row = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return arrow_pass(texts.join(by_row, "row", "left").select("doc_id", "text", "spans.start", "spans.end"), _cut, KEPT)


def documents_without_repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document goes, and a checksum of what stays."""
    left = without_repeated_text(spark.read.parquet(f"{tables}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
