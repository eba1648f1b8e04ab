"""Benchmark passages in training text, found with the q-gram lemma.

A copy of an item of ``m`` bytes with at most ``k`` edits still shares ``m - q + 1 - k * q`` of the
item's q-grams with it, and all of them lie in a diagonal band no wider than ``k``.  Documents are
scanned for the items' q-grams; hits are counted in overlapping bands twice that wide, so that
every true band lies inside one; and only bands that reach the count are aligned.  Case and
runs of white space do not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.common import arrow_pass, documents, steps

#: Length of the q-grams in bytes, and the shortest item that may be edited; shorter ones are looked for as they are.
Q, SHORTEST = 10, 32
#: A q-gram that an item holds more often, as in a ruled line, is left out where enough others remain.
MOST_REPEATS = 4
#: Hits that are counted at a time.
HITS = 4_000_000
#: Bytes of benchmark text that one scan of the documents looks for.
ITEM_BYTES = 4 << 20
#: Text bytes scanned at a time.
BLOCK_BYTES = 2 << 20
_FILTER_BITS = 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b <= 32 else b for b in range(256))
LEAKS = "doc_id bigint, item_id bigint, start_byte bigint, end_byte bigint, edits bigint"


def plain(text: str | None) -> tuple[bytes, np.ndarray]:
    """Text in lower case with single spaces, and where each of its bytes stood."""
    raw = np.frombuffer((text or "").encode().translate(WORD_BYTES), np.uint8)
    blank = raw == 32
    kept = np.flatnonzero(~blank | np.append(~blank[1:], False) & blank)  # of a run of blanks, the last
    return raw[kept].tobytes(), kept


def q_grams(raw: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes that begin at each place."""
    codes = np.zeros(max(len(raw) - Q + 1, 0), np.uint64)
    for j in range(Q):
        codes = codes * np.uint64(0x100000001B3) + raw[j:j + len(codes)]
    return codes * _FACTOR


class Items:
    """Benchmark items with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float) -> None:
        texts = [(i, plain(t.strip())[0]) for i, t in items if t]
        self.items = [(i, t) for i, t in texts if len(t) >= SHORTEST]
        self.short = ahocorasick.Automaton()
        for i, t in texts:
            if 0 < len(t) < SHORTEST:
                word = f" {t.decode('latin-1')} "  # bytes as characters, between the blanks around words
                self.short.add_word(word, (len(word), [*self.short.get(word, (0, []))[1], i]))
        self.short.make_automaton()
        lengths = np.array([len(t) for _, t in self.items], np.int64)
        # as many edits as leave at least one q-gram to find
        self.edits = np.minimum((edit_share * lengths).astype(np.int64), (lengths - Q) // Q)
        self.least = lengths - Q + 1 - self.edits * Q
        self.bands = np.maximum(self.edits, 1)
        grams, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for number, (_, text) in enumerate(self.items):
            own = q_grams(np.frombuffer(text, np.uint8))
            _, at, times = np.unique(own, return_inverse=True, return_counts=True)
            rare = np.flatnonzero(times[at] <= MOST_REPEATS)
            if (left := self.least[number] - (len(own) - len(rare))) < 1:
                rare = np.arange(len(own))
            else:  # a place may share all that is left out, so it needs as many fewer of the others
                self.least[number] = left
            grams.append(own[rare])
            places.append(rare)
        codes = np.concatenate(grams)
        order = np.argsort(codes, kind="stable")
        self.codes = codes[order]
        self.owner = np.repeat(np.arange(-1, len(self.items)), [len(g) for g in grams])[order]
        self.place = np.concatenate(places)[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[(codes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True

    def bands_with_enough(self, raw: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, first diagonal) of bands that share enough q-grams with the text."""
        codes = q_grams(raw)
        at = np.flatnonzero(self.filter[(codes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        low, high = (np.searchsorted(self.codes, codes[at], side) for side in ("left", "right"))
        found = counts = np.zeros(0, np.int64)
        block = np.cumsum(high - low) // HITS  # text full of a repeated q-gram has far more hits than bytes
        for stop in np.flatnonzero(np.diff(block, append=-1)) + 1 if len(at) else ():
            start = int(np.searchsorted(block, block[stop - 1]))
            n = (high - low)[start:stop]
            entry = np.repeat(low[start:stop] - np.cumsum(n) + n, n) + np.arange(n.sum())
            item = self.owner[entry]
            diagonal = np.repeat(at[start:stop], n) - self.place[entry] + (1 << 32)
            band = diagonal // (self.bands[item] + 1)
            # a band and the next one overlap in pairs, so every run of `edits + 1` diagonals lies inside one pair
            pairs, more = np.unique(np.concatenate([item << 40 | band, item << 40 | band - 1]), return_counts=True)
            found, where = np.unique(np.concatenate([found, pairs]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([counts, more]), len(found)).astype(np.int64)
        items = found >> 40
        enough = counts >= self.least[items] if len(found) else np.zeros(0, bool)
        for i, b in zip(items[enough].tolist(), (found[enough] & (1 << 40) - 1).tolist()):
            yield i, b * (int(self.bands[i]) + 1) - (1 << 32)


def align(item: bytes, text: bytes, most: int) -> tuple[int, int, int] | None:
    """The place in ``text`` that is fewest edits from ``item``: (start, end, edits), None beyond ``most``.

    ``text`` is the band's own stretch, so the whole table is the band.
    """
    if (at := text.find(item)) >= 0:
        return at, at + len(item), 0
    letters, n = np.frombuffer(text, np.uint8), len(text)
    steps_ = np.arange(n + 1)
    cost, start = np.zeros(n + 1, np.int64), steps_.copy()
    for letter in item:
        change, drop = np.append(1 << 40, cost[:-1] + (letters != letter)), cost + 1
        best = np.minimum(change, drop)
        origin = np.where(change <= drop, np.append(0, start[:-1]), start)
        # letters of the text that the item lacks: the cheapest place before, one edit for each step
        level = (best - steps_) << 32 | steps_
        source = np.minimum.accumulate(level) & (1 << 32) - 1
        cost, start = best[source] + steps_ - source, origin[source]
    end = int(cost.argmin())
    return (int(start[end]), end, int(cost[end])) if cost[end] <= most else None


def _scan(batches: Iterator[pa.RecordBatch], schema: pa.Schema, items: Items) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches, most=BLOCK_BYTES):
        ids = batch.column(0).to_pylist()
        texts = [plain(t) for t in batch.column(1).to_pylist()]
        gap = b"\0" * Q  # no q-gram of an item spans two documents
        raw = np.frombuffer(gap.join(t for t, _ in texts), np.uint8)
        begins = np.cumsum([0, *(len(t) + Q for t, _ in texts[:-1])])
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for i, diagonal in items.bands_with_enough(raw):
            item_id, item = items.items[i]
            width = 2 * int(items.bands[i]) + 2
            middle = diagonal + (len(item) + width) // 2
            for doc in {int(np.searchsorted(begins, max(p, 0), "right")) - 1 for p in (diagonal, middle, diagonal + width)}:
                text, places = texts[doc]
                low = max(diagonal - width - int(begins[doc]), 0)
                match = align(item, text[low:max(diagonal - int(begins[doc]) + len(item) + 2 * width, 0)],
                              int(items.edits[i]))
                if match:
                    start, end, edits = match
                    where = edits, int(places[low + start]), int(places[low + end - 1]) + 1
                    found[doc, item_id] = min(found.get((doc, item_id), where), where)
        for doc, (text, places) in enumerate(texts) if len(items.short) else ():
            for last, (length, names) in items.short.iter(f" {text.decode('latin-1')} "):
                start = last - length + 1  # with the added blank, the place of the item's first letter in the text
                where = 0, int(places[start]), int(places[start + length - 3]) + 1
                for item_id in names:
                    found[doc, item_id] = min(found.get((doc, item_id), where), where)
        rows = [(ids[doc], item_id, start, end, edits) for (doc, item_id), (edits, start, end) in found.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.06) -> DataFrame:
    """Each document that holds a benchmark item, with the closest place: ``start_byte``, ``end_byte``, ``edits``.

    A place matches when it becomes the item with ``edit_share`` of the item's length in edits,
    or fewer where so many would leave no common q-gram.  Places are UTF-8 bytes of the text as
    stored.  Items under 32 bytes are found only as they are, between blanks or the text's ends.  Null
    texts hold nothing; null and blank items and those without id are not looked for.  A row with a repeated or null ``doc_id`` is searched like any other; empty
    tables give an empty result.  A large benchmark is looked for in blocks, one scan each.
    """
    spark, texts = docs.sparkSession, documents(docs)
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")
                             ).where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + 2 * size // ITEM_BYTES
    found = spark.createDataFrame([], LEAKS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = Items(sorted((r["item_id"], r["text"]) for r in rows), edit_share)
        if index.items or len(index.short):
            found = found.union(arrow_pass(texts, lambda b, s, index=index: _scan(b, s, index), LEAKS))
    return found


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items in all documents."""
    return benchmark_leaks(*(spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark")))
