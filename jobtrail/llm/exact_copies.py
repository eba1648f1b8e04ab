"""Exact deduplication: equal texts find their owner in compressed radix tries.

Texts are compared without ASCII white space, as whole byte strings.  Each scan task first
merges the copies it holds itself, so a text that fills a third of the corpus leaves every
task once.  What is left is partitioned and sorted by length and content hash and inserted
into a trie whose top branches are those (length, hash) pairs.  As rows arrive in that
order, a branch is finished when the next one begins: finished branches are written out and
dropped whenever the trie outgrows its memory, and nothing is ever read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.common import arrow_pass, documents, steps

#: Characters that do not count when texts are compared.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of text that a trie holds before its finished branches are written out.
TRIE_BYTES = 32 << 20

MEMBERS = "doc_id bigint, text_sha256 string"
OWNERS = "length bigint, hash bigint, body binary, code_points bigint, keep_id bigint, group_size bigint"
KEEPERS = "text_sha256 string, keep_id bigint, group_size bigint"


class Node:
    """A trie edge's bytes, the nodes below it by first byte, and the owner of the text that ends here."""

    __slots__ = ("label", "below", "owner")

    def __init__(self, label: bytes, owner: tuple | None = None):
        self.label, self.owner, self.below = label, owner, {}


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving: bytes are compared in bulk."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _better(a: tuple | None, b: tuple) -> tuple:
    """Owners are (code points, doc_id or None, copies): most code points, then smallest id; copies add up."""
    if a is None:
        return b
    rank = lambda o: (-o[0], o[1] is None, o[1] or 0)
    return (*min(a, b, key=rank)[:2], a[2] + b[2])


class OwnerTrie:
    """Compressed radix tries of byte strings, one below each (length, hash) branch."""

    def __init__(self) -> None:
        self.branches: dict[tuple[int, int], Node] = {}
        self.bytes = 0

    def insert(self, length: int, hashed: int, text: bytes, owner: tuple) -> None:
        node, cost = self.branches.get((length, hashed)), len(text) + 200
        if node is None:
            self.branches[length, hashed] = Node(text, owner)
            self.bytes += cost
            return
        while True:
            n = _shared(node.label, text)
            if n < len(node.label):  # split the edge where the two texts part
                rest = Node(node.label[n:], node.owner)
                rest.below, node.below = node.below, {}
                node.label, node.owner = node.label[:n], None
                node.below[rest.label[0]] = rest
            text = text[n:]
            if not text:
                self.bytes += 0 if node.owner else cost
                node.owner = _better(node.owner, owner)
                return
            if text[0] not in node.below:
                node.below[text[0]] = Node(text, owner)
                self.bytes += cost
                return
            node = node.below[text[0]]

    def spill(self, unfinished: tuple[int, int] | None = None) -> Iterator[tuple[int, int, bytes, tuple]]:
        """Every stored text with its owner, by branch; all branches but the unfinished one are dropped."""
        for key in [k for k in self.branches if k != unfinished]:
            stack = [(b"", self.branches.pop(key))]
            while stack:
                before, node = stack.pop()
                text = before + node.label
                if node.owner is not None:
                    self.bytes -= len(text) + 200
                    yield *key, text, node.owner
                stack += [(text, child) for child in node.below.values()]


def _bodies(batch: pa.RecordBatch) -> Iterator[tuple[int | None, str, bytes]]:
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        text = text or ""
        yield doc_id, text, text.encode().translate(None, WHITE_SPACE)


def _members(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        digests = [hashlib.sha256(body).hexdigest() for _, _, body in _bodies(batch)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests)], schema=schema)


def _owner_batches(rows: Iterator[tuple[int, int, bytes, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for length, hashed, text, owner in rows:
        held.append((length, hashed, text, *owner))
        size += len(text)
        if size > TRIE_BYTES // 4:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _merge_local(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Owners among the rows of one scan task; a full trie is sent on, later copies then follow it."""
    trie = OwnerTrie()
    for batch in steps(batches):
        for doc_id, text, body in _bodies(batch):
            hashed = int.from_bytes(hashlib.sha256(body).digest()[:8], "little", signed=True)
            trie.insert(len(body), hashed, body, (len(text), doc_id, 1))
        if trie.bytes > TRIE_BYTES:
            yield from _owner_batches(trie.spill(), schema)
    yield from _owner_batches(trie.spill(), schema)


def _merge_sorted(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The final owners; rows come sorted by (length, hash)."""
    trie, found = OwnerTrie(), []

    def keepers(unfinished: tuple[int, int] | None = None) -> pa.RecordBatch:
        rows = [(hashlib.sha256(text).hexdigest(), owner[1], owner[2])
                for _, _, text, owner in trie.spill(unfinished)]
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    for batch in steps(batches, "body"):
        key = None
        for length, hashed, body, points, keep_id, copies in zip(*(c.to_pylist() for c in batch.columns)):
            key = length, hashed
            trie.insert(length, hashed, body, (points, keep_id, copies))
        if trie.bytes > TRIE_BYTES:
            yield keepers(unfinished=key)
    yield keepers()


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every row the copy that stays: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are the same bytes without ASCII white space; null counts as
    empty, and all empty texts form one group.  The row with the most characters stays, then
    the one with the smallest ``doc_id``; a null id loses to any other.  Rows that repeat the
    ``doc_id`` and text of the one that stays are marked as kept too.  An empty table gives an
    empty result.
    """
    texts = documents(docs)
    merged = arrow_pass(texts, _merge_local, OWNERS)
    in_order = merged.repartition("length", "hash").sortWithinPartitions("length", "hash")
    keepers = arrow_pass(in_order, _merge_sorted, KEEPERS)
    members = arrow_pass(texts, _members, MEMBERS)
    return members.join(keepers, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The kept copy of every document's text."""
    return exact_copies(spark.read.parquet(f"{tables}/documents.parquet"))
