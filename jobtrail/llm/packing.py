"""Packing documents, in order, into training sequences of a fixed length.

The token stream of each input partition is cut into windows of at most ``capacity`` tokens.
Cuts are wanted at the end of a document, cost a little at the end of a sentence and much
inside one.  Dynamic programming over those places minimises padding plus cutting costs: the
best window that ends at a place begins at the cheapest place within ``capacity`` before it,
which a monotone queue keeps at its front.  Partitions are packed where they lie, so no
text is shuffled; each ends with one sequence that may be short.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobtrail.llm.common import arrow_pass, documents, steps
from jobtrail.llm.vocabularies import vocabulary_bytes

#: Costs of a cut, in padding tokens.
SENTENCE_CUT, HARD_CUT = 4, 64
#: Text bytes that are tokenized at a time, and bytes of other words than plain ones that a worker process remembers.
BLOCK_BYTES, MEMORY_BYTES = 8 << 20, 64 << 20
#: Words of printable ASCII and Latin-1 characters.
PLAIN = "^[!-~\u00a1-\u00ff]+$"
#: How the vocabulary writes the end of a part.
END = "</w>"
#: Tokens that are packed at a time.
RUN_TOKENS = 1_000_000

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class WordIds:
    """Token ids (little-endian 32-bit) of texts, found once for each white-space separated word of a block.

    For vocabularies that lower-case, drop white space and join nothing across it, so that the
    ids of a text are those of its words, one after the other.  Words of plain Latin letters,
    digits and signs are cut by the vocabulary's own pattern and merged together, as one long
    stream of parts; all others go through the whole tokenizer, and are remembered.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        model = json.loads(vocabulary)
        self.parts = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # byte-level vocabularies write each byte as a visible character: itself, or the next one from 256 on
        visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        letters = {chr(b): b for b in visible}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in letters)}
        special = {token["content"] for token in model["added_tokens"]}
        # a zero byte stands for the end of a part: ids ascend in merging order, and ended letters come first
        ranks = {bytes(map(letters.__getitem__, token.removesuffix(END))) + b"\0" * token.endswith(END): i
                 for token, i in model["model"]["vocab"].items() if token not in special}
        self.merge = tiktoken.Encoding("parts", pat_str="[^\0]*\0", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[i for part, i in ranks.items() if len(part) > 1 and part.endswith(b"\0")]] = True
        self.other: dict[str, bytes] = {}
        self.size = 0

    def _plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words in a row, and where those of each word end."""
        if not len(words):
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar("\n", words.type))[0].as_py()
        marked = self.parts.sub("\\g<0>\0", lines.lower()) + "\n"
        ids = np.array(self.merge(marked.replace("\n", "")), "<u4")
        part_ends = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])
        marks = np.frombuffer(marked.encode(), np.uint8)
        return ids, part_ends[np.cumsum(marks == 0)[marks == ord("\n")]]

    def _other(self, word: str) -> bytes:
        """The ids of any word; when the memory is full, it begins anew."""
        ids = self.other.get(word)
        if ids is None:
            if self.size > MEMORY_BYTES:
                self.other.clear()
                self.size = 0
            ids = self.other[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
            self.size += 4 * len(word) + len(ids) + 200  # two objects and their place in the table
        return ids

    def texts(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        plain = pc.and_(pc.match_substring_regex(words, PLAIN), pc.invert(pc.match_substring(words, "<|")))
        ids, ends = self._plain(words.filter(plain))
        others = list(map(self._other, words.filter(pc.invert(plain)).to_pylist()))
        # the ids of plain words first, then those of the others
        stops = np.concatenate([[0], 4 * ends, 4 * len(ids) + np.cumsum([len(o) for o in others], dtype=np.int64)])
        known = pa.Array.from_buffers(pa.large_binary(), len(words), [
            None, pa.py_buffer(stops.astype(np.int64)), pa.py_buffer(ids.tobytes() + b"".join(others))])
        is_plain = plain.to_numpy(zero_copy_only=False)
        place = np.where(is_plain, np.cumsum(is_plain) - 1, len(ends) + np.cumsum(~is_plain) - 1)
        found = known.take(pa.array(place[coded.indices.to_numpy()]))
        _, offsets, raw = found.buffers()
        at = np.frombuffer(offsets, np.int64, len(found) + 1)[split.offsets.to_numpy()].tolist()
        raw = memoryview(raw or b"")
        return [bytes(raw[start:stop]) for start, stop in zip(at, at[1:])]


@lru_cache(maxsize=1)
def word_ids(vocabulary: bytes) -> WordIds:
    """The vocabulary as this worker process reads it, kept from task to task."""
    return WordIds(vocabulary.decode())


def best_cuts(places: np.ndarray, costs: np.ndarray, capacity: int) -> list[int]:
    """Chosen cut places, the last one included; the stream begins at 0.

    ``places`` ascend and ``costs`` say what a cut there costs.  Neighbours must be at most
    ``capacity`` apart.
    """
    queue = deque([(0, 0, -1)])  # (best total so far plus place, place, index), totals ascending
    came_from = []
    for index, (place, cost) in enumerate(zip(places.tolist(), costs.tolist())):
        least = place - capacity
        while queue[0][1] < least:
            queue.popleft()
        total, _, source = queue[0]
        came_from.append(source)
        total += capacity + cost  # = total before + padding + this cut + this place
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, place, index))
    cuts, index = [], len(places) - 1
    while index >= 0:
        cuts.append(int(places[index]))
        index = came_from[index]
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray,
               capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and what each cut costs."""
    sentences = np.flatnonzero(sentence_ends[ids]) + 1
    places = np.union1d(sentences, doc_ends)
    step = max(1, capacity // 4)
    gaps = np.diff(places, prepend=0)
    inner = [np.arange(places[i] - gaps[i] + step, places[i], step) for i in np.flatnonzero(gaps > step)]
    every = np.union1d(places, np.concatenate(inner)) if inner else places
    costs = np.where(np.isin(every, places, assume_unique=True), SENTENCE_CUT, HARD_CUT)
    costs[np.isin(every, doc_ends, assume_unique=False)] = 0
    return every, costs


def _pack(batches: Iterator[pa.RecordBatch], schema: pa.Schema, vocabulary: bytes, capacity: int,
          end_id: int) -> Iterator[pa.RecordBatch]:
    words = word_ids(vocabulary)
    tokenizer = words.tokenizer
    size = max(tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1)
    sentence_ends = np.zeros(size, bool)
    for token, number in tokenizer.get_vocab().items():
        sentence_ends[number] = token.removesuffix("</w>")[-1:] in (".", "!", "?")
    end = np.array([end_id], "<u4").tobytes()
    context = TaskContext.get()
    sequence = (context.partitionId() if context else 0) << 33

    held: list[tuple[int | None, bytes, int]] = []  # documents with their ids and how many of those are packed
    waiting = 0

    def packed(last: bool) -> pa.RecordBatch:
        nonlocal held, waiting, sequence
        stream = np.frombuffer(b"".join([ids[4 * done:] for _, ids, done in held]), "<u4")
        ends = np.cumsum([len(ids) // 4 - done for _, ids, done in held])
        cuts = best_cuts(*cut_places(stream, ends, sentence_ends, capacity), capacity)
        if not last:
            cuts.pop()  # the window still open goes on with the next documents
        rows, at, begin = [], 0, 0
        for cut in cuts:
            offset = 0
            while begin < cut:
                doc_id, ids, done = held[at]
                length = min(len(ids) // 4 - done, cut - begin)
                rows.append((doc_id, done, length, ids[4 * done:4 * (done + length)], len(ids) // 4, sequence, offset))
                held[at] = doc_id, ids, done + length
                offset, begin = offset + length, begin + length
                at += done + length == len(ids) // 4
            sequence += 1
        held, waiting = held[at:], len(stream) - begin
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else
            [pa.array([], f.type) for f in schema], schema=schema)

    for batch in steps(batches, most=BLOCK_BYTES):
        texts = [text or "" for text in batch.column(1).to_pylist()]
        for doc_id, text_ids in zip(batch.column(0).to_pylist(), words.texts(texts)):
            ids = text_ids + end
            held.append((doc_id, ids, 0))
            waiting += len(ids) // 4
            if waiting > RUN_TOKENS:
                yield packed(last=False)
    if held:
        yield packed(last=True)


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row for each piece of a document and the sequence and offset that it goes to.

    ``vocabulary`` is the JSON text of a tokenizer that drops white space.  Each document is
    its token ids followed by ``end_id``, so a null or empty text is that one id.  ``ids`` holds
    the piece's ``length`` ids as little-endian 32-bit numbers, from the document's id number
    ``start`` on; the pieces of a ``sequence_id`` by ``offset`` are the training sequence.  Every
    id lies in exactly one piece.  Rows with a null or repeated ``doc_id`` are packed like any
    other; a document longer than ``capacity`` spans several sequences.  An empty table gives an
    empty result.
    """
    return arrow_pass(documents(docs), lambda batches, schema: _pack(batches, schema, vocabulary, capacity, end_id),
                      PIECES)


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` in sequences of at most 2048 tokens of the lower-case word vocabulary."""
    return pack_documents(docs, vocabulary_bytes("word_bpe_49k.json", tokenizer_dir))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where the pieces of all documents go, with a checksum of each piece's ids."""
    pieces = packed_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
