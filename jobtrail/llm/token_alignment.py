"""Where two tokenizers cut the same texts: aligned groups of tokens, and how common their links are.

Both tokenizers cover the same bytes, so two arrays of token ends describe a text.  Where
the cuts agree, the ends are equal at a constant shift between the two indexes: such a stretch is
probed with widths that double and jumped over as a whole.  Where they differ, the smaller end moves
on until both meet again, which closes one irregular group and sets the new shift.

No token spans a single space between two words.  The words of a block of texts are therefore
tokenized and aligned once each, as one long stream, and the texts put together from them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from jobtrail.llm.common import arrow_pass, documents, steps, stored
from jobtrail.llm.vocabularies import vocabulary_bytes

#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between two words.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Text bytes that are aligned at a time, and bytes of aligned words that a worker process remembers.
BLOCK_BYTES, MEMORY_BYTES = 4 << 20, 96 << 20
#: Id pairs whose counts go to every task; all others are joined.
FREQUENT_PAIRS = 1_000_000
#: Distinct pairs that a task adds up before it hands them on.
HELD_PAIRS = 2_000_000

ALIGNED = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "pairs binary, times binary")


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all overlapping token pairs, in order, of two tokenizations of the same bytes."""
    raw_a, raw_b = ends_a.astype("<u8").tobytes(), ends_b.astype("<u8").tobytes()
    a, b = ends_a.tolist(), ends_b.tolist()
    links_a: list[int] = []
    links_b: list[int] = []
    i = j = 0
    while i < len(a):
        start, width = i, 1
        while width:
            same = raw_a[8 * i:8 * (i + width)]
            if same and same == raw_b[8 * j:8 * (j + width)]:
                i, j = i + len(same) // 8, j + len(same) // 8
                width *= 2
            else:  # the stretch ends within this width: the rest of it is found by halves
                while width := width // 2:
                    if i + width <= len(a) and raw_a[8 * i:8 * (i + width)] == raw_b[8 * j:8 * (j + width)]:
                        i, j = i + width, j + width
        links_a.extend(range(start, i))
        links_b.extend(range(j - i + start, j))
        if i < len(a):
            while a[i] != b[j]:
                links_a.append(i)
                links_b.append(j)
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            links_a.append(i)
            links_b.append(j)
            i, j = i + 1, j + 1
    return np.array(links_a, np.int64), np.array(links_b, np.int64)


class AlignedWords(dict):
    """For each word: its tokens in A and in B, its groups as text, and its links as pair keys.

    None for a word that the second vocabulary doesn't give back byte for byte.
    """

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes) -> None:
        super().__init__()
        visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        letters = {chr(b): b for b in visible}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in letters)}
        model = json.loads(byte_vocabulary)
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["model"]["vocab"].items()
                 if token not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.a_sizes[i] = len(token)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        ids = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else
                        self.b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.size = 0

    def learn(self, words: set[str]) -> None:
        """Remember ``words``; when the memory is full, all words that are not among them are forgotten."""
        if self.size > MEMORY_BYTES:
            kept = {word: self[word] for word in words if word in self}
            self.clear()
            self.update(kept)
            self.size = sum(map(self._bytes, kept.items()))
        new = [w for w in words if w not in self]
        pieces = self.b.encode(new, num_threads=1) if new else []
        right, right_pieces = [], []
        for word, ids in zip(new, pieces):
            if b"".join(map(self.b_bytes.__getitem__, ids)) == b" " + word.encode():
                right.append(word)
                right_pieces.append(ids)
            else:
                self[word] = None
        if right:
            self._align(right, right_pieces)

    def _ids(self, words: list[str]) -> list[int]:
        """A's ids of the words, one after the other; white space at a word's edge must not meet the next one."""
        ids: list[int] = []
        run: list[str] = []
        for word in words:
            if word[0].isspace() or word[-1].isspace():
                ids += self.a.encode_ordinary(" ".join(["", *run])) if run else []
                ids += self.a.encode_ordinary(" " + word)
                run = []
            else:
                run.append(word)
        return ids + (self.a.encode_ordinary(" ".join(["", *run])) if run else [])

    def _align(self, words: list[str], pieces: list[list[int]]) -> None:
        a = np.array(self._ids(words), np.int64)
        b = np.array([i for ids in pieces for i in ids], np.int64)
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        link_a, link_b = shared_ends(ends_a, ends_b)
        keys = a[link_a] << 32 | b[link_b]
        closing = np.flatnonzero(ends_a[link_a] == ends_b[link_b])  # the last link of each group
        stops_a, stops_b = (link_a[closing] + 1).tolist(), (link_b[closing] + 1).tolist()
        text_a, text_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        groups = [f"{text_a[i]}|{text_b[k]}" if i + 1 == j and k + 1 == m else
                  f"{','.join(text_a[i:j])}|{','.join(text_b[k:m])}"
                  for i, j, k, m in zip([0, *stops_a], stops_a, [0, *stops_b], stops_b)]
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        last = np.searchsorted(ends_a[link_a[closing]], word_ends)
        raw = keys.tobytes()
        g = link = i = k = 0
        for word, stop, end in zip(words, (last + 1).tolist(), (8 * (closing[last] + 1)).tolist()):
            next_i, next_k = stops_a[stop - 1], stops_b[stop - 1]
            self[word] = next_i - i, next_k - k, stop - g, ";".join(groups[g:stop]), raw[link:end]
            self.size += self._bytes((word, self[word]))
            g, link, i, k = stop, end, next_i, next_k

    @staticmethod
    def _bytes(entry: tuple[str, tuple | None]) -> int:
        word, known = entry
        return len(word) + 380 + (len(known[3]) + len(known[4]) if known else 0)  # five objects and their place


@lru_cache(maxsize=1)
def aligned_words(byte_vocabulary: bytes, piece_model: bytes) -> AlignedWords:
    """The words that this worker process knows, kept from task to task."""
    return AlignedWords(byte_vocabulary, piece_model)


def _align(batches: Iterator[pa.RecordBatch], schema: pa.Schema, vocabulary: bytes,
           model: bytes) -> Iterator[pa.RecordBatch]:
    known = aligned_words(vocabulary, model)
    context = TaskContext.get()
    row = (context.partitionId() if context else 0) << 33
    for batch in steps(batches, most=BLOCK_BYTES):
        texts = [BETWEEN_WORDS.split(t) if t else [] for t in batch.column(1).to_pylist()]
        known.learn({word for words in texts for word in words})
        out = []
        for doc_id, words in zip(batch.column(0).to_pylist(), texts):
            parts = [known[word] for word in words]
            if not parts or None in parts:
                out.append((row, doc_id, 0, 0, 0, 0, "", b"", b""))
            else:
                n_a, n_b, n_groups, groups, links = zip(*parts)
                keys = np.frombuffer(b"".join(links), np.int64)
                pairs, times = np.unique(keys, return_counts=True)
                out.append((row, doc_id, sum(n_a), sum(n_b), sum(n_groups), len(keys), ";".join(groups),
                            pairs.tobytes(), times.astype("<u4").tobytes()))
            row += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def align_tokens(docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes) -> DataFrame:
    """The groups of tokens of both vocabularies that cover the same bytes, for each document.

    ``groups`` lists them in order: ids of A joined by commas, a bar, ids of B, and a semicolon
    between groups.  ``pairs`` holds the distinct linked pairs (64-bit numbers, A's id in the upper
    half), ``times`` how often each occurs (32-bit).  ``byte_vocabulary`` is the JSON text of a
    byte-level tokenizer, ``piece_model`` a SentencePiece model file's content; both read the text
    with a space in front.  A null or empty text, and one that the pieces don't give back byte for
    byte, has no tokens and no groups.  Every row gives one row, repeated and null ids included.
    """
    return arrow_pass(documents(docs), lambda batches, schema: _align(batches, schema, byte_vocabulary, piece_model),
                      ALIGNED)


def _held_pairs(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

    def handed_on(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, summed(parts))), schema=schema)

    held: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0
    for batch in steps(batches, "pairs"):
        keys = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64)
        held.append((keys, np.ones(len(keys), np.int64)))
        waiting += len(keys)
        if waiting > HELD_PAIRS:
            held = [summed(held)]
            waiting = len(held[0][0])
            if waiting > HELD_PAIRS // 2:
                yield handed_on(held)
                held, waiting = [], 0
    if held:
        yield handed_on(held)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n_documents, best``: documents that hold each linked pair, and whether no pair of its A id has more.

    An A id has at most as many pairs as B has ids, whatever the size of the corpus.
    """
    counts = arrow_pass(aligned.select("pairs"), _held_pairs, "pair bigint, n bigint").groupBy("pair").agg(
        F.sum("n").alias("n_documents"))
    most = F.max("n_documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("best", F.col("n_documents") == most)


def _frequent_sums(batches: Iterator[pa.RecordBatch], schema: pa.Schema, frequent) -> Iterator[pa.RecordBatch]:
    pairs, counts, best = frequent.value
    for batch in steps(batches, "pairs"):
        out = []
        for row, keys, times in zip(*(c.to_pylist() for c in batch.columns)):
            keys, times = np.frombuffer(keys, np.int64), np.frombuffer(times, "<u4").astype(np.int64)
            at = np.minimum(np.searchsorted(pairs, keys), max(0, len(pairs) - 1))
            hit = pairs[at] == keys if len(pairs) else np.zeros(len(keys), bool)
            known, n = at[hit], times[hit]
            out.append((row, int(n[best[known]].sum()), int((n * counts[known]).sum()), keys[~hit], times[~hit]))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def link_counts(aligned: DataFrame, most_frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``row, n_best, count_sum`` of each row of ``aligned``, which has to be a stored table.

    ``n_best`` are its links whose pair is the most widespread one of its A id (ties included),
    ``count_sum`` is the sum of documents that hold the pair, over all links.  The most
    widespread pairs, ``most_frequent`` at most, are sent to all tasks: they make up nearly
    all links and would be hot keys of a join.  The rare ones are joined.
    """
    spark = aligned.sparkSession
    level = F.floor(8 * F.log2("n_documents"))
    counts = stored(pair_counts(aligned).withColumn("level", level))
    sizes = sorted(((r["level"], r["count"]) for r in counts.groupBy("level").count().collect()), reverse=True)
    levels = [low for (low, _), total in zip(sizes, accumulate(n for _, n in sizes)) if total <= most_frequent]
    table = counts.where(F.col("level").isin(levels)).select("pair", "n_documents", "best").toArrow().sort_by("pair")
    frequent = spark.sparkContext.broadcast([c.combine_chunks().to_numpy(zero_copy_only=False) for c in table.columns])
    sums = arrow_pass(aligned.select("row", "pairs", "times"),
                      lambda batches, schema: _frequent_sums(batches, schema, frequent),
                      "row bigint, n_best bigint, count_sum bigint, pair array<bigint>, n array<bigint>")
    rare = sums.select("row", F.inline(F.arrays_zip("pair", "n"))).join(counts, "pair").select(
        "row", F.when(F.col("best"), F.col("n")).otherwise(0).alias("n_best"),
        (F.col("n") * F.col("n_documents")).alias("count_sum"))
    return sums.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_token_alignment(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Aligned groups and link counts of all documents, with a digest of each document's groups."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    aligned = align_tokens(docs, vocabulary_bytes("byte_bpe_50k.json", tokenizer_dir),
                           vocabulary_bytes("piece_bpe_32k.model", tokenizer_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = stored(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return kept.join(link_counts(kept), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
