"""Token counts under a unigram vocabulary, without making the tokens.

A unigram tokenizer picks the split of a text whose pieces have the highest total score.  Here
an Aho-Corasick automaton lists every piece that ends at each character, and dynamic
programming carries just the best total and its number of pieces.  No piece of such a
vocabulary spans the start of a word, so words are solved one at a time and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from jobtrail.llm.common import arrow_pass, documents, steps
from jobtrail.llm.vocabularies import vocabulary_bytes

#: The vocabulary's mark for a space.
SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Bytes of words that a worker process remembers with their counts.
MEMORY_BYTES = 64 << 20

COUNTS = "doc_id bigint, n_tokens bigint, n_chars bigint"


class WordCounts(dict):
    """Number of tokens of each space-separated word, found once."""

    def __init__(self, pieces: Iterable[tuple[str, float]]) -> None:
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        worst = 0.0
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
            worst = min(worst, score)
        self.automaton.make_automaton()
        self.unknown = worst - UNKNOWN_PENALTY
        self.size = 0

    def __missing__(self, word: str) -> int:
        self[word] = n = self.count((" " + word).replace(" ", SPACE))
        self.size += 2 * len(word) + 170  # the text, its count and their place in the table
        return n

    def count(self, chunk: str) -> int:
        """Tokens of the best split.  Between equal totals, the longest last piece wins.

        A character that no piece covers alone may stand for itself at the lowest score; it
        then takes one token for each of its UTF-8 bytes.
        """
        ending: list[list[tuple[int, float]]] = [[] for _ in chunk]
        for last, match in self.automaton.iter(chunk):  # the longest match comes first
            ending[last].append(match)
        totals, counts = [0.0], [0]
        for end, matches in enumerate(ending, 1):
            total, count = None, 0
            for length, score in matches:
                if total is None or totals[end - length] + score > total:
                    total, count = totals[end - length] + score, counts[end - length] + 1
            if not matches or matches[-1][0] > 1:
                if total is None or totals[-1] + self.unknown > total:
                    total, count = totals[-1] + self.unknown, counts[-1] + len(chunk[end - 1].encode())
            totals.append(total)
            counts.append(count)
        return counts[-1]

    def text(self, text: str) -> int:
        """Tokens of a whole text, which is read as if a space stood before it; none if it is empty."""
        if not text:
            return 0
        if self.size > MEMORY_BYTES:
            self.clear()
            self.size = 0
        words = text.split(" ")
        if "" in words:  # runs of spaces can be pieces of their own: they stay with the word behind them
            words = [run[1:] for run in re.findall(" +[^ ]*", " " + text)]
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_counts(model: bytes) -> WordCounts:
    """The pieces of a SentencePiece model with their stored scores, kept from task to task."""
    loaded = SentencePieceProcessor(model_proto=model)
    usual = [i for i in range(loaded.get_piece_size())
             if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i) or loaded.is_unused(i))]
    return WordCounts((loaded.id_to_piece(i), loaded.get_score(i)) for i in usual)


def _count(batches: Iterator[pa.RecordBatch], schema: pa.Schema, model: bytes) -> Iterator[pa.RecordBatch]:
    counts = word_counts(model)
    for batch in steps(batches):
        texts = [t or "" for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([counts.text(t) for t in texts], pa.int64()),
             pa.array([len(t) for t in texts], pa.int64())], schema=schema)


def token_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """``n_tokens`` and ``n_chars`` of every row's whole text, by ``doc_id``.

    ``model`` is a SentencePiece model file's content; its pieces are scored as a unigram
    vocabulary.  Null and empty texts have no tokens.  Every row gives one row, repeated or
    null ids included; an empty table gives an empty result.
    """
    return arrow_pass(documents(docs), lambda batches, schema: _count(batches, schema, model), COUNTS)


def document_token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents."""
    model = vocabulary_bytes("piece_bpe_32k.model", tokenizer_dir)
    return token_counts(spark.read.parquet(f"{tables}/documents.parquet"), model)
