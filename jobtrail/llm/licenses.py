"""Finding license statements: an exact set-similarity join of text blocks with templates.

A template matches a block of consecutive words that holds at least ``threshold`` of the
template's distinct words; every such block is found, with its place in the text.  The words of all templates are ordered by how many documents of
the corpus hold them.  A block that reaches the threshold must hold one of the template's
few rarest words (its prefix), so only the places of those words are looked at; blocks are no
longer than the template and a little slack (length filter), and a prefix word found too late
in the order leaves too few words to reach the threshold (positional filter).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.common import arrow_pass, documents, steps

#: Phrases that name a license when their words stand next to each other.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Usual wordings of license statements and notices by label.
TEMPLATES = {
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "subject to the terms of the mozilla public license version 2 0": "mpl-2",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "all rights reserved": "reserved",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
    "later version.": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
}

#: Bytes outside words become spaces, A-Z become a-z; everything beyond ASCII belongs to words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))

FREQUENCIES = "word string, n bigint"
STATEMENTS = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base array<string>, "
              "label array<string>, first array<bigint>, last array<bigint>, share array<double>")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Templates:
    """Templates indexed by the rarest words that any matching block must hold."""

    def __init__(self, templates: Mapping[str, str], frequencies: Mapping[bytes, int], threshold: float,
                 slack: float) -> None:
        self.templates: list[tuple[str, list[bytes], int, int]] = []
        self.prefixes: dict[bytes, list[tuple[int, int]]] = {}
        for text, label in templates.items():
            words = words_of(text)
            order = sorted(set(words), key=lambda w: (frequencies.get(w, 0), w))
            least = max(1, math.ceil(threshold * len(order) - 1e-9))
            for rank, word in enumerate(order[:len(order) - least + 1]):
                self.prefixes.setdefault(word, []).append((len(self.templates), rank))
            self.templates.append((label, order, least, max(len(words), math.floor(len(words) * slack))))

    def blocks(self, places: Mapping[bytes, list[int]]) -> Iterator[tuple[str, int, int, float]]:
        """Label, first and last word, and share of the template's words of every block that matches.

        ``places`` are those of all templates' words in a text.  Matches of a template that overlap are one block.
        """
        near: dict[int, list[int]] = {}
        for word in self.prefixes.keys() & places.keys():
            for number, rank in self.prefixes[word]:
                _, order, least, _ = self.templates[number]
                # a block whose rarest word this is holds no word that comes earlier in the order
                if sum(w in places for w in order[rank:]) >= least:
                    near.setdefault(number, []).extend(places[word])
        for number, at in near.items():
            label, order, least, width = self.templates[number]
            at.sort()
            hits = sorted((place, word) for word in order for place in places.get(word, ()))
            close = [(p, w) for p, w in hits if (i := bisect_left(at, p - width + 1)) < len(at) and at[i] < p + width]
            for first, last, most in _blocks(close, least, width):
                yield label, first, last, most / len(order)


def _blocks(hits: list[tuple[int, bytes]], least: int, width: int) -> Iterator[tuple[int, int, int]]:
    """First and last place, and the most distinct words within ``width``, wherever these are ``least`` or more."""
    held: Counter[bytes] = Counter()
    start, block = 0, None
    for place, word in hits:
        held[word] += 1
        while hits[start][0] <= place - width:
            gone = hits[start][1]
            held[gone] -= 1
            if not held[gone]:
                del held[gone]
            start += 1
        if len(held) >= least:
            first = hits[start][0]
            if block and first <= block[1]:
                block = block[0], place, max(block[2], len(held))
            else:
                if block:
                    yield block
                block = first, place, len(held)
    if block:
        yield block


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where the phrase's words stand next to each other; places may overlap."""
    first, n = phrase[0], len(phrase)
    return [i for i, w in enumerate(words) if w == first and words[i:i + n] == phrase]


def _frequencies(batches: Iterator[pa.RecordBatch], schema: pa.Schema, vocabulary: frozenset[bytes]
                 ) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    for batch in steps(batches):
        for text in batch.column(1).to_pylist():
            counts.update(vocabulary.intersection(words_of(text)))
    yield pa.RecordBatch.from_pydict({"word": [w.decode() for w in counts], "n": list(counts.values())}, schema=schema)


def _statements(batches: Iterator[pa.RecordBatch], schema: pa.Schema, phrases: Mapping[str, str],
                templates: Templates, vocabulary: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    split = [(text.encode().split(), label) for text, label in phrases.items()]
    for batch in steps(batches):
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = words_of(text)
            held: dict[bytes, list[int]] = {}
            for place, word in enumerate(words):
                if word in vocabulary:
                    held.setdefault(word, []).append(place)
            places, base = [], set()
            for phrase, label in split:
                if held.keys() >= set(phrase) and (at := phrase_places(words, phrase)):
                    places += at
                    base.add(label)
            blocks = sorted(templates.blocks(held), key=lambda b: (b[1], b[2], b[0]))
            rows.append((doc_id, len(words), len(places), min(places, default=None), max(places, default=None),
                         sorted(base), *([b[i] for b in blocks] for i in range(4))))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def license_statements(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                       templates: Mapping[str, str] | DataFrame = TEMPLATES, threshold: float = 0.8,
                       slack: float = 1.25) -> DataFrame:
    """Exact phrases and template matches in every row's whole text.

    ``n_base`` counts the places of the phrases, ``first_word`` and ``last_word`` are the
    smallest and largest of them (words counted from 0), ``base_labels`` their labels.  ``blocks`` lists every
    text block that holds enough of a template's words: ``label``, ``first`` and ``last`` word, and the
    ``share`` of those words.  ``labels`` adds the blocks' labels, and ``score`` is 1 for a phrase, else the best
    share, 0 without any block.  Null and empty texts have no words and no labels.  Every row gives one
    row, repeated or null ids included; an empty table gives an empty result.

    ``templates`` are texts with their labels, or a table of them (``text``, ``label``), such as full license
    texts.  Phrases and templates go to every task: they are lists that people keep, not corpus data.
    """
    if isinstance(templates, DataFrame):
        templates = {r["text"]: r["label"] for r in templates.select("text", "label").where("text is not null").collect()}
    texts = documents(docs)
    vocabulary = frozenset(w for text in [*phrases, *templates] for w in words_of(text))
    counted = arrow_pass(texts, lambda batches, schema: _frequencies(batches, schema, vocabulary), FREQUENCIES)
    frequencies = {r["word"].encode(): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    index = Templates(templates, frequencies, threshold, slack)
    found = arrow_pass(texts, lambda batches, schema: _statements(batches, schema, phrases, index, vocabulary), STATEMENTS)
    listed = lambda labels: F.array_join(F.array_sort(labels), ",")
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", listed(F.col("base")).alias("base_labels"),
        listed(F.array_union("base", "label")).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("share"), F.lit(0.0))).alias("score"),
        F.arrays_zip("label", "first", "last", "share").alias("blocks"))


def license_blocks(docs: DataFrame, templates: Mapping[str, str] | DataFrame = TEMPLATES, threshold: float = 0.8,
                   slack: float = 1.25) -> DataFrame:
    """One row for each text block that matches a template: ``doc_id, label, first, last, share``."""
    return license_statements(docs, {}, templates, threshold, slack).select("doc_id", F.inline("blocks"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License statements in all documents."""
    return license_statements(spark.read.parquet(f"{tables}/documents.parquet"))
