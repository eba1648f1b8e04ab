"""Language identification word by word, for texts that switch languages.

A linear-chain conditional random field labels every word.  Its features are character
n-grams inside the word, prefixes and suffixes (n-grams that touch the word's edge) and the
word itself as a lexicon entry, all hashed into one weight table; learned transitions say how
often neighbouring words change language.  Forward-backward gives each word's probabilities,
and their mean over a text's words its language.  Everything works on whole arrays of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.common import arrow_pass, arrow_schema, documents, steps
from jobtrail.llm.sampling import held_out, labelled_sample

#: Hashed features; index 0 has no weight and stands for "no feature here".
TABLE = 1 << 17
ORDERS = (2, 3, 4)
#: Words that are worked on as one chain; a longer text is a row of chains that hand on their messages.
CHAIN = 64
#: Text bytes handled at a time.
BLOCK_BYTES = 1 << 18
UNKNOWN = "und"
POWERS = np.cumprod(np.full(64, 0x100000001B3, np.uint64))

LANGUAGES = "doc_id bigint, lang_pred string, score double, fit double, n_words bigint, n_switches bigint"


@dataclass
class Model:
    labels: list[str]
    weights: np.ndarray  # features x labels
    changes: np.ndarray  # label before x label after


def _hashed(codes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (codes + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(40)) % np.uint64(TABLE - 1)).astype(np.int32) + 1


def word_features(text: bytes) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Where each word starts, the n-gram features at every byte, and each word's lexicon feature.

    ``text`` must begin and end with a space.  A word's features lie from its first byte to
    the space behind it.
    """
    raw = np.frombuffer(text, np.uint8)
    blank = raw <= 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    if not len(starts):
        return starts, [], starts
    first = starts[0]
    codes = np.where(blank, np.uint64(32), raw.astype(np.uint64))
    word = np.repeat(np.arange(len(starts)), np.diff([*starts, len(raw)]))
    at = np.arange(first, len(raw)) - starts[word]  # place in the word
    lengths = np.add.reduceat(~blank[first:], starts - first, dtype=np.int64)
    inside = at <= lengths[word]  # up to the space behind it
    features, code = [], codes.copy()
    for order in range(2, max(ORDERS) + 1):
        code[order - 1:] += codes[:len(codes) - order + 1] * np.uint64(257 ** (order - 1))
        if order in ORDERS:
            features.append(np.where(inside & (at + 2 >= order), _hashed(code[first:], order), 0))
    powers = POWERS[np.minimum(at, 63)]
    spelled = np.where(at < lengths[word], codes[first:] * powers, np.uint64(0))
    return starts, features, _hashed(np.add.reduceat(spelled, starts - first), 99)


def words_in_each(bodies: list[bytes]) -> np.ndarray:
    """Number of words in each of several texts that begin and end with a space."""
    raw = np.frombuffer(b"".join(bodies), np.uint8)
    starts = np.flatnonzero((raw[:-1] <= 32) & (raw[1:] > 32)) + 1
    ends = np.cumsum([len(b) for b in bodies], dtype=np.int64)
    return np.diff(np.searchsorted(starts, ends), prepend=0)


def word_scores(text: bytes, weights: np.ndarray) -> np.ndarray:
    """Each word's score for each label (words x labels)."""
    starts, features, lexicon = word_features(text)
    if not len(starts):
        return np.zeros((0, weights.shape[1]), weights.dtype)
    total = weights[features[0]]
    for codes in features[1:]:
        total += weights[codes]
    return np.add.reduceat(total, starts - starts[0]) + weights[lexicon]


def _scaled(messages: np.ndarray) -> np.ndarray:
    """Messages that sum to one, so that long chains neither over- nor underflow."""
    return messages / messages.sum(axis=-1, keepdims=True)


def forward_backward(scores: np.ndarray, changes: np.ndarray, place: np.ndarray | None = None,
                     used: np.ndarray | None = None) -> np.ndarray:
    """Label probabilities of every word in chains of equal length (words x chains x labels).

    ``place`` is each chain's place in its text: one with place n goes on where the chain before it,
    with place n - 1, ends.  Without it each chain is a text.  Words not ``used`` stand behind the last one.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(changes)
    used = np.ones(local.shape[:2], bool) if used is None else used
    place = np.zeros(local.shape[1], np.int64) if place is None else place
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[0] = local[0]
    if place.any():
        # what a chain makes of any message that enters it, for all chains at once
        across = np.broadcast_to(np.eye(len(step), dtype=local.dtype), (len(place), *step.shape))
        for t in range(1, len(local)):
            more = across @ step * local[t][:, None, :]
            across = np.where(used[t][:, None, None], more / more.sum(axis=(1, 2), keepdims=True), across)
        order = np.argsort(place, kind="stable")
        by_place = np.split(order, np.cumsum(np.bincount(place))[:-1])
        for chains in by_place[1:]:
            before = _scaled((forward[0, chains - 1][:, None, :] @ across[chains - 1])[:, 0])
            forward[0, chains] = before @ step * local[0, chains]
        for chains in reversed(by_place[1:]):
            first = (across[chains] @ backward[-1, chains][:, :, None])[:, :, 0]
            backward[-1, chains - 1] = _scaled((first * local[0, chains]) @ step.T)
    for t in range(1, len(local)):
        forward[t] = _scaled(forward[t - 1]) @ step * local[t]
    for t in range(len(local) - 2, -1, -1):
        backward[t] = np.where(used[t + 1][:, None], _scaled((backward[t + 1] * local[t + 1]) @ step.T), backward[t + 1])
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True)


def in_chains(doc_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers laid out as chains (words x chains), -1 behind a text's last word, and each chain's place in its text.

    ``doc_words`` has the number of words of each text; no chain holds words of two texts.
    """
    chains = -(-doc_words // CHAIN)
    doc = np.repeat(np.arange(len(doc_words)), chains)
    ahead = np.arange(len(doc)) - np.repeat(np.cumsum(chains) - chains, chains)  # earlier chains of the text
    begin = (np.cumsum(doc_words) - doc_words)[doc] + ahead * CHAIN
    length = np.minimum(CHAIN, doc_words[doc] - ahead * CHAIN)
    steps_ = np.arange(min(CHAIN, int(length.max(initial=0))))[:, None]
    return np.where(steps_ < length, begin + steps_, -1), ahead


def word_probabilities(scores: np.ndarray, doc_words: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Each word's label probabilities, given the words around it (words x labels)."""
    out = np.empty_like(scores)
    if len(scores):
        places, ahead = in_chains(doc_words)
        padded = np.vstack([scores, np.zeros((1, scores.shape[1]), scores.dtype)])
        used = places >= 0
        out[places[used]] = forward_backward(padded[places], changes, ahead, used)[used]
    return out


def switching_stretches(texts: list[tuple[str, str]], seed: int = 3) -> tuple[list[str], list[str]]:
    """Labelled texts cut into stretches of 5 to 40 words and dealt out anew, so that languages alternate."""
    rng = np.random.default_rng(seed)
    stretches = []
    for text, label in texts:
        words = text.lower().split()
        while words:
            n = int(rng.integers(5, 41))
            stretches.append((" ".join(words[:n]), label))
            words = words[n:]
    order = rng.permutation(len(stretches))
    return [stretches[i][0] for i in order], [stretches[i][1] for i in order]


def train(texts: list[tuple[str, str]], rounds: int = 20, rate: float = 0.5, decay: float = 1e-4) -> Model:
    """Fit the field's weights and transitions by gradient ascent on the likelihood of all words' labels."""
    labels = sorted({label for _, label in texts})
    stretches, marks = switching_stretches(texts)
    bodies = [f" {stretch} ".encode() for stretch in stretches]
    truth = np.repeat(np.array([labels.index(m) for m in marks], np.int64), words_in_each(bodies))
    text = b"".join(bodies)
    starts, features, lexicon = word_features(text)
    k, n = len(labels), len(starts)
    weights, changes = np.zeros((TABLE, k), np.float32), np.zeros((k, k), np.float32)
    if k < 2 or not n:
        return Model(labels, weights, changes)
    word = np.repeat(np.arange(n), np.diff([*starts, len(text)]))
    used = np.concatenate([*features, lexicon])
    owner = np.concatenate([word] * len(features) + [np.arange(n)])
    owner, used = owner[used > 0], used[used > 0]
    known = np.eye(k, dtype=np.float32)[truth]
    squares, change_squares = np.full_like(weights, 1e-6), np.full_like(changes, 1e-6)
    chain = np.array([n])
    together = np.arange(n - 1)[np.arange(1, n) % CHAIN > 0]  # neighbours in the same chain
    seen = known[together].T @ known[together + 1]
    for _ in range(rounds):
        scores = word_scores(text, weights)
        found = word_probabilities(scores, chain, changes)
        error = known - found
        slope = np.stack([np.bincount(used, error[owner, j], TABLE) for j in range(k)], axis=1) / n - decay * weights
        squares += slope ** 2
        weights += (rate * slope / np.sqrt(squares)).astype(np.float32)
        # neighbours' joint probabilities follow from their scores once the chain around them is summed up
        expected = _neighbour_counts(scores, changes, chain)
        slope = (seen - expected) / n - decay * changes
        change_squares += slope ** 2
        changes += (rate / 4 * slope / np.sqrt(change_squares)).astype(np.float32)
    weights[0] = 0
    return Model(labels, weights, changes)


def _neighbour_counts(scores: np.ndarray, changes: np.ndarray, doc_words: np.ndarray) -> np.ndarray:
    """Expected number of each pair of labels on neighbouring words."""
    places, _ = in_chains(doc_words)
    whole = places[:, places[-1] >= 0]
    if not whole.size:
        return np.zeros_like(changes)
    local = scores[whole]
    local = np.exp(local - local.max(axis=2, keepdims=True))
    step = np.exp(changes)
    forward, backward = [local[0]], [np.ones_like(local[0])]
    for t in range(1, len(local)):
        forward.append(forward[-1] / forward[-1].sum(axis=1, keepdims=True) @ step * local[t])
    for t in range(len(local) - 2, -1, -1):
        message = (backward[-1] * local[t + 1]) @ step.T
        backward.append(message / message.sum(axis=1, keepdims=True))
    backward.reverse()
    total = np.zeros_like(changes)
    for t in range(len(local) - 1):
        pair = forward[t][:, :, None] * step * (local[t + 1] * backward[t + 1])[:, None, :]
        total += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return total


def _label(batches: Iterator[pa.RecordBatch], schema: pa.Schema, model: Model) -> Iterator[pa.RecordBatch]:
    k = len(model.labels)
    for batch in steps(batches, most=BLOCK_BYTES):
        texts = [(t or "").lower().encode() for t in batch.column(1).to_pylist()]
        bodies = [b" " + t + b" " for t in texts]
        doc_words = words_in_each(bodies)
        likely = (word_probabilities(word_scores(b"".join(bodies), model.weights), doc_words, model.changes)
                  if k else np.zeros((doc_words.sum(), 0)))
        doc = np.repeat(np.arange(len(texts)), doc_words)
        sums = np.stack([np.bincount(doc, likely[:, j], len(texts)) for j in range(k)], axis=1) if k else likely
        best = likely.argmax(axis=1) if k else np.zeros(len(likely), int)
        tops = np.bincount(doc, likely.max(axis=1), len(texts)) if k else np.zeros(len(texts))
        turns = np.bincount(doc[1:][(best[1:] != best[:-1]) & (doc[1:] == doc[:-1])], minlength=len(texts))
        rows = []
        for i, text in enumerate(texts):
            if not k or not doc_words[i] or not any(map(str.isalpha, text.decode())):
                rows.append((UNKNOWN, 0.0, 0.0))
            else:
                rows.append((model.labels[int(sums[i].argmax())], min(1.0, float(sums[i].max() / doc_words[i])),
                             min(1.0, float(tops[i] / doc_words[i]))))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64()),
             pa.array([r[2] for r in rows], pa.float64()), pa.array(doc_words, pa.int64()), pa.array(turns, pa.int64())], schema=schema)


def drawn_stretches(text: Column, characters: int, parts: int = 5) -> Column:
    """About ``characters`` of a text: a stretch from somewhere in each of its equal parts.  Shorter texts stay whole.

    Places are drawn by a hash of the text, so they are the same each time; words cut by an edge are left out.
    """
    width, part = characters // parts, F.length(text) / parts
    drawn = [F.pmod(F.xxhash64(text, F.lit(i)), F.lit(10_007)) / 10_006 for i in range(parts)]
    starts = [F.floor(i * part + d * (part - width)).cast("int") + 1 for i, d in enumerate(drawn)]
    stretches = [F.regexp_replace(F.substr(text, s, F.lit(width)), r"^\S*\s+|\s+\S*$", "") for s in starts]
    return F.when(F.length(text) <= characters, text).otherwise(F.concat_ws(" ", *stretches))


def learn_languages(docs: DataFrame, each: int = 200, characters: int = 1500) -> Model:
    """Fit on about ``each`` documents of every language, ``characters`` from all over each; held-out ids are not used."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "lang").where("text is not null")
    sample = labelled_sample(rows, "lang", each).select(drawn_stretches(F.col("text"), characters).alias("text"), "lang")
    return train(sorted((r["text"], r["lang"]) for r in sample.collect()))


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``lang_pred``, ``score``, ``fit``, ``n_words`` and ``n_switches`` of every row.

    ``score`` is the language's mean probability over all words, ``fit`` the mean of each word's
    highest one: a text that mixes languages evenly has a low score and a high fit.  Null texts
    and texts without a letter are ``und`` with score and fit 0, as is everything if the
    model has learned no language.  Every row gives one row, repeated or null ids included;
    an empty table gives an empty result.
    """
    return arrow_pass(documents(docs), lambda batches, schema: _label(batches, schema, model), LANGUAGES)


def in_known_language(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose words fit the model's languages, one or several, that well or better."""
    place = [docs.columns.index(c) for c in ("doc_id", "text")]

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            texts = pa.RecordBatch.from_arrays([batch.column(place[0]).cast(pa.int64()), batch.column(place[1])],
                                               ["doc_id", "text"])
            found = pa.Table.from_batches(_label(iter([texts]), arrow_schema(LANGUAGES), model),
                                          arrow_schema(LANGUAGES)).to_pydict()
            known = [lang != UNKNOWN and fit >= least for lang, fit in zip(found["lang_pred"], found["fit"])]
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = identify_languages(docs, learn_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "n_words", "n_switches")
