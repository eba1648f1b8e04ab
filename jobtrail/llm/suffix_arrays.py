"""Suffix arrays by induced sorting, on whole arrays at a time."""

from __future__ import annotations

import numpy as np


def _place(array, places, letters, kept, suffixes, step):
    """Put the wanted predecessors of ``suffixes`` at the next free places of their letters' buckets."""
    before = suffixes[suffixes > 0] - 1
    before = before[kept[before]]
    letter = letters[before]
    order = np.argsort(letter, kind="stable")
    counts = np.bincount(letter, minlength=256)
    first = np.cumsum(counts) - counts
    sorted_letters = letter[order]
    array[places[sorted_letters] + step * (np.arange(len(before)) - first[sorted_letters])] = before[order]
    places += step * counts


def _induce(letters: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in ``seeds`` in order.

    One pass upwards places every suffix that is larger than the next one behind it, one pass
    downwards every smaller one.  Within a bucket, only runs of its own letter need more than
    one step.
    """
    n = len(letters)
    sizes = np.bincount(letters, minlength=256)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    array, larger = np.empty(n, np.int64), ~smaller
    seeds_of = np.split(seeds, np.cumsum(np.bincount(letters[seeds], minlength=256))[:-1])
    heads = begins.copy()
    _place(array, heads, letters, larger, np.array([n]), 1)  # the end of the text comes before everything
    for letter in np.flatnonzero(sizes):
        done = begins[letter]
        while done < heads[letter]:
            done, part = heads[letter], array[done:heads[letter]]
            _place(array, heads, letters, larger, part, 1)
        if len(seeds_of[letter]):
            _place(array, heads, letters, larger, seeds_of[letter], 1)
    tails = ends - 1
    for letter in np.flatnonzero(sizes)[::-1]:
        done = ends[letter] - 1
        while done > tails[letter]:
            done, part = tails[letter], array[tails[letter] + 1:done + 1][::-1]
            _place(array, tails, letters, smaller, part, -1)
        if heads[letter] > begins[letter]:
            _place(array, tails, letters, smaller, array[begins[letter]:heads[letter]][::-1], -1)
    return array


def _sorted_names(names: np.ndarray) -> np.ndarray:
    """The suffixes of a text of names in order; ties are broken by the names one, two, four ... further on."""
    n = len(names)
    order = np.argsort(names, kind="stable")
    new = np.append(True, names[order][1:] != names[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    reach = 1
    while len(tied := np.flatnonzero(~(new & np.append(new[1:], True)))):
        who = order[tied]
        behind = np.where(who + reach < n, rank[np.minimum(who + reach, n - 1)] + 1, 0)
        pair = rank[who] * (n + 1) + behind
        again = np.argsort(pair)
        order[tied], pair = who[again], pair[again]
        new[tied] = np.append(True, pair[1:] != pair[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        reach *= 2
    return order


def suffix_array(letters: np.ndarray) -> np.ndarray:
    """Where the suffixes of a text of bytes begin, in order; a suffix comes before its continuations."""
    n = len(letters)
    if n < 2:
        return np.arange(n)
    # smaller than the next suffix: decided by the next different letter
    change = np.flatnonzero(letters[:-1] != letters[1:])
    rising = np.append(letters[change] < letters[change + 1], False)
    smaller = rising[np.searchsorted(change, np.arange(n))]
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(seeds) > 1:
        # sort the pieces between seeds, name them, and sort the text of their names
        rough = seeds[np.argsort(letters[seeds], kind="stable")]
        ordered = _induce(letters, smaller, rough)
        is_seed = np.zeros(n, bool)
        is_seed[seeds] = True
        ordered = ordered[is_seed[ordered]]
        ends = np.append(seeds[1:] + 1, n)
        end_of = np.zeros(n, np.int64)
        end_of[seeds] = ends
        lengths = end_of[ordered] - ordered
        differs = np.append(True, lengths[1:] != lengths[:-1])
        differs[1:] |= (end_of[ordered][1:] == n) | (end_of[ordered][:-1] == n)
        open_ = np.flatnonzero(~differs)
        depth = 0
        while len(open_):
            a, b = ordered[open_], ordered[open_ - 1]
            unequal = letters[a + depth] != letters[b + depth]
            differs[open_[unequal]] = True
            depth += 1
            open_ = open_[~unequal & (lengths[open_] > depth)]
        names = np.zeros(n, np.int64)
        names[ordered] = np.cumsum(differs) - 1
        seeds = seeds[_sorted_names(names[seeds])]
    return _induce(letters, smaller, seeds)


def shared_with_previous(letters: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For every place of the text, whether its suffix and the one before it in ``order`` share ``length`` bytes.

    The answers stand in text order.  Bytes are compared eight at a time.
    """
    n = len(letters)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    words = np.zeros(n, np.uint64)
    for j in range(min(8, n)):
        words[:n - j] |= letters[j:].astype(np.uint64) << np.uint64(8 * j)
    same = np.flatnonzero((before >= 0) & (np.maximum(before, np.arange(n)) + length <= n))
    offsets = [*range(0, length - 8, 8), length - 8] if length >= 8 else []
    for j in offsets:
        same = same[words[same + j] == words[before[same] + j]]
    for j in range(length if length < 8 else 0):
        same = same[letters[same + j] == letters[before[same] + j]]
    out = np.zeros(n, bool)
    out[same] = True
    return out
