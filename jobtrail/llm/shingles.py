"""Sets of five-word shingles, hashed for whole blocks of texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5
#: Bytes that separate words become spaces and A-Z become a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b in b" \t\n\x0b\x0c\r" else b for b in range(256))
_NEXT = np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values in which every bit matters to every other."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _weights(n: int, _known: list[np.ndarray] = [np.zeros(0, np.uint64)]) -> np.ndarray:
    """An odd factor for each place in a word; unlike powers of one base, they have no pattern that words could repeat."""
    if len(_known[0]) < n:
        _known[0] = mixed(np.arange(1, max(n, 1 << 12) + 1, dtype=np.uint64)) | np.uint64(1)
    return _known[0]


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each text, as ascending 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text of fewer
    words than a shingle has is one shingle by itself; one without words has none.
    """
    bodies = [b" " + (t or "").encode().translate(WORD_BYTES) + b" " for t in texts]
    raw = np.frombuffer(b"".join(bodies), np.uint8)
    blank = raw == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in texts]
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    at = np.arange(len(raw)) - np.repeat([0, *starts], np.diff([0, *starts, len(raw)]))
    weights = _weights(int(at.max()) + 1)
    spelled = np.where(blank, np.uint64(0), (raw.astype(np.uint64) + np.uint64(1)) * weights[at])
    words = mixed(np.add.reduceat(spelled, starts) + (ends - starts).astype(np.uint64))
    until = np.searchsorted(starts, np.cumsum([len(b) for b in bodies]))
    count = max(len(words) - WORDS + 1, 0)
    runs = words[:count]
    for j in range(1, WORDS):
        runs = runs * _NEXT + words[j:j + count]
    runs = mixed(runs)
    out, begin = [], 0
    for end in until.tolist():
        if end - begin >= WORDS:
            out.append(np.unique(runs[begin:end - WORDS + 1]))
        elif end > begin:
            whole = np.array([end - begin], np.uint64)
            for word in words[begin:end]:
                whole = whole * _NEXT + word
            out.append(mixed(whole))
        else:
            out.append(np.zeros(0, np.uint64))
        begin = end
    return out
