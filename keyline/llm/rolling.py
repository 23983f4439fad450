"""Vectorised hashes of many overlapping pieces of one text.

A text's bytes are summed once with the powers of an odd number as weights,
modulo 2**64. The difference of two sums, divided by the first power, is then
a hash of the bytes between them that does not depend on where they stand.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_WORD_WEIGHTS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xA24BAED4963EE407,
                 0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F)
LONG_WORD = 32  # bytes
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(31)
    v *= np.uint64(0x7FB5D329728EA185)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x81DADEF4BC2DD44D)
    v ^= v >> np.uint64(33)
    return v


_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _tables(which: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse, up to ``length`` at least."""
    known = _powers.get(which)
    if known is None or len(known[0]) <= length:
        size = max(1 << 16, 1 << int(length + 1).bit_length())
        base = _BASES[which]
        steps = [np.full(size, b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
        for s in steps:
            s[0] = 1
            np.multiply.accumulate(s, out=s)
        known = _powers[which] = (steps[0], steps[1])
    return known


class Pieces:
    """Hashes of any pieces ``[start, end)`` of one byte array."""

    def __init__(self, data: np.ndarray, which: int = 0):
        powers, self._inverse = _tables(which, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers[:len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without ASCII white space."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash for each word of a text, in order. Long words get a digest, as
    different ones with equal weighted sums can be made on purpose."""
    starts, ends = word_bounds(data)
    found = Pieces(data).hashes(starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        digest = blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        found[i] = int.from_bytes(digest, "little")
    return found


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` (at most five) consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for i in range(length):
        total += words[i:i + n] * np.uint64(_WORD_WEIGHTS[i])
    return mix(total)


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)
