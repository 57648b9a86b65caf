"""Sets of word shingles as arrays of 64-bit hashes, computed for many texts at once.

Words are runs of bytes other than space and the control characters 9 to 13, with A-Z in
lower case. Hashes do not depend on the process, so tasks on different executors agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_RANDOM = np.random.default_rng(20_240_229)
#: One random number for each byte, the same for both cases of A-Z.
BYTE_VALUES = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True
BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at a time; longer words are taken whole.
CHUNK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers from 0, modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Shingler:
    """Hashes the word shingles of texts; texts with fewer words give their whole sequence."""

    def __init__(self, words: int):
        self.words = words
        self._up, self._down = powers(BASE, CHUNK), powers(pow(BASE, -1, 2**64), CHUNK)

    def _word_hashes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the words in a chunk of bytes."""
        if len(data) > len(self._up):
            self._up, self._down = powers(BASE, len(data)), powers(pow(BASE, -1, 2**64), len(data))
        edges = np.flatnonzero(np.diff(WHITE[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * self._up[:len(data)]))
        return starts, mix((sums[ends] - sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def sets(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text, its distinct shingle hashes in ascending order."""
        coded = [t.encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b"\n".join(coded), np.uint8)
        ends = np.cumsum([len(c) + 1 for c in coded])
        places, hashes, done = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
        while done < len(data):
            end = min(done + CHUNK, len(data))
            while end < len(data) and not WHITE[data[end]]:
                end += 1
            starts, found = self._word_hashes(data[done:end])
            places.append(starts + done)
            hashes.append(found)
            done = end
        place, word = np.concatenate(places), np.concatenate(hashes)
        cuts = np.searchsorted(place, ends).tolist()
        for a, b in zip([0, *cuts], cuts, strict=False):
            n = min(self.words, b - a)
            if not n:
                yield word[:0]
                continue
            shingle = np.full(b - a - n + 1, n, np.uint64)
            for k in range(n):
                shingle = mix(shingle * np.uint64(BASE) + word[a + k:b - n + 1 + k])
            yield np.unique(shingle)
