"""Hashed byte trigrams of whole texts, counted or looked up in slabs of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLAB = 1 << 20


def letters_only() -> np.ndarray:
    """A byte folding that lowers ASCII letters and turns every other ASCII character into a blank."""
    fold = np.arange(256, dtype=np.uint8)
    fold[:128] = 32
    for upper in range(65, 91):
        fold[upper] = fold[upper + 32] = upper + 32
    return fold


class Grams:
    """Maps each byte trigram to one of ``2 ** bits`` buckets.

    The last two positions of a text start no trigram and go to bucket 0, so a text's
    trigrams never depend on the text that follows it in memory.
    """

    def __init__(self, fold: np.ndarray, bits: int) -> None:
        random = np.random.default_rng(17).integers(0, 1 << bits, (3, 256), dtype=np.int64)
        self.size = 1 << bits
        self.keys = random.astype(np.uint32)[:, fold]

    def of(self, data: np.ndarray) -> np.ndarray:
        """Buckets of the trigrams that start at each byte but the last two."""
        a, b, c = self.keys
        return a[data[:-2]] ^ b[data[1:-1]] ^ c[data[2:]]

    def slabs(self, data: np.ndarray, offsets: np.ndarray, ahead: int = 0) -> Iterator[tuple[int, np.ndarray]]:
        """(start, buckets) for consecutive ranges of all bytes, whatever the length of one text.

        Each range shows ``ahead`` buckets of the next one as well, where there are as many.
        """
        ends = offsets[1:][np.diff(offsets) > 0]
        padded = np.concatenate([data, np.zeros(2, np.uint8)])
        for start in range(0, len(data), SLAB):
            stop = min(start + SLAB + ahead, len(data))
            codes = self.of(padded[start : stop + 2])
            for back in (1, 2):
                last = ends - back
                codes[last[(last >= start) & (last < stop)] - start] = 0
            yield start, codes
