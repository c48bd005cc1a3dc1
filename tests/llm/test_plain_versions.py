"""Language mixtures, votes, packing and cuts against plain versions of the same rules, on invented data."""

import itertools
import random

import numpy as np
import pytest

from marketflow.llm import chunks
from marketflow.llm.language import infer_mixtures
from marketflow.llm.packing import pack_group
from marketflow.llm.quality import QualityModel, vote


def plain_ends(data: bytes) -> list[int]:
    """Byte by byte: the gear hash shifts by one bit for each byte, so 32 bytes count."""
    gear, ends, at, value = chunks.GEAR.tolist(), [], 0, 0
    for i, byte in enumerate(data):
        value = ((value << 1) + gear[byte]) & 0xFFFFFFFF
        end = i + 1
        whole = end < len(data) and data[end] & 0xC0 != 0x80
        rule = chunks.STRICT if end - at < chunks.NORMAL else chunks.LOOSE
        if end - at >= chunks.LEAST and whole and len(data) - at > chunks.LEAST and not value & int(rule):
            ends.append(at := end)
        elif end - at == chunks.MOST and end < len(data):
            while data[end] & 0xC0 == 0x80:
                end -= 1
            ends.append(at := end)
    return ends + [len(data)] * (at < len(data))


@pytest.mark.parametrize("text", ["", "é", "short text", "a" * 5000, "\U0001f600" * 3000, None])
def test_cuts_equal_a_plain_gear_hash(text):
    if text is None:
        # Longer than what is hashed at once.
        words = ["these", "naïve", "words", "make", "a", "long\n", "text", "\U0001f600"]
        text = " ".join(random.Random(8).choices(words, k=250_000))
        assert len(text.encode()) > chunks.SLAB
    assert chunks.chunk_ends(text.encode()) == plain_ends(text.encode())


def test_votes_equal_a_full_sort():
    rng = np.random.default_rng(4)
    unit = lambda rows: (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)
    labelled, asked = unit(rng.normal(size=(300, 8))), unit(rng.normal(size=(80, 8)))
    labels = rng.integers(0, 2, 300).astype(np.float32)
    found = vote(asked, QualityModel(np.ones(1), np.eye(8), labelled, labels), 15)
    for vector, score in zip(asked, found, strict=True):
        near = sorted(((max(0.0, float(vector @ other)), float(label)) for other, label in zip(labelled, labels, strict=True)), reverse=True)[:15]
        assert score == pytest.approx(sum(c**8 * label for c, label in near) / sum(c**8 for c, _ in near), abs=1e-4)


def test_mixtures_equal_a_search_over_all_sets_and_shares():
    rng = np.random.default_rng(6)
    grid = [np.array(x) / 50 for x in itertools.product(range(51), repeat=3) if sum(x) == 50]
    for held in ((0,), (1, 2), (0, 1, 2), (2, 0)):
        n = 24
        scores = rng.uniform(-14, -9, (n, 3))
        scores[np.arange(n), rng.choice(held, n)] = 0
        found = infer_mixtures(scores, np.array([n]), 3.0)[0][0]
        price = 3.0 + 0.5 * np.log(n + 1)
        value = lambda share: np.log(np.maximum(np.exp(scores) @ share, 1e-300)).sum() - price * np.count_nonzero(share)
        best = max(grid, key=value)
        assert set(np.flatnonzero(found > 0.005)) == set(np.flatnonzero(best)) and np.abs(found - best).max() < 0.03


@pytest.mark.parametrize("seed", range(6))
def test_every_piece_gets_the_tightest_compatible_bin(seed):
    rng = random.Random(seed)
    capacity, n = 60, 250
    sizes = [rng.choice([0, 3, 10, 11, 25, 59, 60, 130]) for _ in range(n)]
    sources, clusters = [rng.choice("aabcdefg") for _ in range(n)], [rng.randrange(120) for _ in range(n)]
    bins: dict[int, tuple[int, set, set]] = {}
    total = 0
    for item, _, size, number, place in pack_group(sizes, sources, clusters, capacity):
        fits = [room for room, held, alike in bins.values() if room >= size and sources[item] not in held and clusters[item] not in alike]
        room, held, alike = bins.get(number, (capacity, set(), set()))
        assert (number in bins) == bool(fits) and room == min(fits, default=capacity) and place == capacity - room
        assert sources[item] not in held and clusters[item] not in alike
        bins[number] = room - size, held | {sources[item]}, alike | {clusters[item]}
        total += size
    assert total == sum(sizes)
