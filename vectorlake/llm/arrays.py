"""Word hashes of many texts at once, as numpy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

U64 = np.uint64
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_LETTER = _random.integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, by doubling."""
    out = np.ones(n, U64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done : done + step] = out[:step] * U64(pow(base, done, 2**64))
        done += step
    return out


_UP, _DOWN = _powers(_BASE, SLICE_BYTES), _powers(_INVERSE, SLICE_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _hash_slice(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in lower-cased bytes that end outside a word."""
    up, down = (_UP, _DOWN) if len(data) <= SLICE_BYTES else (_powers(_BASE, len(data)), _powers(_INVERSE, len(data)))
    inside = ~SPACE[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edge[::2], edge[1::2]
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_LETTER[data] * up[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def _slices(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Parts that end in white space, with their places; only a longer word exceeds ``SLICE_BYTES``."""
    at = 0
    while at < len(data):
        cut = len(data)
        if cut - at > SLICE_BYTES:
            cut = max(data.rfind(c, at, at + SLICE_BYTES) for c in (b" ", b"\n")) + 1
            if cut <= at:
                cut = data.index(b" ", at + SLICE_BYTES) + 1
        yield at, data[at:cut]
        at = cut


def hashed_words(texts: Iterable[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Groups of neighbouring texts with all their word hashes.

    A group stays near ``SLICE_BYTES`` unless one text is longer.
    Yields (first text, end, hashes, offsets): the words of text ``i`` of the
    group are ``hashes[offsets[i]:offsets[i + 1]]``.  Words are lower-cased in
    ASCII and separated by ASCII white space; a null text has none.
    """
    group: list[bytes] = []
    size = first = 0

    def out() -> tuple[int, int, np.ndarray, np.ndarray]:
        data = b" ".join(group) + b" "
        found = [(at + s, h) for at, part in _slices(data) for s, h in [_hash_slice(_LOWER[np.frombuffer(part, np.uint8)])]]
        starts, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
        begin = np.cumsum([0, *[len(t) + 1 for t in group]])
        return first, first + len(group), hashes, np.searchsorted(starts, begin)

    for i, text in enumerate(texts):
        body = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(body) >= SLICE_BYTES - len(group) - 2:
            yield out()
            group, size, first = [], 0, i
        group.append(body)
        size += len(body)
    if group:
        yield out()


def shingle_sets(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width`` words in a row, text by text.

    Returns the sorted hashes of all texts and where each text's begin.  A
    text with fewer words has its whole sequence as its one shingle, and one
    without words has none.
    """
    n = np.diff(offsets)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    owner = np.repeat(np.arange(len(n)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + offsets[owner]
    padded = np.concatenate([hashes, np.zeros(width, U64)])
    total = np.zeros(len(owner), U64)
    for i in range(width):
        inside = at + i < offsets[owner + 1]
        total = mix(total + np.where(inside, padded[at + i], U64(i + 1)))
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    fresh = np.ones(len(total), bool)
    fresh[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    total, owner = total[fresh], owner[fresh]
    return total, np.searchsorted(owner, np.arange(len(n) + 1))
