"""Hashes of byte strings at every position of some texts, and where to compare them.

To find long strings that repeat, not every suffix of a text is looked at. In
every string of ``LENGTH`` bytes the anchor with the smallest hash is chosen,
an anchor being ``ANCHOR`` bytes. Equal strings choose the same anchor at the
same place, so they are found by comparing only the suffixes around anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

LENGTH = 200
ANCHOR = 100
# Bytes hashed at once; longer texts are cut into overlapping slices.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64, endpoint=False)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash's base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors, dtype=np.uint64))
    return out[0], out[1]


class Hashes:
    """Constant-time hashes of all byte strings of a text."""

    def __init__(self, text: bytes):
        # One size for all calls, so the powers are made once.
        power, self.inverse = _powers(max(1 << 22, len(text) + 1))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_VALUES[np.frombuffer(text, np.uint8)] * power[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hashes of the strings from each ``start`` to each ``end``."""
        found = (self.sums[end] - self.sums[start]) * self.inverse[: len(self.sums)][start]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(32)
        return found


def slices(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts joined into slices: bytes, owners, offsets in the text, and starts in the slice of each part.

    Parts of one text overlap by ``LENGTH`` - 1 bytes, so each string of
    ``LENGTH`` bytes lies in exactly one part.
    """
    parts, size = [], 0
    for owner, text in enumerate(texts):
        for offset in range(0, len(text) - LENGTH + 1, SLICE_BYTES):
            part = text[offset : offset + SLICE_BYTES + LENGTH - 1]
            if size + len(part) > 2 * SLICE_BYTES:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((owner, offset, part))
            size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    owners, offsets, texts = zip(*parts)
    return b"".join(texts), np.array(owners), np.array(offsets), np.cumsum([0, *map(len, texts)])


def segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``LENGTH`` bytes that choose one anchor.

    Returns per run the text's number, the first string's start, the number of
    strings, the anchor's hash and the hash of all bytes that the run covers.
    """
    found = [tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))]
    for data, owners, offsets, bounds in slices(texts):
        hashes = Hashes(data)
        anchor = hashes.of(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, len(data) + 1))
        # The place in the lower half: of equal hashes the first one counts.
        least = (anchor & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchor), dtype=np.uint64)
        width, wanted = 1, LENGTH - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = np.ones(len(chosen), bool)
        for end in bounds[1:-1]:  # strings that would span two parts
            inside[end - LENGTH + 1 : end] = False
        start = np.flatnonzero(inside)
        chosen = chosen[start]
        first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        count = np.diff(np.append(first, len(start)))
        begin, place = start[first], chosen[first]
        covered = hashes.of(begin, begin + count + LENGTH - 1)
        covered ^= (place - begin).astype(np.uint64) * np.uint64(_BASE)
        part = np.searchsorted(bounds, begin, "right") - 1
        found.append((owners[part], begin - bounds[part] + offsets[part], count, anchor[place], covered))
    return tuple(map(np.concatenate, zip(*found)))


def windows(text: bytes, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the ``LENGTH``-byte strings of some runs of a text, ``counts`` from each start."""
    at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    found = np.zeros(len(at), np.uint64)
    for offset in range(0, len(text) - LENGTH + 1, SLICE_BYTES):
        inside = (at >= offset) & (at < offset + SLICE_BYTES)
        if inside.any():
            here = at[inside] - offset
            found[inside] = Hashes(text[offset : offset + SLICE_BYTES + LENGTH - 1]).of(here, here + LENGTH)
    return at, found


def uncovered(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """What is left of a text without the spans, the bytes removed and the number of maximal removed runs."""
    edges = np.zeros(len(text) + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, ends, 1)
    removed = np.cumsum(edges[:-1]) > 0
    runs = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), int(removed.sum()), runs
