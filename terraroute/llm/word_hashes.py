"""Hashes of the white-space separated words of many texts at once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np

BLOCK = 1 << 20  # bytes hashed at a time
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_SPACE = re.compile(rb"\s")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(_BASE)
    return x ^ (x >> np.uint64(32))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Per byte: whether it ends a word, and its code, equal for both cases of A-Z."""
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[65:91] = codes[97:123]
    return space, codes


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to ``length``."""
    each = [np.full(length, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64))]
    for p in each:
        p[0] = 1
    return tuple(np.multiply.accumulate(p) for p in each)


def _hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of ``data``, which ends in white space."""
    space, codes = _tables()
    raw = np.frombuffer(data, np.uint8)
    apart = space[raw]
    edges = np.flatnonzero(np.diff(apart, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(max(BLOCK * 2, 1 << (len(data) - 1).bit_length()))
    total = np.cumsum(codes[raw] * power[:len(raw)])
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    return starts, mix((total[ends - 1] - before) * inverse[starts])


def _pieces(text: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(text):
        gap = _SPACE.search(text, min(at + BLOCK, len(text)))
        end = gap.end() if gap else len(text)
        yield text[at:end] + b"\n"
        at = end


def word_hashes(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes of all words, words per text) for ``texts``, in runs of about a block.

    Words end at ASCII white space and A-Z count as a-z. A text longer than a
    block is hashed in pieces cut between words.
    """
    run, size = [], 0
    for text in [*texts, None]:
        if run and (text is None or size + len(text) > BLOCK):
            starts, found = _hashes(b"\n".join(run) + b"\n")
            bounds = np.cumsum([0, *(len(x) + 1 for x in run)])
            yield found, np.diff(np.searchsorted(starts, bounds))
            run, size = [], 0
        if text is None:
            return
        if len(text) > BLOCK:
            found = np.concatenate([_hashes(x)[1] for x in _pieces(text)])
            yield found, np.array([len(found)])
        else:
            run.append(text)
            size += len(text) + 1
