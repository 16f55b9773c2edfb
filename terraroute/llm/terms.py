"""Counting the terms of texts: runs of letters, and of digits where asked for."""

from __future__ import annotations

from collections import Counter

_SLICE = 1 << 20  # bytes


def term_table(digits: bool = False) -> bytes:
    """Byte table that lower-cases A-Z and blanks all other ASCII but a-z (and 0-9 with ``digits``).

    Bytes of characters beyond ASCII stay, so they belong to terms.
    """
    kept = {*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)} | ({*b"0123456789"} if digits else set())
    upper = range(ord("A"), ord("Z") + 1)
    return bytes(c if c in kept else c + 32 if c in upper else 32 for c in range(256))


def count_terms(text: bytes | None, table: bytes) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text; null has none.

    The text is cut between terms into slices, so that a very long one is
    never held as a list of all its terms.
    """
    plain = (text or b"").translate(table)
    found: Counter[bytes] = Counter()
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + _SLICE)
        end = len(plain) if end < 0 else end
        found.update(plain[start:end].split())
        start = end
    return found
