"""Hashes of a text's words, computed on whole byte arrays.

A word's hash is a polynomial over its bytes, so it does not depend on where
the word stands.  All words of a text are hashed in a few array operations,
which keeps the cost per word far below that of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
#: Longest stretch hashed at once.  A longer text is cut at a separator; only a
#: single word longer than this is cut inside, and its parts are hashed as one.
PIECE = 1 << 18
_POWERS = np.cumprod(np.full(PIECE, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(PIECE, pow(_BASE, -1, 1 << 64), np.uint64))

_ASCII_SPACE = b" \t\n\x0b\x0c\r"


def byte_values(separators: bytes = _ASCII_SPACE, fold_case: bool = True) -> np.ndarray:
    """Value of each byte inside a word: 0 for separators, A-Z as a-z."""
    values = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        values[65:91] += np.uint64(32)
    values[list(separators)] = 0
    return values


#: Words are runs of anything but ASCII white space.
SPACED = byte_values()
#: Words are runs of letters, digits and bytes beyond ASCII.
ALPHANUMERIC = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


def pieces(data: np.ndarray, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, their values) of stretches of at most PIECE bytes."""
    at = 0
    while at < len(data):
        part = data[at:at + PIECE]
        own = values[part]
        if at + PIECE < len(data):
            gaps = np.flatnonzero(own == 0)
            if len(gaps):
                part, own = part[:gaps[-1] + 1], own[:gaps[-1] + 1]
        yield part, own
        at += len(part)


def word_starts(values: np.ndarray) -> np.ndarray:
    """Positions at which a word begins."""
    inside = values != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    return np.flatnonzero(starts)


def scramble(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of each hash over all of its bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_hashes(text: str | None, values: np.ndarray = SPACED) -> np.ndarray:
    """One 64-bit hash for each word of the text, in order; none for null."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    out: list[np.ndarray] = []
    carried = 0  # length so far of a word that fills whole pieces
    for _, own in pieces(data, values):
        starts = word_starts(own)
        if len(starts):
            sums = np.add.reduceat(own * _POWERS[:len(own)], starts) * _INVERSES[starts]
            if carried and own[0]:
                out[-1][-1:] += sums[:1] * np.uint64(pow(_BASE, carried, 1 << 64))
                sums = sums[1:]
            if len(sums):
                out.append(sums)
        carried = carried + len(own) if own.all() else 0
    return scramble(np.concatenate(out)) if out else np.empty(0, np.uint64)
