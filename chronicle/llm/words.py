"""Words of texts as arrays of 64-bit hashes, for operators that compare runs of words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

# Odd 64-bit constants that spread the bits of a product.
_FIRST = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)


def slices(
    frames: Iterable[pd.DataFrame], chars: int = 4_000_000, column: str = "text"
) -> Iterator[pd.DataFrame]:
    """Cut batches so that the texts of each hold about ``chars`` characters, which bounds memory.

    A text is never cut: a longer one makes a slice of its own.
    """
    for frame in frames:
        sizes = frame[column].str.len().fillna(0).to_numpy(dtype=np.int64) + 1
        part = np.cumsum(sizes) // chars
        for at in np.split(np.arange(len(frame)), np.flatnonzero(np.diff(part)) + 1):
            if len(at):
                yield frame.iloc[at]


# LOWER changes A-Z to a-z and nothing else. PLAIN lowers all letters and blanks every other ASCII sign.
LOWER = bytes(range(256)).lower()
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def split_words(text: str | None, table: bytes | None = None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8, after changing bytes by ``table`` if given."""
    if table == PLAIN and isinstance(text, str):
        text = text.lower()
    data = text.encode() if isinstance(text, str) else b""
    return (data.translate(table) if table else data).split()


def word_hashes(texts: Iterable[str | None], table: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in a row, and where each text starts (one entry more than texts)."""
    words: list[bytes] = []
    starts = [0]
    for text in texts:
        words += split_words(text, table)
        starts.append(len(words))
    if not words:
        return np.empty(0, np.uint64), np.array(starts)
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False), np.array(starts)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each pair (a, b); the order matters."""
    out = a * _FIRST
    out += b
    out ^= out >> np.uint64(31)
    out *= _SECOND
    out ^= out >> np.uint64(29)
    return out


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive entries, joined from runs of doubling length."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, done, power, width = None, 0, hashes, 1
    while done < length:
        if length & width:
            out = power[:count] if out is None else mixed(out, power[done : done + count])
            done += width
        if done < length:
            power = mixed(power[: len(power) - width], power[width:])
            width *= 2
    return out
