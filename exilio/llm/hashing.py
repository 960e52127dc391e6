"""Vectorised hashes of words and word windows.

A word is a run of characters other than the space and U+0009 to U+000D. Texts
are hashed in joined pieces of about a megabyte, so the cost is a few
nanoseconds a byte and the memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

PIECE_BYTES = 1 << 20

_WORD_BASE, _WINDOW_BASE, _CHECK_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``size`` or more, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, PIECE_BYTES) + 1, base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of the result can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each range, from one running sum."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(base, len(values))[:len(values)], out=sums[1:])
    back = _power_table(pow(base, -1, 2**64), len(values))
    return mix((sums[ends] - sums[starts]) * back[starts])


def pieces(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of whole texts of about ``PIECE_BYTES``: (first index, UTF-8 texts)."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(raw) > PIECE_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield first, held


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the joined texts, and the number of words of each text."""
    raw = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _IS_SPACE[raw]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, text_ends, "right"), prepend=0)
    return _range_hashes(_BYTE_VALUES[raw], starts, ends, _WORD_BASE), counts


def window_hashes(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``width`` consecutive words that lie in one text.

    Returns (64-bit hash, a further 32-bit hash, index of the text, position of
    the first word) for each. The two hashes together tell windows apart.
    """
    words, counts = word_hashes(texts)
    windows = np.maximum(counts - width + 1, 0)
    text = np.repeat(np.arange(len(texts)), windows)
    position = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = position + np.repeat(np.cumsum(counts) - counts, windows)
    main = _range_hashes(words, starts, starts + width, _WINDOW_BASE)
    check = _range_hashes(words, starts, starts + width, _CHECK_BASE)
    return main, (check >> np.uint64(33)).astype(np.int32), text, position
