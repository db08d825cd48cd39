"""Texts of an Arrow batch as plain byte arrays, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; numpy temporaries take a few dozen times as much. A longer text comes alone.
CHUNK = 1 << 20


def byte_chunks(texts: pa.Array, size: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (index of the first text, UTF-8 bytes, offsets): text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.

    Null texts count as empty. Every text appears whole, in order, once.
    """
    filled = texts.cast(pa.large_string()).fill_null("")
    if not len(filled):
        return
    _, offsets, data = filled.buffers()
    ends = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(filled):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, side="right")) - 1)
        yield start, whole[ends[start] : ends[stop]], ends[start : stop + 1] - ends[start]
        start = stop


def lowered(data: np.ndarray) -> np.ndarray:
    """A copy with the letters A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each byte, the index of its text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
