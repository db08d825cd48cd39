"""Sets of word shingles as 52-bit hashes, for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from pagelake.llm.textbytes import byte_chunks, lowered

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Texts per piece; a text's number and the hash share one 64-bit sort key.
_TEXTS = 4096
HASH_BITS = 52
#: 64-bit words of parity bits per set.
PARITIES = 8


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate(([np.uint64(1)], np.cumprod(np.full(count, base, np.uint64)))) for base in (_BASE, _INVERSE))


def _factors(words: int) -> np.ndarray:
    """One odd random factor per word position; evenly spaced ones would let words trade places."""
    return np.random.default_rng(7).integers(1, 1 << 63, words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``sums`` and ``inverse``: the bytes from i to j hash to ``(sums[j] - sums[i]) * inverse[i]``, wherever they stand."""
    room = 1 << max(20, int(len(data)).bit_length())
    powers, inverse = _powers(room)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTES[data] * powers[: len(data)])))
    return sums, inverse


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first text's index, counts, hashes): each text's distinct shingles, text after text, in ascending order.

    Letters A-Z are lower-cased; words are separated by the space and the
    characters U+0009 to U+000D. A text with fewer words than a shingle has its
    whole word sequence as its only element; one without words has none.
    """
    for begin in range(0, len(texts), _TEXTS):
        for first, data, offsets in byte_chunks(texts.slice(begin, _TEXTS)):
            yield begin + first, *_sets(lowered(data), offsets, words)


def _sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    count = len(offsets) - 1
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    start[heads] = inside[heads]
    stop = inside.copy()
    stop[:-1] &= ~inside[1:]
    tails = offsets[1:][offsets[1:] > 0] - 1
    stop[tails] = inside[tails]
    at, end = np.flatnonzero(start), np.flatnonzero(stop) + 1
    sums, inverse = prefix_hashes(data)
    word = mixed((sums[end] - sums[at]) * inverse[at])
    text = np.searchsorted(offsets, at, side="right") - 1
    total = np.bincount(text, minlength=count)
    factors = _factors(words)
    whole = word[: max(0, len(word) - words + 1)] * factors[0]
    for k in range(1, words):
        whole = whole + word[k : len(word) - words + 1 + k] * factors[k]
    same = text[: len(whole)] == text[words - 1 :][: len(whole)]
    value, owner = mixed(whole[same]), text[: len(whole)][same]
    if (few := (total > 0) & (total < words)).any():
        mine = few[text]
        place = np.arange(len(word)) - (np.cumsum(total) - total)[text]
        parts = word[mine] * factors[place[mine]]
        edges = np.flatnonzero(np.diff(text[mine], prepend=-1))
        value = np.concatenate([value, mixed(np.add.reduceat(parts, edges) + total[few].astype(np.uint64))])
        owner = np.concatenate([owner, np.flatnonzero(few)])
    key = (owner.astype(np.uint64) << np.uint64(HASH_BITS)) | (value >> np.uint64(64 - HASH_BITS))
    key.sort()
    key = key[np.diff(key, prepend=~key[:1]) != 0]
    return np.bincount((key >> np.uint64(HASH_BITS)).astype(np.int64), minlength=count), key & np.uint64((1 << HASH_BITS) - 1)


def set_hashes(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets; 0 for the empty set."""
    value = mixed(hashes.astype(np.uint64) + np.uint64(17))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(value)))
    ends = np.cumsum(counts)
    return np.where(counts > 0, mixed(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)), np.uint64(0))


def parities(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Per set, ``PARITIES`` 64-bit words: each bit tells whether an odd number of elements hash to it.

    Two sets differ in at least as many elements as their words differ in bits.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    bits = 64 * PARITIES
    place = owner * bits + (hashes % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(place, minlength=len(counts) * bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(len(counts), PARITIES)


def parity_column(counts: np.ndarray, hashes: np.ndarray) -> pa.Array:
    """``parities`` as one list per set."""
    words = parities(counts, hashes)
    return pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * PARITIES, pa.array(words.ravel()))
