"""Near-duplicate documents by SetSketch registers.

Every shingle emits points in time, each on one of a document's registers, and a register keeps
the time of its earliest point on an exponentially spaced scale. The earlier of two
registers is the register of both sets' union, so sketches can be merged, and
two sets agree in a register about as often as their similarity says. Hence:

* registers are dealt into bands, and documents that agree in a whole band are candidates;
* from the registers in which one, the other or neither is ahead, and the known
  set sizes, the similarity is estimated by maximum likelihood;
* what the estimate does not rule out is verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from pagelake.llm import links
from pagelake.llm.shingles import mixed, parity_column, set_hashes, shingle_sets
from pagelake.sources.lake import shared_root

#: Similarity of linked documents in percent: 100 * intersection >= 85 * union.
PERCENT = 85
#: Two sets at exactly that similarity agree in none of the bands once in six million times, and less often above it.
BANDS, ROWS = 45, 8
REGISTERS = BANDS * ROWS
#: Steps of the scale for each doubling of time, and the doublings below time 1.
STEPS, LOWEST = 6, 28
_BASE = 2 ** (1 / STEPS)
#: Points that a register sees on average before a set's shingles stop; sets with an untouched register go on.
_SEEN = 9.0
#: Likelihood ratio (its logarithm) at which a pair is ruled out: six standard deviations.
_CERTAIN = 18.0


def registers(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The sketch of every set, one byte per register; the empty set's registers are all 255."""
    found = np.full(len(counts) * REGISTERS, 255, np.uint8)
    owner = np.repeat(np.arange(len(counts)), counts)
    seen, open_sets = _SEEN, counts > 0
    while open_sets.any():
        scale = np.where(open_sets, counts, 0)
        for size in np.unique(np.frexp(scale[open_sets])[1]):
            mine = open_sets & (np.frexp(scale)[1] == size)
            use = mine[owner]
            _emit(found, owner[use], hashes[use], seen / counts[owner[use]], max(1, int(seen * REGISTERS / 2**size / 2)))
        full = (found.reshape(-1, REGISTERS) < 255).all(1)
        open_sets &= ~full
        seen *= 3
    return found.reshape(-1, REGISTERS)


def _emit(found: np.ndarray, owner: np.ndarray, value: np.ndarray, until: np.ndarray, width: int) -> None:
    """Puts the points of each shingle up to its time ``until`` on the registers, ``width`` points at a time."""
    now, first = np.zeros(len(owner)), 1
    value = mixed(value + np.uint64(31))
    while len(owner):
        turn = np.arange(first, first + width, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        drawn = mixed(value[:, None] + turn)
        # the upper bits tell how long the next point takes, the lower ones its register
        wait = -np.log(((drawn >> np.uint64(20)).astype(np.float64) + 0.5) / 2.0**44) / REGISTERS
        time = now[:, None] + np.cumsum(wait, axis=1)
        hit = time <= until[:, None]
        register = ((drawn & np.uint64(0xFFFFF)) * np.uint64(REGISTERS) >> np.uint64(20)).astype(np.int64)
        step = np.clip(np.floor((np.log2(time[hit]) + LOWEST) * STEPS), 0, 254).astype(np.uint8)
        np.minimum.at(found, (owner[:, None] * REGISTERS + register)[hit], step)
        going = hit[:, -1]
        owner, value, until, now, first = owner[going], value[going], until[going], time[going, -1], first + width


def band_signatures(sketches: np.ndarray) -> np.ndarray:
    """One number per set and band; sets that agree in all registers of a band share it."""
    packed = np.ascontiguousarray(sketches).view(np.uint64).reshape(-1, BANDS)
    return mixed(mixed(packed) + np.arange(1, BANDS + 1, dtype=np.uint64))


def likely(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether two sketches leave it open that their sets reach the threshold.

    The joint likelihood of the similarity given both sketches has its maximum at the estimate.
    A pair is ruled out if that lies below the threshold, and the threshold is far less likely.
    """
    ahead, behind = (a < b).sum(1), (a > b).sum(1)
    share = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(share / (1 - share), (1 - share) / share)
    tried = np.append(np.linspace(0.0, 1.0, 81), PERCENT / 100)[None, :]
    tried = np.minimum(tried, most)

    def step_ahead(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (_BASE - 1) / _BASE) / np.log(_BASE)

    one, other = step_ahead(share - (1 - share) * tried), step_ahead(1 - share - share * tried)
    equal = np.maximum(1 - one - other, 1e-12)
    fit = ahead[:, None] * np.log(np.maximum(one, 1e-12)) + behind[:, None] * np.log(np.maximum(other, 1e-12))
    fit += (REGISTERS - ahead - behind)[:, None] * np.log(equal)
    best = fit[:, :-1].argmax(1)
    estimate = tried[np.arange(len(a)), best]
    return (estimate >= PERCENT / 100) | (fit[:, :-1].max(1) - fit[:, -1] < _CERTAIN)


def sketches(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_hash, sketch (null without shingles) and parity of every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts, hashes in shingle_sets(batch["text"]):
                found = [row.tobytes() if n else None for row, n in zip(registers(counts, hashes), counts)]
                columns = [pa.array(counts.astype(np.int64)), pa.array(set_hashes(counts, hashes).view(np.int64)), pa.array(found, pa.binary()), parity_column(counts, hashes)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(counts)), *columns], ["doc_id", "n_shingles", "set_hash", "sketch", "parity"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, n_shingles long, set_hash long, sketch binary, parity array<long>")


@F.arrow_udf(ArrayType(LongType()))
def signatures_of(sketch: pa.Array) -> pa.Array:
    """The band signatures of each sketch."""
    whole = np.frombuffer(b"".join(sketch.to_pylist()), np.uint8).reshape(-1, REGISTERS)
    signed = pa.array(band_signatures(whole).view(np.int64).ravel())
    return pa.ListArray.from_arrays(np.arange(len(whole) + 1, dtype=np.int32) * BANDS, signed)


@F.arrow_udf(BooleanType())
def may_link(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
    one, other = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, REGISTERS) for x in (a, b))
    return pa.array(likely(one, other, size_a.to_numpy().astype(float), size_b.to_numpy().astype(float)))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    ``component_id`` is the smallest doc_id reachable over links of similarity 0.85 or more. A
    null, empty or blank text is linked with nothing. Rows that repeat a doc_id are returned
    each, and share the component of all their texts; a row without doc_id has no component.
    """
    shared_root(documents.sparkSession)
    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    drawn = sketches(named).checkpoint()
    equal, distinct = links.equal_sets(drawn)
    distinct = distinct.checkpoint()
    members = distinct.select("doc_id", F.explode(signatures_of("sketch")).alias("signature"))

    def verified(pairs: DataFrame) -> DataFrame:
        a, b = (distinct.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}")) for x in "ab")
        open_pairs = pairs.join(a, "a").join(b, "b").where(may_link("s_a", "s_b", "n_a", "n_b"))
        return links.similar(open_pairs.select("a", "b"), named, PERCENT)

    found = links.linked(members, equal, distinct, PERCENT, verified).withColumnRenamed("node", "doc_id")
    return drawn.join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
