"""Near-duplicate documents: an exact Jaccard join on word shingles with PartEnum signatures.

Two sets with a Jaccard similarity of 0.8 or more differ in few elements for
their size. So when the hashed shingles are dealt into partitions, some of
these hold nothing but common elements, and both sets share a *signature*: the
hash of what they hold in one enumerated subset of partitions. Sets are compared only
with sets of a similar size: each size band has its own partition scheme, and
every set signs for its own band and the next smaller one, so that no pair
within reach is missed.

Equal sets form a class, found by aggregation, and only one of them signs. How the
sets of a signature are compared without listing all pairs is told in ``links``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelake.llm import links
from pagelake.llm.idsets import with_ids
from pagelake.llm.shingles import mixed, parity_column, set_hashes, shingle_sets
from pagelake.sources.lake import shared_root

#: Similarity of linked documents in percent: 100 * intersection >= 80 * union.
PERCENT = 80
#: Elements that a signature should cover on average, so that unrelated sets rarely share one.
COVERED = 3.4
_WIDEST = 8


@lru_cache(maxsize=1)
def bands(largest: int) -> np.ndarray:
    """Smallest set size of each band: a set's partners are in its own band or a neighbouring one."""
    edges = [1, 2]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, (edges[-1] - 1) * 100 // PERCENT + 1))
    return np.array([*edges, edges[-1] * 2])


@lru_cache(maxsize=1)
def schemes(largest: int) -> np.ndarray:
    """Per band: differences allowed, first-level partitions, second-level partitions, and how many of these may differ.

    With d differences over n first-level partitions, one has at most
    d // n, so some choice of its other second-level partitions is equal in
    both sets. Of all schemes whose signatures cover enough elements, the one
    with the fewest signatures is taken.
    """
    edges, rows = bands(largest), []
    for low, next_low in zip(edges[:-1].tolist(), edges[1:].tolist()):
        # sizes s <= t with |s & t| >= 0.8 |s | t| differ in at most (s + t) / 9 <= s / 4 elements
        differ = (next_low - 1) // 4
        found = []
        for spare in range(min(differ, 4) + 1):
            first = differ // (spare + 1) + 1
            first += first // 10  # room for partitions in which a set has next to nothing
            for second in range(spare + 1, _WIDEST):
                covered = low / first * (second - spare) / second
                found.append((covered < COVERED, first * comb(second, spare) if covered >= COVERED else -covered, first, second, spare))
        rows.append((differ, *min(found)[2:]))
    return np.array(rows)


def signatures(counts: np.ndarray, hashes: np.ndarray, largest: int = 1 << 30) -> tuple[np.ndarray, np.ndarray]:
    """(set number, signature) of every non-empty set, for its own band and the next smaller one.

    An empty subset of partitions says nothing, so it is never signed. A set is
    complete if, even with all allowed differences, some first-level partition without
    an empty subset stays good. Each set signs under one dealing of its elements after another, up to the
    first that leaves it complete. Of two similar sets, both sign the dealing at which
    the first of them is complete, and there they share a signature.
    """
    own = np.searchsorted(bands(largest), counts, side="right") - 1
    owner = np.repeat(np.arange(len(counts)), counts)
    found = []
    for back in (0, 1):
        left, dealing = counts, 1
        while left.any():
            use = left[owner] > 0
            value = mixed(hashes[use].astype(np.uint64) + np.uint64(dealing))
            sets, signed, complete = _signed(left, owner[use], value, own - back, largest)
            found.append((sets, mixed(signed + np.uint64(dealing))))
            left, dealing = np.where(complete, 0, left), dealing + 1
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _signed(counts: np.ndarray, owner: np.ndarray, value: np.ndarray, band: np.ndarray, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set numbers and signatures under one dealing, and which sets need no other."""
    table = schemes(largest)
    differ, first, second, spare = table[np.maximum(band, 0)].T
    live = (counts > 0) & (band >= 0)
    live &= (differ > 0) | (counts == bands(largest)[np.maximum(band, 0)])  # where nothing may differ, sizes are equal
    first, second = np.where(live, first, 0), np.where(live, second, 1)
    base = np.concatenate(([0], np.cumsum(first * second)))
    use = live[owner]
    owner, value = owner[use], value[use]
    high, low = (value >> np.uint64(32)).astype(np.int64), (value & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cell = base[owner] + (high * first[owner] >> 32) * second[owner] + (low * second[owner] >> 32)
    size = base[-1]
    again = mixed(value + np.uint64(99))
    held = np.bincount(cell, minlength=size)
    halves = [np.bincount(cell, weights=part.astype(float), minlength=size) for part in (again >> np.uint64(32), again & np.uint64(0xFFFFFFFF))]
    total = halves[0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + halves[1].astype(np.uint64)
    sets, signed, complete = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], ~live
    for width, skip in sorted({*zip(second[live].tolist(), spare[live].tolist())}):
        mine = np.flatnonzero(live & (second == width) & (spare == skip))
        row = np.repeat(mine, first[mine])
        place = np.arange(len(row)) - np.repeat(np.cumsum(first[mine]) - first[mine], first[mine])
        cells = (base[row] + place * width)[:, None] + np.arange(width)
        sums, sizes = total[cells], held[cells]
        subsets = np.array(list(combinations(range(width), width - skip)))
        weight = sizes[:, subsets].sum(2)
        hashed = sums[:, subsets].sum(2, dtype=np.uint64)
        label = (band[row] * 1_000_003 + place)[:, None] * 128 + np.arange(len(subsets))
        hashed = mixed(hashed + mixed(label.astype(np.uint64)))
        bad = np.bincount(row, weights=(weight == 0).any(1), minlength=len(counts))
        complete[mine] = (bad < first - differ // (spare + 1))[mine]
        keep = weight > 0
        sets.append(np.broadcast_to(row[:, None], keep.shape)[keep])
        signed.append(hashed[keep])
    return np.concatenate(sets), np.concatenate(signed), complete


def set_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a hash of the whole shingle set and its parities, for every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts, hashes in shingle_sets(batch["text"]):
                ids = batch["doc_id"].slice(first, len(counts))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts.astype(np.int64)), pa.array(set_hashes(counts, hashes).view(np.int64)), parity_column(counts, hashes)],
                    ["doc_id", "n_shingles", "set_hash", "parity"],
                )

    kinds = "doc_id long, n_shingles long, set_hash long, parity array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, kinds)


def signed_documents(documents: DataFrame) -> DataFrame:
    """doc_id and signature rows; of equal sets in one batch, only the smallest doc_id signs."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for first, counts, hashes in shingle_sets(batch["text"]):
                ids = batch["doc_id"].slice(first, len(counts)).to_numpy(zero_copy_only=False)
                whole = set_hashes(counts, hashes)
                fresh = np.array([x not in seen and not seen.add(x) for x in whole.tolist()], bool) & (counts > 0)
                mine = fresh[np.repeat(np.arange(len(counts)), counts)]
                sets, signed = signatures(np.where(fresh, counts, 0), hashes[mine])
                yield pa.RecordBatch.from_arrays([pa.array(signed.view(np.int64)), pa.array(ids[sets])], ["signature", "doc_id"])

    named = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    return named.mapInArrow(sign, "signature long, doc_id long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    ``component_id`` is the smallest doc_id reachable over links of similarity
    0.8 or more. A null, empty or blank text is linked with nothing. Rows
    that repeat a doc_id are returned each, and share the component of all their
    texts; a row without doc_id has no component.
    """
    shared_root(documents.sparkSession)
    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes = set_sizes(named).checkpoint()
    equal, distinct = links.equal_sets(sizes)
    distinct = distinct.checkpoint()
    # of equal sets, only the first signs
    together = Window.partitionBy("signature")
    signed = signed_documents(with_ids(named, distinct.select("doc_id")))
    # most signatures belong to one document; they are dropped in the only shuffle that sees them
    shared = signed.withColumns({"first": F.min("doc_id").over(together), "last": F.max("doc_id").over(together)}).where("first != last")
    members = shared.select("signature", "doc_id").distinct().checkpoint()
    found = links.linked(members, equal, distinct, PERCENT, lambda pairs: links.similar(pairs.select("a", "b"), named, PERCENT))
    return (
        sizes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without those that a document with a smaller doc_id, linked directly or over others, makes redundant."""
    redundant = near_duplicates(documents).where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    return documents.join(redundant, "doc_id", "left_anti").select(*documents.columns)
