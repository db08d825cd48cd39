"""A Merkle manifest of a document table: one root for all rows, and for each row the proof that leads to it.

Every row's digest is a leaf. Within a source, leaves stand in the order of
their doc_id, and each run of ``FANOUT`` neighbours is hashed into one node until a
single node, the source's subroot, is left. The subroots, in the order of their
sources, are reduced to the root in the same way.

No task sees a whole tree. Neighbouring leaves form blocks, and each
block is reduced on its own; the blocks' nodes are the leaves of the next tier.
On the way back, the leaves of each superblock (one or more whole blocks) meet the
nodes that their blocks need from outside, and one task finishes there:
it joins the inner and outer parts of each proof and folds the leaf up to the root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.llm.places import numbered
from pagelake.sources.lake import shared_root

FANOUT = 3
#: Levels that a block reduces at once; it holds ``FANOUT**LEVELS`` leaves, 2,187.
LEVELS = 7

_NODE = "tree long, start long, size long, place long, node string"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, each with its length in bytes; null differs from every value."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in text)), 256)


def joined_digest(nodes: str) -> str:
    return sha256(nodes.encode()).hexdigest()


def reduced(run: list[str], size: int, levels: int) -> list[list[str]]:
    """A block's nodes, level by level, from its leaves to its only top node; ``size`` counts the whole tree's nodes."""
    found = [run]
    while len(found) <= levels if size > FANOUT**levels else len(found[-1]) > 1:
        last = found[-1]
        found.append([joined_digest("".join(last[i : i + FANOUT])) for i in range(0, len(last), FANOUT)])
    return found


def siblings(levels: list[list[str]], place: int) -> list[str]:
    """What stands before and after a leaf's node in its run, for each level below the top."""
    found = []
    for level in levels[:-1]:
        first = place - place % FANOUT
        found += ["".join(level[first:place]), "".join(level[place + 1 : first + FANOUT])]
        place //= FANOUT
    return found


def folded(leaf: str, proof: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in zip(proof[::2], proof[1::2]):
        leaf = joined_digest(before + leaf + after)
    return leaf


def _superblock(place: Column, block: int) -> Column:
    """The group in which a block is handled: whole blocks, less than three times ``block`` nodes in all."""
    return F.floor((F.col("start") + F.floor(place / block) * block) / block)


def _blocks(nodes: pd.DataFrame, size: int) -> Iterator[pd.DataFrame]:
    """The blocks of a superblock, each in order."""
    nodes = nodes.sort_values(["tree", "place"], kind="stable")
    block = nodes["place"].to_numpy() // size
    edges = np.flatnonzero((np.diff(nodes["tree"].to_numpy()) != 0) | (np.diff(block) != 0)) + 1
    for first, last in zip([0, *edges], [*edges, len(nodes)]):
        yield nodes.iloc[first:last]


def next_tier(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each block; a tree that is down to one node has ``size`` 1."""
    full = FANOUT**levels

    def reduce(group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for block in _blocks(group, full):
            tree, start, size, place = (int(block[x].iloc[0]) for x in ("tree", "start", "size", "place"))
            top = reduced(block["node"].tolist(), size, levels)[-1][0]
            rows.append((tree, start // full, -(-size // full), place // full, top))
        return pd.DataFrame(rows, columns=["tree", "start", "size", "place", "node"])

    keyed = nodes.select("tree", "start", "size", "place", "node", _superblock(F.col("place"), full).alias("superblock"))
    return keyed.groupBy("superblock").applyInPandas(reduce, _NODE)


def grown(leaves: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The tiers of all trees from the leaves up, and each tree's last node."""
    tiers, tops = [leaves], None
    while True:
        above = next_tier(tiers[-1], levels).checkpoint()
        done, rest = above.where("size = 1"), above.where("size > 1")
        tops = done if tops is None else tops.unionByName(done)
        if rest.isEmpty():
            return tiers, tops.select("tree", "node")
        tiers.append(rest)


def with_outer_nodes(nodes: DataFrame, outer: DataFrame, levels: int, kinds: str, finish: Callable[..., tuple]) -> DataFrame:
    """Cogroups a tier with what its blocks need from outside; ``finish`` turns a leaf's row, its proof and its tree's last node into a result row."""
    full = FANOUT**levels

    def join(group: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        outside = {(t, p): (list(proof), top) for t, p, proof, top in zip(around["tree"], around["block"], around["proof"], around["top"])}
        rows = []
        for block in _blocks(group, full):
            first = int(block["place"].iloc[0])
            inside = reduced(block["node"].tolist(), int(block["size"].iloc[0]), levels)
            beyond, top = outside[int(block["tree"].iloc[0]), first // full]
            rows += [finish(row, siblings(inside, row.place - first) + beyond, top) for row in block.itertuples(index=False)]
        return pd.DataFrame(rows, columns=[x.split()[0] for x in kinds.split(", ")])

    left = nodes.withColumn("superblock", _superblock(F.col("place"), full)).groupBy("superblock")
    # both sides come from the same rows; renamed columns keep them apart
    right = outer.withColumn("superblock", _superblock(F.col("block") * full, full)).select("superblock", "tree", "block", "proof", "top")
    right = right.toDF("superblock", "tree", "block", "proof", "top").groupBy("superblock")
    return left.cogroup(right).applyInPandas(join, kinds)


_PROOF = "tree long, place long, proof array<string>, top string"


def outer_nodes(tiers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """For each block of the lowest tier, the siblings on its way to the root, and its tree's last node.

    ``tops`` has these for the last node of each tree: tree, proof and top.
    """
    found, full = None, FANOUT**levels
    for k in reversed(range(len(tiers))):
        blocks = tiers[k].where(F.col("place") % full == 0).select("tree", "start", "size", F.floor(F.col("place") / full).alias("block"))
        outer = blocks.where(F.col("size") <= full).join(tops, "tree")
        if found is not None:
            higher = found.withColumnRenamed("place", "block")
            outer = outer.unionByName(blocks.where(F.col("size") > full).join(higher, ["tree", "block"]))
        if k == 0:
            return outer
        found = with_outer_nodes(tiers[k], outer, levels, _PROOF, lambda row, proof, top: (row.tree, row.place, proof, top)).checkpoint()


def manifest(documents: DataFrame, received: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """Per document: doc_id, leaf, subroot, root, proof, folded_root and verified.

    ``documents`` needs doc_id, source, lang, n_chars and text; other columns are
    left out. ``received`` is the text as it arrived elsewhere (by default the text
    itself): its leaf is folded with the document's own siblings, and ``verified``
    tells whether that gives the root. ``proof`` holds two strings for each level, the
    siblings before and after. Nulls count as values of their own, null sources and
    doc_ids stand first, and repeated rows are leaves each. An empty table gives no rows.
    ``levels`` sets the size of a block, not the result.
    """
    shared_root(documents.sparkSession)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    text = F.col("text")
    own = row_digest(*fields, text)
    other = own if received is None else F.when(received.eqNullSafe(text), own).otherwise(row_digest(*fields, received))
    leaves = documents.select("doc_id", "source", own.alias("node"), other.alias("received")).checkpoint()
    placed = numbered(leaves, "source", ["doc_id", "node"], ["doc_id", "node", "received"]).withColumn("tree", F.col("start"))

    tiers, subroots = grown(placed.drop("source"), levels)
    # a source's first position tells its place among the sources
    ranked = numbered(subroots.select(F.lit(0).cast("long").alias("all"), "tree", "node"), "all", ["tree"], [F.col("tree").alias("source_tree"), "node"])
    sources, root = grown(ranked.withColumnRenamed("all", "tree"), levels)
    top = root.first()
    root = root.select("tree", F.array().cast("array<string>").alias("proof"), F.col("node").alias("top"))
    subroots = with_outer_nodes(
        sources[0], outer_nodes(sources, root, levels), levels, "tree long, proof array<string>, top string",
        lambda row, proof, _: (row.source_tree, proof, row.node),
    ).checkpoint()
    found = with_outer_nodes(
        tiers[0], outer_nodes(tiers, subroots, levels), levels, "doc_id long, leaf string, subroot string, proof array<string>, folded_root string",
        lambda row, proof, subroot: (row.doc_id, row.node, subroot, proof, folded(row.received, proof)),
    )
    root = F.lit(top["node"] if top else None).cast("string")
    return found.select("doc_id", "leaf", "subroot", root.alias("root"), "proof", "folded_root", (F.col("folded_root") == root).alias("verified"))
