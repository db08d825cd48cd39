"""The prefix trie of a conversation table: what conversations share when they begin with the same turns.

Every distinct sequence of first turns is a node. Conversations are put in the
order of their turns, so that those below a node stand side by side, and
neighbours are linked by an edge as deep as their common beginning. Each task
takes one stretch of that order and joins neighbours by union-find, the deepest
edges first: whenever components merge, their common beginning becomes a
branching node, and the turns passed on the way there become nodes with one child.

A node that reaches beyond its stretch stays open. Only these are
exchanged: their counts are sums over conversations and edges, so that
the parts of one node from several stretches add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5, sha256
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelake.sources.lake import shared_root

#: Characters of a turn's digest.
WIDTH = 32

_PARTS = (
    "conv_id long, depth int, node string, parent_conv_id long, parent string, "
    "n_convs long, links long, n_leaves long, reached long, before long, members array<long>"
)


@dataclass
class Trie:
    """``nodes``: one row per node. ``ends``: the conversations that end at a node, in runs of ascending conv_id."""

    nodes: DataFrame
    ends: DataFrame


def turn_digest(*values: Column) -> Column:
    """The same for turns with equal values; null differs from every value."""
    text = [F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]
    return F.md5(F.concat(*text).cast("binary"))


def shared_turns(a: str, b: str) -> int:
    """Turns that two sequences have in common at their beginning."""
    if b.startswith(a):
        return len(a) // WIDTH
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * WIDTH] == b[: middle * WIDTH] else (low, middle - 1)
    return low


def beginnings(path: str, depth: int) -> list[str]:
    """A digest of each beginning of a sequence, from no turn to ``depth`` turns."""
    running, found = md5(), [""]
    for k in range(depth):
        running.update(path[k * WIDTH : (k + 1) * WIDTH].encode())
        found.append(running.hexdigest())
    return found


def stretch_nodes(ids: list[int], paths: list[str], sizes: list[list[int]], before: str | None, after: str | None) -> list[tuple]:
    """The nodes of one stretch of ordered conversations; ``before`` and ``after`` are the turns of its outer neighbours."""
    count = len(ids)
    length = [len(p) // WIDTH for p in paths]
    total = [list(accumulate(s, initial=0)) for s in sizes]
    edge = [-1 if before is None else shared_turns(before, paths[0])]
    edge += [shared_turns(a, b) for a, b in zip(paths, paths[1:])]
    edge.append(-1 if after is None else shared_turns(paths[-1], after))
    outer = {False: beginnings(paths[0], max(edge[0], 0)), True: beginnings(paths[-1], max(edge[-1], 0))}

    # one component per conversation; ``top`` is the depth down to which its nodes are known
    root, first, last = list(range(count)), list(range(count)), list(range(count))
    members, least, top = [1] * count, ids[:], length[:]
    links = [-1] * count  # edges at the depth of ``top`` less the conversations that end there
    reached = [0] * count  # turn sizes that edges pass again, from the start of the conversation
    leaves = [int(edge[i + 1] < length[i]) for i in range(count)]
    waiting: list[list[int]] = [[] for _ in range(count)]  # rows whose parent is the next node
    ending = [[i] for i in range(count)]
    rows: list[list] = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def rise(c: int, depth: int) -> None:
        """Adds the component's nodes that lie deeper than ``depth``."""
        while top[c] > depth:
            here = top[c]
            left, right = first[c] == 0 and here <= edge[0], last[c] == count - 1 and here <= edge[-1]
            key = outer[not left][here] if left or right else None
            more = int(left)
            row = [
                least[c], here, key, None, None, members[c], links[c] + (more and int(edge[0] == here)), leaves[c],
                reached[c] + (more and total[0][edge[0]]), total[first[c]][max(here - 1, 0)], sorted(ids[i] for i in ending[c]),
            ]
            for child in waiting[c]:
                rows[child][3], rows[child][4] = (None, key) if key is not None else (least[c], None)
            waiting[c] = [len(rows)]
            rows.append(row)
            top[c], links[c], ending[c] = here - 1, 0, []

    for i in sorted(range(1, count), key=lambda i: -edge[i]):
        a, b = find(i - 1), find(i)
        rise(a, edge[i])
        rise(b, edge[i])
        if members[a] < members[b]:
            a, b = b, a
        root[b] = a
        first[a], last[a] = min(first[a], first[b]), max(last[a], last[b])
        members[a] += members[b]
        least[a] = min(least[a], least[b])
        links[a] += links[b] + 1
        leaves[a] += leaves[b]
        reached[a] += reached[b] + total[i][edge[i]]
        for held in (waiting, ending):
            small, large = sorted((held[a], held[b]), key=len)
            large.extend(small)
            held[a] = large
    if count:
        rise(find(0), -1)
    return rows


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path (its turns' digests in order) and sizes; a conversation's digests are gathered in one row."""
    turn = F.sort_array(F.collect_list(F.struct("turn", "digest", "size")))
    found = turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(turn.alias("turns"))
    if conversations is not None:
        ids = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
        found = ids.join(found, "conv_id", "full")
    digests, sizes = F.array_join("turns.digest", ""), F.col("turns.size")
    return found.select("conv_id", F.coalesce(digests, F.lit("")).alias("path"), F.coalesce(sizes, F.array().cast("array<long>")).alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Builds the trie of ``turns``: conv_id, turn, digest (see ``turn_digest``) and size, a long that counts what a turn costs.

    ``conversations`` may name conversations without turns; they end at the root.
    A node is known by its smallest conv_id and its depth. Its row also has the
    parent's conv_id (null at the root), n_convs, n_children, n_leaves (nodes without children
    below it or itself) and saved: the sizes of the turns that conversations below it
    repeat, its own last turn included. Turns of the same number stand in the order of their digests, null
    numbers first; rows without conv_id are left out. Without conversations there is no node.
    The turns of one conversation (about 50 bytes each here, whatever their text) must fit in one task.
    """
    shared_root(turns.sparkSession)
    dealt = (
        paths(turns, conversations).repartitionByRange("path", "conv_id").withColumn("stretch", F.spark_partition_id()).checkpoint()
    )
    # one row per task
    order = Window.orderBy("stretch")
    ends = dealt.groupBy("stretch").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    ends = ends.select("stretch", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    ends = ends.toDF("stretch", "before", "after")

    def build(stretch: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        stretch = stretch.sort_values(["path", "conv_id"])
        near = [x if isinstance(x, str) else None for x in outside[["before", "after"]].iloc[0]]
        rows = stretch_nodes(stretch["conv_id"].tolist(), stretch["path"].tolist(), [x.tolist() for x in stretch["sizes"]], *near)
        found = pd.DataFrame(rows, columns=[x.split()[0] for x in _PARTS.split(", ")])
        found["parent_conv_id"] = found["parent_conv_id"].astype("Int64")
        return found.assign(stretch=int(stretch["stretch"].iloc[0]))

    parts = dealt.groupBy("stretch").cogroup(ends.groupBy("stretch")).applyInPandas(build, f"{_PARTS}, stretch int").checkpoint()

    saved = F.sum("reached") - (F.sum("n_convs") - 1) * F.max("before")
    whole = (
        parts.where(F.col("node").isNotNull())
        .groupBy("node", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), F.sum("n_convs").alias("n_convs"),
            (F.sum("links") + 1).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), saved.alias("saved"),
        )
        .checkpoint()
    )
    names = whole.select(F.col("node").alias("open"), F.col("conv_id").alias("open_conv_id"))
    # each stretch looks its open nodes up under its own number, so that the root's many children do not meet in one task
    known = parts.where(F.col("node").isNotNull()).select("stretch", F.col("node").alias("open")).join(names, "open")
    known = known.toDF("open", "in_stretch", "open_conv_id")
    closed = parts.where(F.col("node").isNull())
    closed = closed.join(known, (F.col("stretch") == F.col("in_stretch")) & (F.col("parent") == F.col("open")), "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    nodes = closed.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "open_conv_id").alias("parent_conv_id"), "n_convs",
        (F.col("links") + 1).alias("n_children"), "n_leaves", (F.col("reached") - (F.col("n_convs") - 1) * F.col("before")).alias("saved"),
    ).unionByName(
        whole.join(names, F.col("parent") == F.col("open"), "left").withColumn("parent_conv_id", F.col("open_conv_id")).select(*columns)
    )
    held = parts.where(F.size("members") > 0).join(names, F.col("node") == F.col("open"), "left")
    return Trie(nodes, held.select(F.coalesce("open_conv_id", "conv_id").alias("conv_id"), "depth", "members"))


def member_digests(ends: DataFrame) -> DataFrame:
    """conv_id, depth and ends_sha256: the digest of the ascending, comma-joined conv_ids that end at each node.

    A node's runs are read in order and hashed as they come, so the ids of a much copied conversation are never held together.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            rows = []
            for conv, depth, members in zip(batch["conv_id"], batch["depth"], batch["members"]):
                text = ",".join(map(str, members))
                if (conv, depth) == current:
                    running.update(f",{text}".encode())
                    continue
                if current:
                    rows.append((*current, running.hexdigest()))
                current, running = (conv, depth), sha256(text.encode())
            yield pd.DataFrame(rows, columns=["conv_id", "depth", "ends_sha256"])
        if current:
            yield pd.DataFrame([(*current, running.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("members")[0])
    return ordered.mapInPandas(digest, "conv_id long, depth int, ends_sha256 string")
