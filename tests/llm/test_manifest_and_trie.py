"""The Merkle manifest and the prefix trie against brute-force versions. All rows are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pagelake.llm import merkle, prefixes


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node, and each leaf's siblings, level by level."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, place):
            run = i - i % 3
            proof += ["".join(nodes[run:i]), "".join(nodes[i + 1 : run + 3])]
        place = [i // 3 for i in place]
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, merkle.LEVELS])
def test_manifest_matches_whole_trees(spark, levels):
    rng = random.Random(3)
    rows = [(i * 7 % 101, rng.choice(("a", "é", None, "a")), None, i, rng.choice(("x\ny", "", None, "z" * 5000)), "clash") for i in range(90)]
    rows += [(200 + i, f"only{i}", "en", None, "one\n", "clash") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, node string").repartition(4)
    received = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))

    sources: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        sources.setdefault(row[1], []).append(row)
    ordered = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(*r[:5]) for r in sources[s]]) for s in ordered}
    root, upper = tree([trees[s][0] for s in ordered])
    want = {}
    for source, above in zip(ordered, upper):
        for row, proof in zip(sources[source], trees[source][1]):
            want[row[0]] = (leaf(*row[:5]), trees[source][0], root, proof + above, row[0] % 2 != 0 or "\n" not in (row[4] or ""))
    got = merkle.manifest(docs, received, levels).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof, r.verified) for r in got} == want
    assert all((r.folded_root == root) == r.verified for r in got)


def test_manifest_of_odd_tables(spark):
    kinds = "doc_id long, source string, lang string, n_chars long, text string"
    assert merkle.manifest(spark.createDataFrame([], kinds)).count() == 0
    one = merkle.manifest(spark.createDataFrame([(None, None, None, None, None)], kinds)).first()
    assert one.leaf == one.subroot == one.root == leaf(None, None, None, None, None) and one.proof == [] and one.verified
    twice = merkle.manifest(spark.createDataFrame([(1, "a", "en", 1, "x")] * 2, kinds)).collect()
    assert len(twice) == 2 and all(r.verified for r in twice)


def brute_trie(conversations: dict[int, tuple]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    found, below = set(), {}
    for node in sorted(members, key=len, reverse=True):
        leaves, saved, children = below.get(node, (0, 0, 0))
        own = members[node]
        leaves, saved = leaves or 1, saved + (len(own) - 1) * len(node[-1].encode() if node else b"")
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        found.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children, leaves, saved, digest(ends)))
        if node:
            up = below.get(node[:-1], (0, 0, 0))
            below[node[:-1]] = (up[0] + leaves, up[1] + saved, up[2] + 1)
    return found


@pytest.mark.parametrize("partition_bytes", ["200b", "64m"])
def test_trie_matches_all_beginnings(spark, partition_bytes):
    rng = random.Random(5)
    conversations = {c: tuple(rng.choice(("a", "b", "é", "")) for _ in range(rng.randrange(6))) for c in range(-5, 120)}
    conversations |= {c: ("a", "b", "a") for c in range(200, 260)}  # a much copied conversation
    conversations[300] = ("a",) * 150
    rows = [(c, i, t, 1) for c, turns in conversations.items() for i, t in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, text string, depth int").repartition(3)
    turns = turns.withColumns({"digest": prefixes.turn_digest(F.col("text")), "size": F.octet_length("text").cast("long")})
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
    try:
        trie = prefixes.prefix_trie(turns, ids)
        found = trie.nodes.join(prefixes.member_digests(trie.ends), ["conv_id", "depth"], "left").fillna(digest(""), "ends_sha256").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256")
    assert len(found) == len(brute := brute_trie(conversations)) and {tuple(r[n] for n in names) for r in found} == brute


def test_trie_of_odd_tables(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, digest string, size long")
    assert prefixes.prefix_trie(turns).nodes.count() == 0
    ids = spark.createDataFrame([(4,), (2,), (None,)], "conv_id long")
    trie = prefixes.prefix_trie(turns, ids)
    assert [tuple(r) for r in trie.nodes.collect()] == [(2, 0, None, 2, 0, 1, 0)]
    assert trie.ends.first().members == [2, 4]
