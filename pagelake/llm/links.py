"""Links among documents that share signatures, without listing all pairs of a group of copies."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.llm.graph import components
from pagelake.llm.idsets import with_ids
from pagelake.llm.shingles import PARITIES, shingle_sets


def equal_sets(sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) from each document to the smallest doc_id with the same set, and the rows of those smallest ones.

    ``sizes`` has doc_id, n_shingles and set_hash; empty sets and rows without doc_id take no part.
    """
    filled = sizes.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    smallest = filled.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("b"))
    placed = filled.join(smallest, ["set_hash", "n_shingles"])
    equal = placed.where(F.col("doc_id") != F.col("b")).select(F.col("doc_id").alias("a"), "b")
    return equal, placed.where(F.col("doc_id") == F.col("b")).drop("b").dropDuplicates(["doc_id", "set_hash"])


def similar(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts have 100 * intersection >= percent * union, by their whole shingle sets."""

    @F.arrow_udf("boolean")
    def enough(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = [[part for _, n, h in shingle_sets(side) for part in np.split(h, np.cumsum(n)[:-1])] for side in (left, right)]
        out = []
        for a, b in zip(*sides):
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    pairs = pairs.checkpoint()
    texts = with_ids(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").where(enough("text_a", "text_b")).select("a", "b")


def close(percent: int) -> Column:
    """Whether sizes and parities leave it open that the sets of a and b are similar enough; no link is ruled out.

    The parity words of two sets differ in no more bits than the sets differ in elements.
    """
    differ = sum(F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITIES))
    near = differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    return near & (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)


def pairs_apart(around: DataFrame, found: DataFrame, a: DataFrame, b: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with a common centre, in different components of ``found``, that ``close`` leaves open.

    ``around`` has centre and doc_id for every signature. Similar documents share many signatures,
    most with the same centre, so a pair meets once for each centre instead of for each signature.
    """
    placed = around.distinct().join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "centre", "doc_id", F.coalesce("component", "doc_id").alias("component")
    ).checkpoint()
    spread = placed.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_rows = placed.join(spread.select("centre"), "centre")
    one = open_rows.toDF("centre", "a", "component_a").join(a, "a")
    other = open_rows.toDF("with", "b", "component_b").join(b, "b")
    apart = (F.col("centre") == F.col("with")) & (F.col("component_a") < F.col("component_b"))
    return one.join(other, apart & close(percent)).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def linked(members: DataFrame, equal: DataFrame, sets: DataFrame, percent: int, verified: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """node and component of every document with a link.

    ``members`` has the doc_ids of each signature, ``equal`` links known beforehand, ``sets``
    doc_id, n_shingles and parity of each member, and
    ``verified`` returns which of the given pairs (a, b) are links. Every link
    must join two documents with a common signature. Each signature's documents
    are compared with one of them first: the one that meets most others over all its
    signatures, which in a group of edited copies is the original. Pairs around the same
    centre that this leaves in different components are compared after that; the join
    that finds them keeps only those that ``close`` leaves open.
    """
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}")) for x in "ab")
    met = members.groupBy("signature").agg(F.count(F.lit(1)).alias("met")).where(F.col("met") > 1)
    held = members.join(met, "signature").checkpoint()
    meetings = held.groupBy("doc_id").agg(F.sum("met").alias("meetings"))
    ranked = held.join(meetings, "doc_id").select("signature", "doc_id", F.struct("meetings", (-F.col("doc_id")).alias("first")).alias("rank"))
    centres = ranked.groupBy("signature").agg((-F.max("rank")["first"]).alias("centre")).checkpoint()
    with_centre = held.select("signature", "doc_id").join(centres, "signature").where(F.col("doc_id") != F.col("centre"))
    stars = with_centre.select(F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b")).distinct()
    stars = stars.join(a, "a").join(b, "b").where(close(percent))
    known = equal.unionByName(verified(stars.select("a", "b"))).checkpoint()
    found = components(known).checkpoint()

    across = pairs_apart(with_centre.select("centre", "doc_id"), found, a, b, percent)
    return components(known.unionByName(verified(across.distinct())))
