"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words. Among all ways to repeat or thin out
its documents, the one closest to taking each document once (in relative
entropy) that meets the target takes a document of x words at the rate
exp(tilt * x), up to a largest rate. The tilts are the solution of a convex dual
problem, found by Newton steps for all sources at once: each step is one
aggregation over the counts of documents by source and length.

Rates are then rounded to whole copies. Running totals along the lengths keep
the rounding errors from adding up, and the little that is left of a target is
filled with documents that fit into it. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelake.operators.runs import number_in_order
from pagelake.sources.lake import shared_root

WEIGHTS = (3, 1, 2)
#: Words of the mix as a multiple of all words, and the most copies of a document or multiple of a source.
TOTAL, MOST = 1.5, 2
#: Hash ranges that share out the copies of equally long documents, so that no task ranks them all.
RANGES = 1024
_FILLS = 5


def words(text: Column) -> Column:
    """Number of words, which the space and U+0009 to U+000D separate; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """source, source_size, place and target from the sources' word counts (source, source_size).

    Sources in code point order, null last, take the weights in turn. A target
    stops at ``MOST`` times the source's size; what it leaves is shared out
    among the others by weight, until none is above.
    """
    ordered = number_in_order(sizes.withColumn("_none", F.col("source").isNull()), ["_none", "source"], "place").drop("_none")
    weight = F.array(*map(F.lit, weights))[((F.col("place") - 1) % len(weights)).cast("int")]
    weighted = ordered.withColumn("_weight", weight).checkpoint()
    most = F.col("source_size") * MOST
    level = -1.0
    while True:
        full = F.col("_weight") * level >= most
        open_weight, taken, every = weighted.agg(
            F.sum(F.when(~full, F.col("_weight"))), F.sum(F.when(full, most).otherwise(0)), F.sum("source_size")
        ).first()
        raised = (total * every - taken) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    return weighted.withColumn("target", F.least(F.col("_weight") * F.lit(level), most.cast("double"))).drop("_weight")


def tilts(lengths: DataFrame, targets: DataFrame) -> DataFrame:
    """place and tilt of every source; ``lengths`` counts documents (``docs``) by place and size.

    Sizes enter as multiples of the source's mean. Newton steps on the logarithm of
    the words taken stay inside a bracket that closes around the solution.
    """
    mean = lengths.groupBy("place").agg((F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean"))
    known = targets.join(mean, "place").where((F.col("target") > 0) & (F.col("target") < MOST * F.col("source_size")))
    state = known.select(
        "place", "target", "mean", F.lit(0.0).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(False).alias("done")
    ).checkpoint()
    for _ in range(100):
        ratio = F.col("size") / F.col("mean")
        rate = F.least(F.exp(F.col("tilt") * ratio), F.lit(float(MOST)))
        mass = F.col("docs") * F.col("size") * rate
        taken = (
            lengths.join(state.where(~F.col("done")), "place")
            .groupBy("place")
            .agg(F.sum(mass).alias("words"), F.sum(F.when(rate < MOST, mass * ratio).otherwise(0)).alias("slope"))
        )
        miss = F.log(F.greatest("words", F.lit(1e-300))) - F.log("target")
        low = F.when(miss < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(miss > 0, F.col("tilt")).otherwise(F.col("high"))
        # a step may at most about double the tilt, as flat stretches of the curve would send it far off
        most = 1 + F.abs("tilt")
        step = miss * F.col("words") / F.nullif("slope", F.lit(0.0))
        newton = F.col("tilt") - F.greatest(-most, F.least(most, step))
        moved = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        near = F.col("done") | (F.abs(miss) < 1e-4)  # rounding to whole copies makes up for the rest
        state = state.join(taken, "place", "left").select(
            "place", "target", "mean", F.when(near, F.col("tilt")).otherwise(moved).alias("tilt"),
            low.alias("low"), high.alias("high"), near.alias("done"),
        ).checkpoint()
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select("place", "mean", "tilt")


def whole_copies(lengths: DataFrame, targets: DataFrame) -> DataFrame:
    """place, size, docs and copies: how often the documents of one source and length are taken, together.

    The windows run over the distinct lengths of a source, not its documents.
    """
    along = Window.partitionBy("place").orderBy(F.desc("size"))
    everywhere = Window.partitionBy("place")
    rate = F.when(F.col("target") >= MOST * F.col("source_size"), F.lit(float(MOST))).otherwise(
        F.least(F.exp(F.col("tilt") * F.col("size") / F.col("mean")), F.lit(float(MOST)))
    )
    wanted = F.col("docs") * F.when(F.col("size") == 0, 1.0).otherwise(F.coalesce(rate, F.lit(0.0)))
    cells = (
        lengths.join(targets.select("place", "source_size", "target"), "place")
        .join(tilts(lengths, targets), "place", "left")
        .withColumn("_wanted", wanted)
        .withColumn("_until", F.sum("_wanted").over(along))
        .withColumn("copies", F.floor(F.col("_until") + 0.5) - F.floor(F.col("_until") - F.col("_wanted") + 0.5))
        .withColumn("copies", F.greatest(F.lit(0), F.least("copies", F.col("docs") * MOST)))
    )
    for _ in range(_FILLS):
        cells = cells.withColumn("_left", F.col("target") - F.sum(F.col("size") * F.col("copies")).over(everywhere))
        room = F.when(F.col("_left") > 0, F.col("copies") < F.col("docs") * MOST).otherwise(F.col("copies") > 0)
        fits = room & (F.col("size") > 0) & (F.col("size") <= F.abs("_left"))
        cells = cells.withColumn("_fits", fits).withColumn("_sum", F.sum(F.when(F.col("_fits"), F.col("size")).otherwise(0)).over(along))
        step = F.when(F.col("_fits") & (F.col("_sum") <= F.abs("_left")), F.signum("_left")).otherwise(0)
        cells = cells.withColumn("copies", (F.col("copies") + step).cast("long"))
    return cells.select("place", "size", "docs", "copies")


def _own(documents: DataFrame, leave: tuple[str, ...] = ()) -> list[Column]:
    """The documents' own columns, which ``_taken`` keeps under numbers so that none can clash with its own."""
    return [F.col(f"column_{i}").alias(name) for i, name in enumerate(documents.columns) if name.lower() not in leave]


def _taken(documents: DataFrame, weights: tuple[int, ...], total: float) -> DataFrame:
    shared_root(documents.sparkSession)
    numbered = [F.col(f"`{name}`").alias(f"column_{i}") for i, name in enumerate(documents.columns)]
    sized = documents.select(*numbered, "doc_id", "source", words(F.col("text")).alias("size")).withColumn(
        "_range", F.pmod(F.xxhash64("doc_id"), F.lit(RANGES))
    )
    counts = sized.groupBy("source", "size", "_range").agg(F.count(F.lit(1)).alias("docs")).checkpoint()
    targets = source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")), weights, total).checkpoint()
    ranges = counts.join(targets.select("place", F.col("source").alias("_source")), F.col("source").eqNullSafe(F.col("_source")))
    ranges = ranges.select("place", "size", "_range", "docs")
    lengths = ranges.groupBy("place", "size").agg(F.sum("docs").alias("docs")).checkpoint()
    copies = whole_copies(lengths, targets)

    before = Window.partitionBy("place", "size").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        ranges.withColumn("_before", F.coalesce(F.sum("docs").over(before), F.lit(0)))
        .join(copies.select("place", "size", F.col("docs").alias("_all"), "copies"), ["place", "size"])
        .select(
            "place", "size", "_range", F.floor(F.col("copies") / F.col("_all")).alias("_each"),
            (F.col("copies") % F.col("_all") - F.col("_before")).alias("_extra"),
        )
    )
    quotas = quotas.join(targets, "place").select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("_range").alias("_of"), "_each", "_extra", "source_size", "target"
    )
    met = sized.join(
        quotas,
        F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("_range") == F.col("_of")),
    )
    turn = F.row_number().over(Window.partitionBy("_source", "_size", "_of").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    taken = (F.col("_each") + F.when(turn <= F.col("_extra"), 1).otherwise(0)).cast("long")
    return met.select(*[f"column_{i}" for i in range(len(documents.columns))], "size", "source_size", "target", taken.alias("copies"))


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` (their source's) and ``copies``, how often the mix takes them.

    Documents need doc_id, text and source; a null source is one of its own. The
    same input always gives the same copies, but for rows alike in doc_id,
    source and size, which may trade places. Columns of those four names are replaced.
    """
    found = ("size", "source_size", "target", "copies")
    return _taken(documents, weights, total).select(*_own(documents, found), *found)


def repeat_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with its own columns."""
    taken = _taken(documents, WEIGHTS, TOTAL).where("copies > 0")
    return taken.withColumn("turn", F.explode(F.sequence(F.lit(1), "copies"))).select(*_own(documents))
