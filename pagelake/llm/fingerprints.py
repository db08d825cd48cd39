"""Document fingerprints that tell how much two versions share.

A text is cut into paragraphs, long ones every 96 characters, and each distinct
piece is digested. A fingerprint is an invertible Bloom lookup sketch of the digests:
each goes into three cells, which hold the number and the XOR of what they got.
Subtracting two sketches cancels what both texts have. A cell left with a single
digest gives it away; taking that digest out of its other cells
uncovers further ones, until all differing digests are recovered. When a sketch is too small for
the differences, the pair is compared again with a larger one.

Everything runs as aggregations over sketch cells, with DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelake.llm.idsets import with_ids
from pagelake.sources.lake import shared_root

#: Cells of a stored fingerprint, and the least of a comparison.
CELLS = 12
PIECE = "[^\\n]{1,96}\\n?|\\n"
#: Rounds of recovery over all three thirds of a sketch before it counts as too small.
ROUNDS = 5
#: Ranges of doc_id in which neighbours are brought together; squares make the lookup two short searches.
RANGES = 32


def digests(text: Column) -> Column:
    """Distinct digests of a text's pieces."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda piece: F.xxhash64(piece)))


def slot(digest: Column, third: int, size: Column | int) -> Column:
    """The cell of a digest within one third of a sketch; ``size`` is the number of cells in a third."""
    part = F.shiftrightunsigned(digest, 21 * third) if third else digest
    return F.pmod(part.bitwiseAND(F.lit((1 << 21) - 1)), F.lit(size) if isinstance(size, int) else size)


def fingerprint(found: Column) -> Column:
    """The sketch of an array of digests as text: count and XOR of each cell."""

    def cell(third: int, place: int) -> Column:
        own = F.filter(found, lambda x: slot(x, third, CELLS // 3) == place)
        total = F.aggregate(own, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))
        return F.lower(F.concat(F.hex(F.size(own)), F.lit("."), F.hex(total)))

    return F.concat_ws("-", *[cell(third, place) for third in range(3) for place in range(CELLS // 3)])


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with ``next_`` versions of the columns, from the next smaller doc_id; the smallest is followed by the largest.

    Documents meet in ranges of doc_id. The first of each range also visits the range
    before it, so only one shuffle moves the texts.
    """
    steps = [i / (RANGES * RANGES) for i in range(1, RANGES * RANGES)]
    bounds = documents.agg(F.percentile_approx("doc_id", steps)).first()[0] or []
    bounds = sorted(set(bounds))
    coarse, every = bounds[::RANGES], F.array(*map(F.lit, bounds)).cast("array<long>")
    near = F.size(F.filter(F.array(*map(F.lit, coarse)).cast("array<long>"), lambda b: b <= F.col("doc_id")))
    inside = F.size(F.filter(F.slice(every, (F.greatest(near, F.lit(1)) - 1) * RANGES + 1, F.lit(RANGES)), lambda b: b <= F.col("doc_id")))
    group = F.when(near == 0, 0).otherwise((near - 1) * RANGES + inside).cast("int") if bounds else F.lit(0)
    order = F.xxhash64("text")
    tops = sorted(documents.groupBy(group.alias("group")).agg(F.max(F.struct("doc_id", order.alias("order"))).alias("top")).collect())
    # at most RANGES squared ranges, one row each
    visits = [(t["top"]["doc_id"], t["top"]["order"], above["group"]) for t, above in zip(tops, [*tops[1:], *tops[:1]])]
    guests = documents.sparkSession.createDataFrame(visits, "_top long, _order long, _above int")
    placed = documents.withColumn("_hash", order).join(
        F.broadcast(guests), (F.col("doc_id") == F.col("_top")) & (F.col("_hash") == F.col("_order")), "left"
    )
    stay = F.struct(group.alias("group"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("_above").alias("group"), F.lit(True).alias("guest"))
    both = placed.withColumn("_at", F.explode(F.when(F.col("_above").isNull(), F.array(stay)).otherwise(F.array(stay, visit))))
    both = both.withColumns({"_group": F.col("_at.group"), "_guest": F.col("_at.guest")}).drop("_at", "_top", "_order", "_above")
    row = Window.partitionBy("_group").orderBy("_guest", F.desc("doc_id"), F.desc("_hash"))
    return both.withColumns({f"next_{c}": F.lead(c).over(row) for c in columns}).where(~F.col("_guest")).drop("_guest", "_hash")


def compared(pairs: DataFrame, size: int) -> DataFrame:
    """row, which and ``near``: the share of digests, of both sides together, that the two sides have in common.

    ``pairs`` has row, which, a and b (arrays of digests). ``size`` scales the
    sketches; ``near`` is null where one was too small. The partitioning by row
    serves every step, so no sketch cell is shuffled.
    """
    keys = ["row", "which", "total", "third"]
    total = F.size("a") + F.size("b")
    sized = pairs.select("row", "which", "a", "b", total.alias("total"), (F.floor(total * 0.6 * size) + CELLS // 3).cast("int").alias("third"))
    signed = [
        F.transform("a", lambda x: F.struct(x.alias("x"), F.lit(1).alias("n"))),
        F.transform("b", lambda x: F.struct(x.alias("x"), F.lit(-1).alias("n"))),
    ]
    nothing = F.array(F.struct(F.lit(None).cast("long").alias("x"), F.lit(0).alias("n")))
    entries = sized.select(*keys, F.explode(F.concat(*signed, nothing)).alias("e")).select(*keys, "e.x", "e.n")

    def cell(third: int) -> Column:
        return (slot(F.col("x"), third, F.col("third")) + third * F.col("third")).cast("int")

    def summed(rows: DataFrame) -> DataFrame:
        sums = rows.groupBy(*keys, "cell").agg(F.sum("n").alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("check").alias("check"))
        return sums.where((F.col("cell") < 0) | (F.col("n") != 0) | (F.col("x") != 0))

    # cell -1 counts recovered digests; every pair has it from the start
    places = F.when(F.col("x").isNull(), F.array(F.lit(-1))).otherwise(F.array(*map(cell, range(3))))
    zero = F.lit(0).cast("long")
    state = summed(entries.select(
        *keys, F.col("n").cast("long").alias("n"), F.coalesce("x", zero).alias("x"), F.when(F.col("x").isNull(), zero).otherwise(F.xxhash64("x")).alias("check"),
        F.explode(places).alias("cell"),
    ))
    for step in range(3 * ROUNDS):
        third = step % 3
        single = (F.abs("n") == 1) & (F.col("cell") == cell(third)) & (F.xxhash64("x") == F.col("check"))
        taken_out = [F.struct(cell(t).alias("cell"), (-F.col("n")).alias("n"), "x", "check") for t in range(3) if t != third]
        counted = F.struct(F.lit(-1).alias("cell"), F.lit(1).cast("long").alias("n"), zero.alias("x"), zero.alias("check"))
        same = F.struct("cell", "n", "x", "check")
        rows = state.select(*keys, F.explode(F.when(single, F.array(*taken_out, counted)).otherwise(F.array(same))).alias("s"))
        state = summed(rows.select(*keys, "s.*"))
    found = state.groupBy("row", "which", "total").agg(
        F.max("cell").alias("open"), F.sum(F.when(F.col("cell") < 0, F.col("n")).otherwise(0)).alias("differing")
    )
    near = F.when(F.col("total") == 0, 1.0).otherwise(1 - F.col("differing") / F.col("total"))
    return found.select("row", "which", F.when(F.col("open") < 0, near).alias("near"))


def likeness(pairs: DataFrame) -> DataFrame:
    """row, which and near of all pairs; those whose sketch was too small are compared again with twice the cells."""
    size, open_pairs, done = 1, pairs, None
    while True:
        found = compared(open_pairs, size).checkpoint()
        solved = found.where(F.col("near").isNotNull())
        done = solved if done is None else done.unionByName(solved)
        failed = found.where(F.col("near").isNull()).select("row", "which")
        if failed.isEmpty():
            return done
        size *= 2
        open_pairs = with_ids(pairs, failed, "row").join(failed, ["row", "which"], "left_semi").repartition("row")


def edited_neighbours(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited version of it, and how near that version and the next document are.

    The edit replaces the last half of a text, rounded down, by as many first characters of the next
    document in descending order of doc_id; the last is followed by the first.
    Null texts are empty, and two empty texts are alike. Documents need doc_id and text.
    """
    shared_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    met = with_next(texts.withColumn("own", digests(F.col("text"))), ["text", "own"])
    n_chars, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    following = F.coalesce("next_text", F.lit(""))
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring(following, F.lit(1), half))
    sketched = (
        met.withColumn("edited", edited)
        .select(
            F.monotonically_increasing_id().alias("row"), "doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
            "own", digests(F.col("edited")).alias("changed"), F.coalesce("next_own", F.array().cast("array<long>")).alias("following"),
        )
        .checkpoint()
    )
    sides = F.array(F.struct(F.lit(0).alias("which"), F.col("changed").alias("b")), F.struct(F.lit(1).alias("which"), F.col("following").alias("b")))
    pairs = sketched.select("row", "own", "changed", "following").repartition("row").select("row", F.col("own").alias("a"), F.explode(sides).alias("s"))
    near = likeness(pairs.select("row", "s.which", "a", "s.b"))
    near = near.groupBy("row").agg(
        F.max(F.when(F.col("which") == 0, F.col("near"))).alias("near_edited"), F.max(F.when(F.col("which") == 1, F.col("near"))).alias("near_next")
    )
    prints = sketched.select(
        "row", "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("changed")).alias("edited_fingerprint")
    )
    return prints.join(near, "row").drop("row")
