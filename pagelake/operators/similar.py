"""Breweries that are probably listed twice: names a few edits apart in the same city.

A name allows one edit for every five characters. Cut into one part more than
that, at least one part survives in the other name unchanged, and close to where it
stood. So names meet by shared parts within their city, and only names that share one
are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.functions.text import strip_unicode_space

#: Characters of the longer name for each edit.
PER_EDIT = 5


def compared(column: str) -> Column:
    """A text without outer white space, in lower case."""
    return F.lower(strip_unicode_space(column))


def _whole(value: Column, by: Column | int) -> Column:
    return F.floor(value / by).cast("int")


def name_parts(names: DataFrame) -> DataFrame:
    """The parts of each name, one more than it allows edits: number, start and text."""
    size = F.col("size")
    count = _whole(size, PER_EDIT) + 1

    def part(i: Column) -> Column:
        start, stop = _whole(size * i, count), _whole(size * (i + 1), count)
        return F.struct(i.alias("number"), start.alias("start"), F.substring("text", start + 1, stop - start).alias("part"))

    return names.withColumn("_part", F.explode(F.transform(F.sequence(F.lit(0), count - 1), part))).select(*names.columns, "_part.*")


def name_pieces(names: DataFrame) -> DataFrame:
    """Every piece of each name that can be a part of a name as long or longer, with its place."""
    size = F.col("size")
    longest = size + _whole(size, PER_EDIT - 1)

    def widths(longer: Column) -> Column:
        count = _whole(longer, PER_EDIT) + 1
        return F.array(_whole(longer, count), F.ceil(longer / count).cast("int"))

    width = F.explode(F.array_distinct(F.flatten(F.transform(F.sequence(size, longest), widths))))
    sized = names.withColumn("_width", width).where(F.col("_width") <= size)
    placed = sized.withColumn("place", F.explode(F.sequence(F.lit(0), size - F.col("_width"))))
    return placed.withColumn("part", F.substring("text", F.col("place") + 1, F.col("_width"))).drop("_width")


def similar_listings(silver: DataFrame) -> DataFrame:
    """Pairs of breweries in one city and country whose names are at most a fifth of the longer name apart.

    Columns: id_a, id_b (id_a is the smaller), name_a, name_b and distance, the fewest characters to
    insert, delete or replace. Outer white space and letter case do not count. Rows without id, name, city or
    country are left out. ``silver`` holds every id once.
    """
    whole = silver.dropna(subset=["id", "name", "city", "country"])
    names = whole.select(
        "id", "name", compared("name").alias("text"), compared("city").alias("city"), compared("country").alias("country")
    ).withColumn("size", F.char_length("text"))
    long = name_parts(names).toDF(*[f"long_{c}" for c in [*names.columns, "number", "start", "part"]])
    short = name_pieces(names)

    edits = _whole(F.col("long_size"), PER_EDIT)
    shift = F.col("place") - F.col("long_start")
    # edits before a part move it at most as far as there are parts before it, and the same holds from the end
    near = (F.abs(shift) <= F.col("long_number")) & (F.abs(shift - F.col("size") + F.col("long_size")) <= edits - F.col("long_number"))
    longer = (F.col("long_size") > F.col("size")) | ((F.col("long_size") == F.col("size")) & (F.col("long_id") > F.col("id")))
    same = (F.col("long_country") == F.col("country")) & (F.col("long_city") == F.col("city")) & (F.col("long_part") == F.col("part"))
    met = long.join(short, same & longer & (F.col("long_size") - F.col("size") <= edits) & near).dropDuplicates(["long_id", "id"])
    found = met.withColumn("distance", F.levenshtein("long_text", "text")).where(F.col("distance") <= edits)
    first = F.col("id") < F.col("long_id")
    return found.select(
        F.least("id", "long_id").alias("id_a"), F.greatest("id", "long_id").alias("id_b"),
        F.when(first, F.col("name")).otherwise(F.col("long_name")).alias("name_a"),
        F.when(first, F.col("long_name")).otherwise(F.col("name")).alias("name_b"), "distance",
    )
