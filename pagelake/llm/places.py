"""Positions of rows in a total order, without gathering a group of rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``monotonically_increasing_id`` holds a row's partition above these bits and its place in the partition below.
_ROW_BITS = 33


def numbered(rows: DataFrame, by: str, order: Sequence[str | Column], keep: Sequence[str | Column]) -> DataFrame:
    """The columns ``keep`` and ``by`` of every row, with three positions counted from 0.

    Rows are ordered by ``by``, then ``order`` (nulls first). ``start`` is the position of the
    first row of the same ``by`` among all rows, ``place`` the row's position
    after it, and ``size`` the number of rows with the same ``by``. Null is a
    value like any other. The rows are dealt by range, so a value of ``by`` that most
    rows have is spread over many tasks; what tasks exchange is one row for each
    task and value. Rows that are equal in all ordering columns are placed in any order.
    """
    dealt = (
        rows.repartitionByRange(F.col(by), *order)
        .sortWithinPartitions(F.col(by), *order)
        .select(by, *keep, F.monotonically_increasing_id().alias("_row"))
        .checkpoint()
        .withColumn("_part", F.shiftright("_row", _ROW_BITS))
    )
    held = dealt.groupBy(by, "_part").agg(F.count(F.lit(1)).alias("_held"), F.min("_row").alias("_first")).checkpoint()
    # one row per task, so a single ordered pass over them stays small
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = held.groupBy("_part").agg(F.sum("_held").alias("_rows"))
    tasks = tasks.select("_part", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_ahead"))
    whole = Window.partitionBy(by)
    at = F.col("_first").bitwiseAND((1 << _ROW_BITS) - 1) + F.col("_ahead")
    held = held.join(tasks, "_part").select(
        F.col(by).alias("_by"), F.col("_part").alias("_task"), "_ahead",
        F.min(at).over(whole).alias("start"), F.sum("_held").over(whole).alias("size"),
    )
    found = dealt.join(held, dealt[by].eqNullSafe(F.col("_by")) & (F.col("_part") == F.col("_task")))
    place = F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1) + F.col("_ahead") - F.col("start")
    return found.withColumn("place", place).drop("_row", "_part", "_by", "_task", "_ahead")
