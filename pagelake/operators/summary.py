"""Silver to gold and the views built on gold: counts, shares, rankings, pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelake.spec import BREWERIES, TableSpec


def count_by(df: DataFrame, dims: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct ``dims``; NULL is a value of its own. Absent combinations give no row."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


def gold(silver: DataFrame, spec: TableSpec = BREWERIES, by: Sequence[str] = ()) -> DataFrame:
    """Entities per gold group (country and type for breweries)."""
    return count_by(silver, [*by, *spec.group_by], "count")


def ranked(df: DataFrame, order: Sequence[Column], limit: int, rank: str = "rank") -> DataFrame:
    """The first ``limit`` rows by ``order``, numbered from 1.

    The limit runs first as a per-task top-k, so only ``limit`` rows per task
    reach the single task that numbers them.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def share_within(df: DataFrame, group: Sequence[str], count: str = "count", name: str = "share") -> DataFrame:
    """Each row's ``count`` as a fraction of its group's total (NULL is a group of its own)."""
    total = F.sum(count).over(Window.partitionBy(*group))
    return df.withColumn(name, (F.col(count) / total).cast("double"))


def unique_names(names: Sequence[str]) -> list[str]:
    """``names`` made unique ignoring case: a repeat gets ``#2``, ``#3``... in order.

    Spark resolves column names case-insensitively by default, so columns
    named ``micro`` and ``Micro`` could not be selected or written.
    """
    seen: dict[str, int] = {}
    out = []
    for name in names:
        key = name.lower()
        seen[key] = seen.get(key, 0) + 1
        out.append(name if seen[key] == 1 else f"{name}#{seen[key]}")
    return out


def pivot_counts(df: DataFrame, row: str, column: str, count: str = "count") -> DataFrame:
    """One row per ``row`` value and one column per non-NULL ``column`` value; absent cells are 0.

    Columns follow the values in code point order and are named after them
    (made unique ignoring case). The values are looked up first in a small
    aggregation: entity types, a short list.
    """
    values = [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect()]
    pivoted = df.groupBy(row).pivot(column, values).agg(F.sum(count))
    return pivoted.toDF(*unique_names([row, *values])).na.fill(0)
