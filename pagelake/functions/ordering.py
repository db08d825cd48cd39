"""Repeatable "smallest row per key" selection.

Spark orders struct fields with NULLs first, so each ordering column is paired
with its NULL flag; the minimum of such a struct is the row that is smallest
column by column, ascending, with NULLs last. Strings compare by UTF-8 bytes,
which is code point order.

``min`` is a decomposable aggregate, so Spark reduces every key to one
candidate per map task before the shuffle: a key holding a third of all rows
still sends one row per task, not a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_key(columns: Sequence[str]) -> list[Column]:
    """Struct fields that order by ``columns`` ascending with NULLs last."""
    fields: list[Column] = []
    for i, name in enumerate(columns):
        fields.append(F.col(name).isNull().alias(f"_null_{i}"))
        fields.append(F.col(name).alias(name))
    return fields


def smallest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct ``keys``: the row smallest by ``order``.

    NULL keys form one group. ``carry`` columns ride along with the winner;
    they must be determined by the ``order`` columns (they break no ties).
    Returns ``keys + order + carry``.
    """
    winner = F.min(F.struct(*nulls_last_key(order), *[F.col(c) for c in carry])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in [*order, *carry]]
    )
