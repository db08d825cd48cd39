"""Semi-joins on integer ids through bitmaps.

A set of ids becomes one 4 KB bitmap for every 32,768 consecutive ids that it
touches. For ids that are numbered densely this is a few bits per row, small
enough to send to every task, so wide rows can be filtered without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bitmaps are sent to every task up to this many bytes in all; beyond it, rows meet their bitmap by a shuffle join.
BROADCAST_BYTES = 16 << 20
_BITMAP_BYTES = 4096


def flag_ids(rows: DataFrame, ids: DataFrame, name: str, key: str = "doc_id") -> DataFrame:
    """The rows with a boolean ``name``: whether ``key`` is among the values of the same column in ``ids``."""
    maps = (
        ids.where(F.col(key).isNotNull())
        .groupBy(F.bitmap_bucket_number(F.col(key)).alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col(key))).alias("_bits"))
        .checkpoint()
    )
    if maps.count() * _BITMAP_BYTES <= BROADCAST_BYTES:
        maps = F.broadcast(maps)
    place = F.bitmap_bit_position(F.col(key))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.call_function("shiftright", byte, (place % 8).cast("int")).bitwiseAND(1) == 1
    joined = rows.withColumn("_bucket", F.bitmap_bucket_number(F.col(key))).join(maps, "_bucket", "left")
    return joined.withColumn(name, F.coalesce(found, F.lit(False))).drop("_bucket", "_bits")


def with_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose ``key`` is among the values of the same column in ``ids``; other columns and repeated rows stay."""
    return flag_ids(rows, ids, "_found", key).where("_found").drop("_found")
