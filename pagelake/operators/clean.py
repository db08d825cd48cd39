"""Bronze to silver: filter, deduplicate, trim.

The order matters: rows missing a required column are dropped *before* the
deduplication, so an incomplete copy of an id can never displace a complete
one, and the trim comes *after* it, so the survivor is chosen on the values as
they were landed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.functions.ordering import smallest_per_key
from pagelake.functions.text import silver_text
from pagelake.spec import BREWERIES, TableSpec


def all_present(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is NULL (NaN and blanks count as present)."""
    return reduce(and_, [F.col(c).isNotNull() for c in columns])


def require(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every one of ``columns`` is non-NULL."""
    return df.where(all_present(columns))


def missing_reason(columns: Sequence[str] = BREWERIES.required) -> Column:
    """Which required columns a row lacks: a column's name, ``both`` for two, NULL for none."""
    missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    if len(columns) == 2:
        first, second = columns
        return (
            F.when(F.col(first).isNull() & F.col(second).isNull(), F.lit("both"))
            .when(F.col(first).isNull(), F.lit(first))
            .when(F.col(second).isNull(), F.lit(second))
        )
    return F.nullif(F.concat_ws(",", *missing), F.lit(""))


def dedupe(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per key, the smallest by ``order`` (ascending, NULLs last)."""
    return smallest_per_key(df, keys, order, carry)


def rewrite_columns(df: DataFrame, expressions: dict[str, Column]) -> DataFrame:
    """Replaces columns by expressions, keeping their names and positions."""
    return df.withColumns(expressions)


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip U+0020 at both ends of ``columns`` and turn blanks into NULL, in place."""
    return rewrite_columns(df, {c: silver_text(c) for c in columns})


def curate(bronze: DataFrame, spec: TableSpec = BREWERIES, by: Sequence[str] = ()) -> DataFrame:
    """Silver rows of ``bronze``: required columns present, one row per key, text trimmed.

    ``by`` adds grouping columns in front of the key, to curate many
    independent batches (one per run, say) in a single pass.
    """
    kept = require(bronze.select(*by, *spec.columns), spec.required)
    survivors = dedupe(kept, [*by, *spec.keys], spec.order_columns)
    return trim_columns(survivors, spec.trimmed).select(*by, *spec.columns)


def curated_without_filter(bronze: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """One record per key, chosen by the silver rule, with no filter and no trim."""
    return dedupe(bronze.select(*spec.columns), spec.keys, spec.order_columns).select(*spec.columns)
