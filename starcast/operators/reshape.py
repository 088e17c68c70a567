"""Helpers for unions and for small reports computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union `dfs`, keeping duplicates, with the name of each row's source in `label_col`."""
    labelled = (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    return reduce(DataFrame.unionByName, labelled)


def sum_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group by `keys` and sum every other column."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(keys).agg(*sums)


def merge_totals(
    totals: DataFrame, increments: DataFrame, keys: list[str]
) -> DataFrame:
    """Merge two tables of counts and sums by adding up every non-key column per key."""
    return sum_by(totals.unionByName(increments), keys)


def struct_of(**fields: Any) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def array_of(expressions: Iterable[str]) -> Column:
    """Build an array from SQL expressions, which is much faster than from many Column objects."""
    return expr(f"array({', '.join(expressions)})")


def summary_rows(df: DataFrame, rows: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, all computed in a single pass over `df`."""
    return df.agg(array(*rows).alias("rows")).select(inline("rows"))


def ranked_summary_rows(
    df: DataFrame, rows: Iterable[tuple[Column, Column]]
) -> DataFrame:
    """Like `summary_rows` for (score, struct) pairs, adding a 1-based `rank` by ascending score.

    Null scores rank last, and ties are broken by the sort order of the struct's fields.
    """
    entries = [
        struct_of(unscored=score.isNull(), score=score, row=row) for score, row in rows
    ]
    ordered = df.agg(sort_array(array(*entries)).alias("entries"))
    return ordered.select(posexplode("entries")).select(
        "col.row.*", (col("pos") + 1).alias("rank")
    )
