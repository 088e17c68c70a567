"""Document keys, and helpers to filter or replicate documents by key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    min_by,
    regexp_count,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from starcast.operators.joins import fits_broadcast, lookup, prefilter_by_hash
from starcast.session import shuffle_partitions
from starcast.sources.scratch import materialise_with_aggregates

# A row with more copies than this is split across multiple tasks.
COPIES_PER_RUN = 10_000


def text_or_empty(column: str = "text") -> Column:
    """Return `column` as a string, with nulls replaced by the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the tokens in `text`, delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def document_key(*extra_columns: str) -> Column:
    """Build `key`, a compact document identifier that avoids shuffling the text.

    It contains `doc_id` and a hash of the text and `extra_columns`, so rows with a null or
    duplicate id can still be distinguished. It is never null, and sorts by id with nulls last.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty(), *extra_columns).alias("digest"),
    ).alias("key")


def apply_copy_plan(
    docs: DataFrame, key: Column, plan: DataFrame, few_changes: bool
) -> DataFrame:
    """Drop or replicate documents according to `plan`, preserving the columns of `docs`.

    `plan` has at most one row per `key`: `rows` is the number of rows in `docs` with that key, and
    `copies` is the total number to output. Documents not in the plan pass through. With
    `few_changes`, the texts are scanned twice if that avoids shuffling the unchanged documents.
    """
    remainder = col("copies") % col("rows")
    changes, stats = materialise_with_aggregates(
        plan.filter("rows != 1 OR copies != 1"), uneven=count_if(remainder > 0)
    )
    keyed_docs, parts = docs.select(key, struct("*").alias("row")), []
    if few_changes and not fits_broadcast(changes):
        unchanged, keyed_docs = (
            prefilter_by_hash(keyed_docs, changes, xxhash64("key"), how)
            for how in ("anti", "semi")
        )
        parts.append(unchanged.select("row", lit(1).alias("times")))
    joined = lookup(keyed_docs, changes, "key", frequency=changes.select("key", "rows"))
    parts.append(
        joined.select("row", expr("coalesce(copies DIV rows, 1)").alias("times"))
    )
    if stats["uneven"]:
        remainder_groups = joined.filter(remainder > 0).groupBy(
            "key", remainder.alias("times")
        )
        remainder_rows = remainder_groups.agg(
            min_by("row", xxhash64(to_json("row"))).alias("row")
        )
        parts.append(_split_copy_counts(remainder_rows))
    repeats = explode(array_repeat(lit(0), col("times").cast("int")))
    return reduce(DataFrame.unionByName, parts).select("row", repeats).select("row.*")


def _split_copy_counts(df: DataFrame) -> DataFrame:
    """Split each `row`'s copy count (`times`) into bounded chunks and spread them across tasks."""
    remaining = explode(sequence("times", lit(1), lit(-COPIES_PER_RUN)))
    chunks = df.withColumn("left", remaining)
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), "key", "left"
    )
    return repartitioned.select(
        "row", least("left", lit(COPIES_PER_RUN)).alias("times")
    )
