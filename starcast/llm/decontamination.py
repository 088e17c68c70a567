"""Benchmark contamination detection using size-partitioned MinHash containment search.

A document contains an item if it has at least a given fraction of the item's distinct word
shingles. Fixed-length signatures cannot detect a short item in a long document, so both sides keep
their smallest shingle hashes (bottom-k MinHash), with k depending on their size:

- Items are partitioned by size, in powers of two. A partition's signature length is one more than
  the number of shingles its largest item may be missing, so a true match always collides.
- Each partition has an upper bound, the maximum hash in its signatures. A document's sketch is its
  hashes up to the bounds of the partitions whose items it is long enough to contain.
- An item shorter than a shingle becomes a single shingle of its own width, and each such width is
  a separate partition. Documents are shingled at every width that occurs among the items.

Candidate pairs with enough collisions are verified against the actual shingles, so the result is
exact. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    md5,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starcast.llm.documents import document_key, apply_copy_plan, text_or_empty
from starcast.operators.joins import fits_broadcast, lookup, prefilter_by_hash
from starcast.sources.scratch import materialise, materialise_all

# Unicode blocks of scripts without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F"
    r"\x{20000}-\x{3FFFF}"
)
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
# Listing a-z first is a fast path: most characters skip the remaining checks.
WORD_PATTERN = rf"[a-z[{WORD_CHARACTERS}&&[^{UNSPACED_SCRIPT_RANGES}]]]+|[{WORD_CHARACTERS}]\p{{M}}*"
# Shingles found in more items than this are boilerplate, used in signatures only as a last resort.
BOILERPLATE_ITEM_THRESHOLD = 8


def find_contamination(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return every (document, benchmark item) pair with a `containment` of at least `threshold`.

    The output has `key`, `doc_id`, `item_id`, `containment` and `rows`. Rows of `docs` with the same
    id and text are reported once, and `rows` is their count. Words are lower-cased runs of letters
    and digits, so matching ignores case, spacing and punctuation. In scripts without spaces, each
    character is a word. An item with fewer than `shingle_words` words must match in full, so
    exclude items such as a bare "yes", which many clean documents contain.

    Texts are never truncated. Null texts and texts without words match nothing, other columns are
    ignored, and the result is empty if either input is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    # Deduplicate items by their words so that each is searched only once.
    keyed_items = items.select(
        "item_id", md5(array_join(_tokenize_words(), " ")).alias("item"), "text"
    )
    distinct_items = keyed_items.dropDuplicates(["item"])
    item_widths = array(least(F.size("words"), lit(shingle_words)))
    item_shingles = _explode_shingles(
        distinct_items, "item", item_widths, shingle_words
    )
    item_shingles = materialise(
        item_shingles.select("item", "width", "shingle", "hash").distinct()
    )
    keyed_docs = docs.select(document_key(), "text")

    signatures = materialise(_compute_signatures(item_shingles, threshold))
    partitions = signatures.groupBy("width", "partition")
    bounds = partitions.agg(F.min("needed"), F.max(array_max("signature"))).collect()
    widths = sorted({bound.width for bound in bounds} or {shingle_words})
    candidates = materialise(
        _find_candidate_pairs(keyed_docs, signatures, bounds, widths)
    )
    verified = _count_shared_shingles(
        keyed_docs, candidates, item_shingles, widths
    ).filter(col("shared") >= _needed(col("size"), threshold))
    item_ids = materialise(keyed_items.select("item", "item_id").distinct())
    item_counts = candidates.groupBy("item").count()
    matches = lookup(
        verified, item_ids, "item", "inner", frequency=item_counts, spread_by=["key"]
    )
    containment = (col("shared") / col("size")).alias("containment")
    return matches.select("key", "key.doc_id", "item_id", containment, "rows")


def flag_leaks(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the maximum `containment` per row of `docs`.

    Both metrics are 0 for clean documents. See `find_contamination` for the matching rules and
    for `settings`.
    """
    per_document = find_contamination(docs, items, **settings).groupBy("key", "rows")
    aggregates = count("*").alias("n"), F.max("containment").alias("top")
    match_stats = materialise(per_document.agg(*aggregates))
    doc_keys = docs.select(document_key())
    key_counts = match_stats.select("key", "rows")
    return lookup(doc_keys, match_stats, "key", frequency=key_counts).select(
        "key.doc_id",
        col("n").isNotNull().alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        coalesce("top", lit(0.0)).alias("containment"),
    )


def drop_leaks(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` finds no match."""
    contaminated = (
        find_contamination(docs, items, **settings).select("key", "rows").distinct()
    )
    return apply_copy_plan(
        docs,
        document_key(),
        contaminated.withColumn("copies", lit(0)),
        few_changes=True,
    )


def _tokenize_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0)


def _needed(size: Column, threshold: float) -> Column:
    """Return the minimum number of shared shingles for an item of `size` shingles to match."""
    return greatest(ceil(size * threshold - 1e-9), lit(1))


def _explode_shingles(
    texts: DataFrame, key_column: str, widths: Column, max_width: int
) -> DataFrame:
    """Explode texts into one row per `shingle` at each of `widths`.

    Each row has the shingle's `width`, word offset (`place`) and `hash`, plus the text's
    `key_column` and its `length` in words.
    """
    length = F.size("words")
    position = col("place")
    width = col("width")
    words = [when(width > i, get("words", position + i)) for i in range(max_width)]
    return (
        texts.select(key_column, _tokenize_words().alias("words"))
        .withColumn("place", explode(when(length > 0, sequence(lit(0), length - 1))))
        .withColumn("width", explode(widths))
        .filter(position + width <= length)
        .select(
            key_column,
            length.alias("length"),
            "width",
            "place",
            concat_ws(" ", *words).alias("shingle"),
            xxhash64(*words).alias("hash"),
        )
    )


def _compute_signatures(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Compute each `item`'s `width`, `size`, `partition`, `signature` and required `collisions`."""
    hash_counts = item_shingles.groupBy("hash").count()
    boilerplate = materialise(
        hash_counts.filter(col("count") > BOILERPLATE_ITEM_THRESHOLD)
    )
    sort_key = struct(col("count").isNotNull().alias("is_template"), "hash")
    items = (
        lookup(item_shingles, boilerplate, "hash", frequency=boilerplate)
        .groupBy("item", "width")
        .agg(sort_array(collect_list(sort_key))["hash"].alias("hashes"))
    )
    size = F.size("hashes")
    partition = F.length(F.bin(size))
    max_size = F.pow(lit(2), partition) - 1
    signature_length = least(max_size - _needed(max_size, threshold) + 1, size).cast(
        "int"
    )
    return items.select(
        "item",
        "width",
        size.alias("size"),
        partition.alias("partition"),
        F.slice("hashes", 1, signature_length).alias("signature"),
        (signature_length - (size - _needed(size, threshold))).alias("collisions"),
        _needed(size, threshold).alias("needed"),
    )


def _find_candidate_pairs(
    docs: DataFrame, signatures: DataFrame, bounds: list[Row], widths: list[int]
) -> DataFrame:
    """Return the (`key`, `item`) pairs with enough hash collisions, with their `rows` and `size`."""
    in_sketch = lit(False)
    for width, _, min_length, max_hash in bounds:
        in_partition = (col("width") == width) & (col("length") >= min_length)
        in_sketch |= in_partition & (col("hash") <= max_hash)
    shingles = _explode_shingles(docs, "key", lit(widths), max(widths))
    sketches = shingles.filter(in_sketch).select("key", "hash", "place")

    postings = signatures.select(
        explode("signature").alias("hash"), "item", "size", "collisions"
    )
    # Duplicate rows collide at the same offsets, so they can be counted without another scan.
    return (
        _prefiltered_hash_join(sketches, materialise(postings), "inner")
        .groupBy("key", "item", "size", "collisions")
        .agg(F.size(collect_set("hash")).alias("hits"), F.max("count").alias("rows"))
        .filter("hits >= collisions")
        .select("key", "rows", "item", "size")
    )


def _count_shared_shingles(
    docs: DataFrame, candidates: DataFrame, item_shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Add `shared` to each candidate pair: the number of item shingles found in the document."""
    candidate_keys, item_hashes = materialise_all(
        candidates.select("key", "rows").distinct(),
        item_shingles.select("hash").distinct(),
    )
    if not fits_broadcast(candidate_keys):
        docs = prefilter_by_hash(docs, candidate_keys, xxhash64("key"), "semi")
    texts = lookup(
        docs, candidate_keys.select("key"), "key", "semi", frequency=candidate_keys
    )
    shingles = _explode_shingles(texts, "key", lit(widths), max(widths)).select(
        "key", "shingle", "hash"
    )
    doc_shingles = _prefiltered_hash_join(shingles, item_hashes, "semi").select(
        "key", "shingle"
    )
    shingles_by_item = item_shingles.select("item", "shingle")
    candidate_shingles = lookup(
        candidates, shingles_by_item, "item", "inner", spread_by=["key"]
    )
    shared = candidate_shingles.join(doc_shingles, ["key", "shingle"], "semi")
    return shared.groupBy(candidates.columns).agg(count("*").alias("shared"))


def _prefiltered_hash_join(
    shingles: DataFrame, index: DataFrame, how: str
) -> DataFrame:
    """Join on `hash` and return the distinct rows, each with its `count` of occurrences.

    If the join needs a shuffle, a fixed-size bitset first filters out hashes that cannot match,
    and duplicate rows are pre-aggregated.
    """

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(df.columns).count()

    if fits_broadcast(index):
        return count_occurrences(lookup(shingles, index, "hash", how))
    prefiltered = materialise(
        count_occurrences(prefilter_by_hash(shingles, index, col("hash"), "semi"))
    )
    return lookup(prefiltered, index, "hash", how, spread_by=["key"])
