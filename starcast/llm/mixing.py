"""Mix sources to target weights using cube-method balanced sampling (Deville and Tillé, 2004).

A source's target sets the expected number of copies of each of its documents. The integer part is
always included, and the fractional part is an inclusion probability. These probabilities follow a
random walk that preserves the expected word and document counts, until all but two per source are
0 or 1. A source therefore misses its target by at most half a document, whereas the error of
independent sampling would be about the square root of the document count.
"""

from __future__ import annotations

import math
import random
from collections import deque
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starcast.llm.documents import (
    document_key,
    apply_copy_plan,
    text_or_empty,
    word_count,
)
from starcast.operators import arrays
from starcast.operators.joins import lookup
from starcast.operators.ranking import add_row_number
from starcast.operators.sampling import add_row_id
from starcast.sources.scratch import materialise, materialise_with_aggregates

# A probability within this tolerance of 0 or 1 is treated as decided.
TOLERANCE = 1e-9
# If one document makes up much of its source, the landing error can exceed this fraction of the
# target. The source is then resampled, up to FLIGHTS attempts in total, keeping the closest result.
ACCEPTED_MISS, FLIGHTS = 0.002, 20


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code-point order, nulls last."""
    sources = materialise(docs.select("source").distinct())
    ranked = add_row_number(sources, [asc_nulls_last("source")], "rank")
    cycle_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select("source", get(lit(list(cycle)), cycle_index).alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    block_rows: int = 5_000,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    `weights` has one `weight` per `source`. Null is treated as a regular source, and unlisted
    sources have zero weight. The total target is `budget` times the corpus word count. Each source
    is capped at `max_epochs` epochs, and any shortfall is redistributed to the others by weight.

    Returns one row per row of `docs`, including duplicates, with `key`, `doc_id`, `source`, `size`
    in words (0 for null text), `source_size`, the source's `target` and `copies`. A source with no
    words gets no copies. The result depends on `seed` but not on row order or partitioning. Each
    task holds at most about `block_rows` documents of a source, even if all rows are duplicates.
    Texts are never truncated. Other columns are ignored, and empty input produces an empty
    result.
    """
    if block_rows < 8:
        raise ValueError("a block must hold at least 8 rows")
    source_key = struct("source").alias("origin")
    size = word_count(text_or_empty())
    doc_sizes = add_row_id(
        docs.select(document_key("source"), source_key, size.alias("size"))
    )
    source_stats = (
        doc_sizes.groupBy("origin")
        .agg(count("*").alias("rows"), F.sum("size").alias("source_size"))
        .join(
            weights.select(source_key, col("weight").cast("double")), "origin", "left"
        )
        .fillna({"weight": 0.0})
    )
    targets = _allocate_targets(source_stats, budget, max_epochs)

    epochs = least(
        coalesce(try_divide("target", "source_size"), lit(0)), lit(max_epochs)
    )
    pending = lookup(
        doc_sizes, targets, "origin", frequency=targets.select("origin", "rows")
    ).select(
        "key",
        "origin.source",
        "size",
        "source_size",
        "target",
        floor(epochs).alias("whole"),
        (epochs - floor(epochs)).alias("chance"),
        xxhash64(lit(seed), "row_id").alias("ticket"),
        ceil(col("rows") / block_rows).alias("blocks"),
    )
    copies = (col("whole") + col("chance")).cast("long").alias("copies")
    sampled = _sample_in_blocks(pending, block_rows)
    return sampled.select(
        "key", "key.doc_id", "source", "size", "source_size", "target", copies
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **plan_options) -> DataFrame:
    """Drop, keep or repeat each row of `docs` according to `plan_mix`."""
    grouped_by_key = plan_mix(docs, weights, **plan_options).groupBy("key")
    plan = grouped_by_key.agg(count("*").alias("rows"), F.sum("copies").alias("copies"))
    return apply_copy_plan(docs, document_key("source"), plan, few_changes=False)


def run_flight_phase(
    sizes: list[int], probs: list[float], rng: random.Random
) -> list[int]:
    """Run the flight phase, updating `probs` in place, and return at most two undecided indices.

    Each step moves three probabilities along a null vector of the two constraints until one reaches
    0 or 1, choosing the direction at random so that each expectation is preserved. `sizes` must be
    in descending order: grouping the two largest with the smallest decides long documents first
    and leaves short ones for the landing phase.
    """
    undecided = deque(i for i, prob in enumerate(probs) if _is_undecided(prob))
    while len(undecided) > 2:
        indices = first, second, last = (
            undecided.popleft(),
            undecided.popleft(),
            undecided.pop(),
        )
        a, b, c = sizes[first], sizes[second], sizes[last]
        direction = (b - c, c - a, a - b) if a != c else (1, -1, 0)
        components = [(i, coeff) for i, coeff in zip(indices, direction) if coeff]
        max_forward = min(((coeff > 0) - probs[i]) / coeff for i, coeff in components)
        max_backward = min((probs[i] - (coeff < 0)) / coeff for i, coeff in components)
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for i, coeff in components:
            probs[i] += step * coeff
        undecided.extendleft(i for i in (second, first) if _is_undecided(probs[i]))
        if _is_undecided(probs[last]):
            undecided.append(last)
    return list(undecided)


def run_landing_phase(sizes: np.ndarray, probs: np.ndarray) -> tuple[int, ...]:
    """Round `probs` to 0 or 1, minimising the word count error, then the document count error."""

    def rounding_error(rounding: tuple[int, ...]) -> tuple[float, float]:
        delta = rounding - probs
        return round(abs(delta @ sizes), 6), abs(delta.sum())

    return min(product((0, 1), repeat=len(sizes)), key=rounding_error)


def _is_undecided(prob: float) -> bool:
    return TOLERANCE < prob < 1 - TOLERANCE


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise words per unit weight until no more sources hit the cap."""
    sources, totals = materialise_with_aggregates(sources, words=F.sum("source_size"))
    word_budget = budget * (totals["words"] or 0)
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while words_per_weight < math.inf:
        is_capped = weight * words_per_weight > capacity
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else math.inf
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = when(weight > 0, least(weight * words_per_weight, capacity)).otherwise(0.0)
    return sources.withColumn("target", target)


def _sample_in_blocks(pending: DataFrame, block_rows: int) -> DataFrame:
    """Sample each source in blocks, regrouping undecided rows into fewer blocks until none remain."""
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    decided_dfs = []
    while True:
        bucketed = pending.withColumn(
            "block", pmod(xxhash64("ticket", "blocks"), "blocks")
        )
        sampled = bucketed.groupBy("source", "block").applyInArrow(
            _fly_block, bucketed.schema.toNullable()
        )
        sampled, undecided_stats = materialise_with_aggregates(
            sampled, rows=count_if(is_undecided)
        )
        decided_dfs.append(sampled.filter(~is_undecided))
        if not undecided_stats["rows"]:
            return reduce(DataFrame.unionByName, decided_dfs)
        next_num_blocks = ceil(2 * col("blocks") / block_rows)
        pending = sampled.filter(is_undecided).withColumn("blocks", next_num_blocks)


def _fly_block(block: pa.Table) -> pa.Table:
    """Run the flight phase on a block, then the landing phase if it is its source's only block."""
    block = block.sort_by(
        [(name, "descending") for name in ("size", "ticket", "chance")]
    )
    num_blocks, row_hash, target = (
        block[name][0].as_py() for name in ("blocks", "ticket", "target")
    )
    sizes = arrays.values(block["size"])
    initial_probs = arrays.values(block["chance"])
    rng = random.Random(f"{num_blocks} {row_hash}")
    probs_by_error = {}
    for _ in range(FLIGHTS):
        flight_probs = initial_probs.tolist()
        undecided = run_flight_phase(sizes.tolist(), flight_probs, rng)
        probs = np.round(flight_probs)
        undecided_probs = np.take(flight_probs, undecided)
        probs[undecided] = (
            run_landing_phase(sizes[undecided], undecided_probs)
            if num_blocks == 1
            else undecided_probs
        )
        probs_by_error[abs((probs - initial_probs) @ sizes)] = probs
        if min(probs_by_error) <= ACCEPTED_MISS * target:
            break
    best_probs = pa.array(probs_by_error[min(probs_by_error)])
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", best_probs
    )
