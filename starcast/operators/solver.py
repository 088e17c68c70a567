"""Distributed solver for linear systems with one DataFrame row per unknown."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from starcast.sources.scratch import (
    IterationScratch,
    materialise,
    materialise_with_aggregates,
)

# Rounding error limits the relative accuracy of an equation that sums many terms to this value.
ROUNDING_FLOOR = 1e-11

MAX_STEPS = 500


def conjugate_gradient(
    system: DataFrame,
    key: str,
    coupling: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Solve (D - C) x = b for a symmetric positive definite D - C, adding `x` to `system`.

    `system` has one row per unknown: `key`, `diagonal` (D) and `target` (b). `coupling` multiplies
    C by a vector given as rows of `key` and `value`. The solver uses D as the preconditioner and
    converges when no absolute residual exceeds `tolerance`.

    All vectors stay distributed. Each iteration checkpoints its state and releases the previous
    one, so lineage and disk usage stay bounded and executor loss costs at most one iteration.
    """
    r, p, q, diagonal = map(col, ("residual", "direction", "product", "diagonal"))
    state = materialise(system).withColumns(
        {"x": lit(0.0), "residual": col("target"), "direction": lit(0.0)}
    )
    prev_rho = float("inf")
    scratch = IterationScratch(system.sparkSession)
    for _ in range(max_steps + 1):
        rho, max_residual = state.agg(
            F.sum(r * r / diagonal), F.max(F.abs(r) - ROUNDING_FLOOR * diagonal)
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state.select(*system.columns, "x")

        state = state.withColumn("direction", r / diagonal + rho / prev_rho * p)
        product = diagonal * p - zeroifnull("value")
        with scratch.next():
            coupled = coupling(state.select(key, p.alias("value")))
            state, stats = materialise_with_aggregates(
                state.join(coupled, key, "left")
                .withColumn("product", product)
                .drop("value"),
                curvature=F.sum(p * q),
            )
        alpha = rho / stats["curvature"]
        state = state.withColumns(
            {"x": col("x") + alpha * p, "residual": r - alpha * q}
        )
        prev_rho = rho
    raise ArithmeticError(f"no solution within {tolerance} after {max_steps} steps")
