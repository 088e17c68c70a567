"""Cross-validation and yearly backtesting of the baseline model.

Ratings are assigned to splits (the `part` column), and each split is scored by a baseline fitted
on other splits. All fits run in a single query plan, keyed by their test split (`predicted`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sqrt,
    try_divide,
    when,
    year,
    zeroifnull,
)

from starcast.evaluation.tuning import BASELINE_GRID
from starcast.functions.numbers import shrunk_mean
from starcast.functions.ratings import filter_valid_ratings, rating_date
from starcast.models.baseline import DEFAULT_PENALTY, penalty_column_name
from starcast.operators.blocks import USER_BLOCK_KEYS, BlockedRows, find_routes
from starcast.operators.reshape import struct_of
from starcast.sources.scratch import materialise, materialise_all
from starcast.sources.tables import PAIR_KEYS


def cross_validate(
    ratings: DataFrame, grid: Sequence[float] = BASELINE_GRID, folds: int = 5
) -> DataFrame:
    """Return counts, `rmse`, `cv_rmse` (mean across folds) and `is_best` per `lam` and `fold`.

    The fold is (user_id + movie_id) modulo `folds`, so duplicate user-movie pairs cannot leak
    across folds.
    """
    modulus = lit(folds)
    fold = (pmod("user_id", modulus) + pmod("movie_id", modulus)) % folds
    scores = _score_splits(
        filter_valid_ratings(ratings).withColumn("part", fold.cast("int")),
        grid,
        range(folds),
    )
    rank_window = Window.partitionBy("fold").orderBy(asc_nulls_last("cv_rmse"), "lam")
    return (
        scores.select(
            "lam", col("predicted").alias("fold"), "n_scored", "n_unscored", "rmse"
        )
        .withColumn("cv_rmse", avg("rmse").over(Window.partitionBy("lam")))
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def backtest_by_year(ratings: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Score each year after the first using only earlier years, ignoring undated ratings."""
    dated_ratings = (
        filter_valid_ratings(ratings)
        .withColumn("part", year(rating_date()))
        .dropna(subset="part")
    )
    return (
        _score_splits(dated_ratings, [penalty])
        .filter(col("n_train") > 0)
        .select(
            col("predicted").alias("year"), "n_train", "n_scored", "n_unscored", "rmse"
        )
    )


def _score_splits(
    rows: DataFrame, grid: Sequence[float], folds: Sequence[int] = ()
) -> DataFrame:
    """Return `n_train`, `n_scored`, `n_unscored` and `rmse` per test split (`predicted`) and `lam`.

    With `folds`, every fold, even an empty one, is scored by a fit on all the others. Otherwise,
    each split is scored by a fit on the earlier splits. There may be thousands of splits, for
    example when splitting by calendar year.
    """
    movie_split_stats = materialise(
        rows.groupBy("movie_id", "part").agg(
            count("*").alias("n"), F.sum("rating").alias("sum")
        )
    )
    with BlockedRows(rows.select(*PAIR_KEYS, "rating", "part"), "user_id") as blocks:
        return materialise(_score_user_blocks(blocks, movie_split_stats, grid, folds))


def _collect_user_splits(rows: DataFrame) -> DataFrame:
    user_splits = rows.select(*USER_BLOCK_KEYS, "part").distinct()
    return user_splits.groupBy(USER_BLOCK_KEYS).agg(collect_list("part").alias("parts"))


def _score_user_blocks(
    blocks: BlockedRows,
    movie_split_stats: DataFrame,
    grid: Sequence[float],
    folds: Sequence[int],
) -> DataFrame:
    """Score all splits, replicating each rating per fit that needs it, only within its user block."""
    split = col("part")
    test_split = col("predicted")
    is_training = split != test_split if folds else split < test_split
    # A user's effect is only needed for fits whose test split contains one of their ratings.
    fit_ratings = (
        blocks.with_summary(blocks.attach(), _collect_user_splits)
        .withColumn("predicted", explode("parts"))
        .withColumn("is_test", split == test_split)
        .filter(col("is_test") | is_training)
    )

    def compute_training_totals(
        stats: DataFrame, targets: DataFrame, partition_key: Column
    ) -> DataFrame:
        """Compute the training `n` and `sum` from running totals, for the splits in `targets` only."""
        keyed_stats = stats.withColumnRenamed("part", "predicted")
        window = Window.partitionBy(partition_key).orderBy("predicted")
        frames = [window.rangeBetween(Window.unboundedPreceding, -1)]
        if folds:
            frames.append(window.rangeBetween(1, Window.unboundedFollowing))
        totals = {
            c: sum(zeroifnull(F.sum(c).over(frame)) for frame in frames)
            for c in ("n", "sum")
        }
        combined = targets.unionByName(keyed_stats, allowMissingColumns=True)
        return combined.withColumns(totals).dropna(subset="count")

    split_stats = movie_split_stats.groupBy("part").agg(
        F.sum("n").alias("n"), F.sum("sum").alias("sum")
    )
    join_keys = ["movie_id", "predicted"]
    routes = None
    if folds:
        exploded_folds = explode(lit(list(folds))).alias("predicted")
        test_splits = fit_ratings.sparkSession.range(1, numPartitions=1).select(
            exploded_folds
        )
        movie_counts = movie_split_stats.groupBy("movie_id").agg(
            F.sum("n").alias("count")
        )
        movie_targets = movie_counts.select("movie_id", exploded_folds, "count")
    else:
        test_splits = split_stats.select(split.alias("predicted"))
        routes = find_routes(fit_ratings, join_keys)
        movie_targets = routes[0].groupBy(join_keys).count()
    fit_stats = compute_training_totals(
        split_stats, test_splits.withColumn("count", lit(1)), isnull("predicted")
    )
    fit_stats, movie_fit_stats = materialise_all(
        fit_stats.select(
            "predicted", col("n").alias("n_train"), try_divide("sum", "n").alias("mu")
        ),
        compute_training_totals(movie_split_stats, movie_targets, col("movie_id")),
    )
    known_movie_stats = movie_fit_stats.filter("n > 0").drop("count")
    fit_ratings = blocks.lookup(fit_ratings, known_movie_stats, join_keys, known=routes)
    fit_ratings = fit_ratings.join(broadcast(fit_stats), "predicted", "left")
    user_errors = blocks.per_key(
        fit_ratings, lambda df: _aggregate_user_errors(df, grid)
    )
    return _aggregate_split_errors(
        user_errors.unionByName(fit_stats, allowMissingColumns=True), grid
    )


def _aggregate_user_errors(roles: DataFrame, grid: Sequence[float]) -> DataFrame:
    """Compute `n_test`, `n_scored` and each penalty's sum of squared errors per user and fit."""
    is_training = ~col("is_test")
    is_scored = col("is_test") & isnotnull("n")
    has_user_effect = bool_or(is_training)
    sse_columns = [
        when(has_user_effect, _sum_squared_error(is_training, is_scored, p)).alias(
            penalty_column_name("sse", p)
        )
        for p in grid
    ]
    return roles.groupBy(*USER_BLOCK_KEYS, "predicted").agg(
        count_if("is_test").alias("n_test"),
        when(has_user_effect, count_if(is_scored)).alias("n_scored"),
        *sse_columns,
    )


def _aggregate_split_errors(user_errors: DataFrame, grid: Sequence[float]) -> DataFrame:
    n_scored = zeroifnull(F.sum("n_scored"))
    curve = [
        struct_of(
            lam=float(p),
            rmse=sqrt(try_divide(F.sum(penalty_column_name("sse", p)), n_scored)),
        )
        for p in grid
    ]
    split_metrics = user_errors.groupBy("predicted").agg(
        zeroifnull(F.max("n_train")).alias("n_train"),
        n_scored.alias("n_scored"),
        (zeroifnull(F.sum("n_test")) - n_scored).alias("n_unscored"),
        array(*curve).alias("curve"),
    )
    return split_metrics.select(
        "predicted", "n_train", "n_scored", "n_unscored", inline("curve")
    )


def _sum_squared_error(
    is_training: Column, is_scored: Column, penalty: float
) -> Column:
    """Build an aggregate that fits a user's effect and sums their squared test errors in one pass.

    The SSE decomposes into the sum of squares around the mean test residual, plus n times the
    squared difference between that mean and the user effect. This avoids joining user effects
    back to the test rows.
    """
    mu, movie_n = col("mu"), col("n")
    residual = (
        col("rating") - mu - shrunk_mean(col("sum") - movie_n * mu, movie_n, penalty)
    )
    b_u = try_divide(
        F.sum(when(is_training, residual)), count_if(is_training) + penalty
    )
    test_residual = when(is_scored, residual)
    n = count_if(is_scored)
    mean = try_divide(F.sum(test_residual), n)
    centered_sum_squares = greatest(
        F.sum(test_residual * test_residual) - n * mean * mean, lit(0.0)
    )
    return centered_sum_squares + n * (mean - b_u) * (mean - b_u)
