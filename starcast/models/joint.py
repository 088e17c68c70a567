"""Ridge regression that fits movie, user and genre effects jointly instead of sequentially.

Given the user effects, the optimal movie (and genre) effects have a closed form. Substituting it
leaves a linear system in the user effects alone, which conjugate gradient solves in a few
iterations.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from starcast.functions.genres import parse_model_genres
from starcast.functions.numbers import shrunk_mean
from starcast.models.baseline import DEFAULT_PENALTY, mean_column
from starcast.models.cells import mean_rating_per_pair
from starcast.models.saved import SavedModel
from starcast.operators.blocks import USER_BLOCK_KEYS, BlockedRows
from starcast.operators.joins import IterativeJoiner, lookup
from starcast.operators.solver import MAX_STEPS, ROUNDING_FLOOR, conjugate_gradient
from starcast.sources.scratch import (
    COMPACT_WRITE_OPTIONS,
    IterationScratch,
    materialise,
    materialise_with_aggregates,
)
from starcast.sources.tables import PAIR_KEYS

# Up to this many genres, the normal equations are collected and solved as a dense matrix.
MAX_DENSE_GENRES = 1000
# Above this rating weight, catastrophic cancellation makes the sums too imprecise.
MAX_WEIGHT = 1e4


def fit_joint_model(
    ratings: DataFrame,
    movies: DataFrame | None = None,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = 1e-3,
    max_dense_genres: int = MAX_DENSE_GENRES,
) -> SavedModel:
    """Fit a ridge regression of the mean-centred ratings on movies and users.

    If the `movies` catalogue is given, genres are regressors too, and each movie's `b_i` includes
    its genre effects. `tolerance` is the approximate bound on the relative error of the mean plus
    any effect. The ratings are scanned once; each iteration joins vectors to the weighted
    user-movie pairs.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the effects are not unique")
    n = F.sum("repeats")
    weighted_mean = try_divide(_weighted_sum("value"), n)
    pair_means, metrics = materialise_with_aggregates(
        mean_rating_per_pair(ratings), COMPACT_WRITE_OPTIONS, mean=weighted_mean
    )
    mean = mean_column(metrics["mean"])
    rows = pair_means.select(
        *PAIR_KEYS, "repeats", (col("value") - mean).alias("centred")
    )
    if movies is None:
        movie_solver = _MovieRidge(penalty)
    else:
        movie_solver = _MovieAndGenreRidge(penalty, rows, movies, max_dense_genres)

    def aggregate_per_user(effects: DataFrame, *agg_exprs: Column) -> DataFrame:
        joined = blocks.attach(movie_id=effects.select("movie_id", "b_i"))
        return blocks.per_key(
            joined, lambda pairs: pairs.groupBy(USER_BLOCK_KEYS).agg(*agg_exprs)
        )

    def apply_movie_coupling(user_values: DataFrame) -> DataFrame:
        effects = movie_solver.fit(_sums_per_movie(blocks.attach(user_id=user_values)))
        return aggregate_per_user(effects, _weighted_sum("b_i").alias("value"))

    def solve_with_user_state(residual_tolerance: float) -> DataFrame:
        target = (_weighted_sum("centred") - _weighted_sum("b_i")).alias("target")
        system = aggregate_per_user(initial_effects, n.alias("n"), target)
        system = system.withColumn("diagonal", col("n") + float(penalty))
        solution = conjugate_gradient(
            system, "user_id", apply_movie_coupling, residual_tolerance
        )
        return solution.select("user_id", "n", col("x").alias("b_u"))

    def solve(abs_tolerance: float) -> SavedModel:
        users = _solve_user_effects_by_movie(
            blocks, movie_solver, initial_effects, abs_tolerance * penalty
        )
        if users is None:
            users = solve_with_user_state(abs_tolerance * penalty)
        residuals = blocks.attach(user_id=users.drop("n")).withColumn(
            "value", expr("centred - b_u")
        )
        effects = movie_solver.fit(_sums_per_movie(residuals)).drop("total")
        return SavedModel(metrics["mean"], float(penalty), effects, users)

    initial_effects = movie_solver.fit(
        _sums_per_movie(rows.withColumnRenamed("centred", "value"))
    )
    with BlockedRows(rows, "user_id", stretch=3) as blocks:
        # The absolute error also bounds the relative error, unless a value's magnitude is below 1.
        model = solve(tolerance)
        effects = model.movies.select("b_i").union(model.users.select("b_u"))
        min_magnitude = effects.agg(F.min(F.abs(mean + col("b_i")))).first()[0]
        return (
            model
            if min_magnitude is None or min_magnitude >= 1
            else solve(tolerance * min_magnitude / 2)
        )


def _solve_user_effects_by_movie(
    blocks: BlockedRows,
    movie_solver: _MovieRidge | _MovieAndGenreRidge,
    initial_effects: DataFrame,
    tolerance: float,
) -> DataFrame | None:
    """Compute each user's `n` and `b_u` by conjugate gradient, without per-user state.

    The iterations are those of `conjugate_gradient`. In each of its vectors, a user's entry is a
    sum over their ratings of the rating times a shared weight, plus a per-movie term. The weights
    and per-movie terms are therefore the only state, and users are aggregated within their blocks.

    Returns None if the solver does not converge or these sums would lose too much precision, for
    example when small groups of users repeatedly rate movies that nobody else has rated.
    """
    n, total = F.sum("repeats"), _weighted_sum("term")
    diagonal = n + float(movie_solver.penalty)
    user_aggs = (
        (total / diagonal).alias("value"),
        (total * total / diagonal / n).alias("energy"),
        (F.abs(total) - ROUNDING_FLOOR * diagonal).alias("miss"),
    )
    weights = {"x": 0.0, "residual": 1.0, "direction": 0.0}
    x, r, p, q = map(col, ("x", "residual", "direction", "product"))
    state = initial_effects.selectExpr(
        "movie_id", "0d AS x", "-b_i AS residual", "0d AS direction", "0d AS product"
    )

    def compute_terms(vector_col: str) -> DataFrame:
        rows = blocks.attach(movie_id=state.select("movie_id", vector_col))
        return rows.withColumn(
            "term", weights[vector_col] * col("centred") + zeroifnull(vector_col)
        )

    prev_energy = float("inf")
    curvature = 0.0
    scratch = IterationScratch(state.sparkSession)
    for _ in range(MAX_STEPS + 1):
        with scratch.next():
            rows = blocks.with_summary(
                compute_terms("residual"),
                lambda df: df.groupBy(USER_BLOCK_KEYS).agg(*user_aggs),
                onto=blocks.attach(),
            )
            sums, energy, max_residual = _aggregate_residuals(rows)
            if max_residual is None or max_residual <= tolerance:
                effect_aggs = n.alias("n"), (total / diagonal).alias("b_u")
                users = blocks.per_key(
                    compute_terms("x"),
                    lambda df: df.groupBy(USER_BLOCK_KEYS).agg(*effect_aggs),
                )
                return materialise(users)
            beta = energy / prev_energy
            direction_updates = {
                "direction": r + beta * p,
                "product": r - col("b_i") + beta * q,
            }
            state, metrics = materialise_with_aggregates(
                state.join(movie_solver.fit(sums), "movie_id")
                .withColumns(direction_updates)
                .select(*state.columns, expr("total * b_i AS absorbed")),
                absorbed=zeroifnull(F.sum("absorbed")),
            )
        curvature = energy - metrics["absorbed"] - beta**2 * curvature
        if not curvature > 0:
            return None
        step_size = energy / curvature
        prev_energy = energy
        weights["direction"] = weights["residual"] + beta * weights["direction"]
        weights["x"] += step_size * weights["direction"]
        weights["residual"] -= step_size * weights["direction"]
        if abs(weights["x"]) > MAX_WEIGHT:
            return None
        state = state.withColumns(
            {"x": x + step_size * p, "residual": r - step_size * q}
        ).drop("absorbed")
    return None


def _aggregate_residuals(
    rows: DataFrame,
) -> tuple[DataFrame, float | None, float | None]:
    """Compute per-movie sums of `value`, the total `energy` and the maximum `miss` in one pass."""
    is_overall = col("is_overall")
    sums, metrics = materialise_with_aggregates(
        rows.withColumn("is_overall", explode(lit([False, True])))
        .withColumns({name: when(is_overall, col(name)) for name in ("energy", "miss")})
        .groupBy(when(~is_overall, col("movie_id")).alias("movie_id"))
        .agg(
            F.sum("repeats").alias("n"),
            _weighted_sum("value").alias("total"),
            _weighted_sum("energy").alias("energy"),
            F.max("miss").alias("miss"),
        ),
        energy=F.sum("energy"),
        miss=F.max("miss"),
    )
    return (
        sums.dropna(subset="movie_id").drop("energy", "miss"),
        metrics["energy"],
        metrics["miss"],
    )


def _weighted_sum(column: str) -> Column:
    return F.sum(col(column) * col("repeats"))


def _sums_per_movie(rows: DataFrame) -> DataFrame:
    agg_exprs = F.sum("repeats").alias("n"), _weighted_sum("value").alias("total")
    return materialise(rows.groupBy("movie_id").agg(*agg_exprs))


class _MovieRidge:
    """Exact ridge regression of a value on movies, from materialised per-movie `n` and `total`."""

    def __init__(self, penalty: float):
        self.penalty = penalty

    def fit(self, sums: DataFrame) -> DataFrame:
        effect = shrunk_mean(col("total"), col("n"), self.penalty)
        return sums.select("movie_id", "n", "total", effect.alias("b_i"))


class _MovieAndGenreRidge:
    """Exact ridge regression of `value` on movies and their genres.

    Each movie effect is shrunk towards the sum of its genre effects instead of towards zero. The
    genre effects solve (I + G' W G) beta = G' m, where G is the movie-genre indicator matrix, W
    holds n / (n + penalty), and m holds the movies' shrunk means.
    """

    def __init__(
        self, penalty: float, rows: DataFrame, movies: DataFrame, max_dense_genres: int
    ):
        self.penalty = penalty
        self.catalogue = movies.select(
            "movie_id", parse_model_genres().alias("genre_list")
        )
        weight = shrunk_mean(col("count"), col("count"), penalty)
        self.gram, metrics = materialise_with_aggregates(
            rows.groupBy("movie_id")
            .agg(F.sum("repeats").alias("count"))
            .join(self.catalogue, "movie_id")
            .groupBy("genre_list")
            .agg(F.sum(weight).alias("weight"))
            .withColumn("genre", explode("genre_list"))
            .withColumn("other", explode("genre_list"))
            .groupBy("genre", "other")
            .agg(F.sum("weight").alias("weight")),
            n_genres=count_if(col("genre") == col("other")),
        )
        self.dense = None
        if metrics["n_genres"] <= max_dense_genres:
            entries = self.gram.toArrow().to_pandas()
            self.dense = entries.pivot(
                index="genre", columns="other", values="weight"
            ).fillna(0)

    def fit(self, sums: DataFrame) -> DataFrame:
        n, total = col("n"), col("total")
        sums = materialise(sums.join(self.catalogue, "movie_id", "left"))
        movie_genres = sums.withColumn("genre", explode("genre_list"))
        targets = movie_genres.groupBy("genre").agg(
            F.sum(shrunk_mean(total, n, self.penalty)).alias("target")
        )
        if self.dense is not None:
            beta = from_json(
                lit(json.dumps(self._solve_dense(targets))), "map<string,double>"
            )
            prior = aggregate(
                "genre_list", lit(0.0), lambda acc, genre: acc + beta[genre]
            )
        else:
            effects = lookup(movie_genres, self._solve_distributed(targets), "genre")
            priors = effects.groupBy("movie_id").agg(F.sum("x").alias("prior"))
            sums = materialise(sums.join(priors, "movie_id", "left"))
            prior = col("prior")
        effect = shrunk_mean(total + self.penalty * zeroifnull(prior), n, self.penalty)
        return sums.select("movie_id", "n", "total", effect.alias("b_i"))

    def _solve_dense(self, targets: DataFrame) -> dict[str, float]:
        genres = list(self.dense.index)
        target_by_genre = dict(targets.collect())
        normal_matrix = self.dense.to_numpy(float) + np.eye(len(genres))
        beta = np.linalg.solve(
            normal_matrix, [target_by_genre[genre] for genre in genres]
        )
        return dict(zip(genres, beta.tolist()))

    def _solve_distributed(self, targets: DataFrame) -> DataFrame:
        on_diagonal = col("genre") == col("other")
        diagonal = self.gram.where(on_diagonal).select(
            "genre", (col("weight") + 1).alias("diagonal")
        )

        def apply_genre_coupling(vector: DataFrame) -> DataFrame:
            terms = joiner.lookup(vector, "genre")
            product = -F.sum(col("weight") * col("value"))
            return terms.groupBy(col("other").alias("genre")).agg(
                product.alias("value")
            )

        with IterativeJoiner(self.gram.where(~on_diagonal)) as joiner:
            solution = conjugate_gradient(
                targets.join(diagonal, "genre"), "genre", apply_genre_coupling, 1e-8
            )
        return solution.select("genre", "x")
