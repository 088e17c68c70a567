"""Neighbourhood model with learned weights and implicit offsets (Koren, 2008).

Watching a movie is implicit feedback about a user, regardless of the rating. Each movie therefore
has two coefficients per neighbour: an offset for having watched it, and a weight on the user's
baseline residual for it. With the baseline fixed, movies are independent of each other, so each
is solved exactly by ridge regression rather than by gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from starcast.functions.numbers import dot_product
from starcast.functions.ratings import finite_rating
from starcast.models.baseline import DEFAULT_PENALTY, Baseline, fit_baseline
from starcast.models.opinions import sum_opinions
from starcast.operators.coratings import WorkLimits, top_partners
from starcast.operators.joins import lookup
from starcast.operators.reshape import array_of
from starcast.operators.ridge import ridge_per_key
from starcast.sources.scratch import materialise, materialise_with_aggregates
from starcast.sources.tables import PAIR_KEYS


@dataclass(frozen=True)
class ImplicitFeedback:
    """User-movie interactions and each movie's most co-viewed neighbours.

    `cells` has one row per watched pair with its mean baseline `residual` (0 if unrated).
    `neighbours` has up to `width` rows per `movie_id`, with a 1-based `rank` and `neighbour_id`.
    """

    cells: DataFrame
    neighbours: DataFrame
    width: int

    def evidence(self, pairs: DataFrame) -> DataFrame:
        """Build features for the distinct `pairs` whose user watched any of the movie's neighbours.

        `n_seen` counts the watched neighbours. `inputs` holds a watched indicator per neighbour,
        followed by a residual per neighbour, all divided by sqrt(`n_seen`). `pairs` should
        already be materialised.
        """
        ranks = range(1, self.width + 1)
        interactions = self.cells.withColumnRenamed("residual", "opinion")
        residuals = array_of(f"max(if(rank = {rank}, opinion, NULL))" for rank in ranks)
        feature_exprs = [f"int(isnotnull(opinions[{rank - 1}]))" for rank in ranks]
        feature_exprs += [f"coalesce(opinions[{rank - 1}], 0d)" for rank in ranks]
        aggs = count("*").cast("int").alias("n_seen"), residuals.alias("opinions")
        return (
            sum_opinions(pairs, self.neighbours, interactions, *aggs)
            .withColumn(
                "inputs", array_of(f"{expr} / sqrt(n_seen)" for expr in feature_exprs)
            )
            .drop("opinions")
        )


@dataclass(frozen=True)
class ImplicitOffsetModel:
    """A fitted implicit offset model.

    `coefficients` holds `weights` per `movie_id`, ordered like the `inputs` feature array from
    `ImplicitFeedback.evidence`.
    """

    baseline: Baseline
    viewings: ImplicitFeedback
    coefficients: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return `n_seen` and `pred` for the distinct `pairs` with a known user and movie."""
        baseline_pred = self.baseline.prediction(self.baseline.penalties[0]).alias(
            "start"
        )
        known_pairs = materialise(
            self.baseline.attach_known(pairs).select(*PAIR_KEYS, baseline_pred)
        )
        counts = known_pairs.groupBy("movie_id").count()
        features = self.viewings.evidence(known_pairs.select(PAIR_KEYS))
        adjustments = lookup(
            features, self.coefficients, "movie_id", frequency=counts
        ).select(*PAIR_KEYS, "n_seen", dot_product("inputs", "weights").alias("shift"))
        return known_pairs.join(adjustments, PAIR_KEYS, "left").select(
            *PAIR_KEYS,
            zeroifnull("n_seen").alias("n_seen"),
            (col("start") + zeroifnull("shift")).alias("pred"),
        )


def fit_implicit_offsets(
    ratings: DataFrame,
    n_neighbours: int = 20,
    weight_penalty: float = 20.0,
    penalty: float = DEFAULT_PENALTY,
    limits: WorkLimits = WorkLimits(),
    ratings_per_piece: int = 20_000,
) -> ImplicitOffsetModel:
    """Find each movie's most co-viewed neighbours and regress its baseline residuals on them.

    Every row of `ratings` counts as a view, but only finite ratings are used as targets. Ties in
    co-view count are broken by the smallest movie id.
    """
    baseline = fit_baseline(ratings, [penalty])
    mean = avg(finite_rating()).alias("mean")
    rating_count = count(finite_rating()).alias("repeats")
    residual = zeroifnull(col("mean") - baseline.prediction(penalty)).alias("residual")
    cells = baseline.attach_training(ratings.groupBy(PAIR_KEYS).agg(mean, rating_count))
    cells, stats = materialise_with_aggregates(
        cells.select(*PAIR_KEYS, residual, "repeats", col("movie_n").alias("size")),
        n=count("*"),
    )

    interactions = cells.select(*PAIR_KEYS, lit(1.0).alias("value"))
    neighbours = top_partners(
        interactions, {}, lambda n: n.astype(float), n_neighbours, limits
    )
    neighbours = materialise(
        neighbours.selectExpr("movie_id", "rank", "partner_id AS neighbour_id")
    )
    feedback = ImplicitFeedback(
        cells.select(*PAIR_KEYS, "residual"), neighbours, n_neighbours
    )

    rated = cells.filter("repeats > 0").withColumnRenamed("residual", "target")
    examples = feedback.evidence(rated)
    penalties = [weight_penalty] * (2 * n_neighbours)
    fitted = ridge_per_key(
        examples, "movie_id", penalties, stats["n"], ratings_per_piece
    )
    return ImplicitOffsetModel(baseline, feedback, fitted.select("movie_id", "weights"))
