"""Reference DuckDB SQL for the results of the jobs that persist their output."""

from starcast.functions.sql import PARSED_MOVIES_CTE
from starcast.models.sql import (
    BASELINE_GRID,
    BEST_BASELINE_PENALTY,
    BEST_RATE_PENALTY,
    PREDICTION_STATUS_EXPR,
    THREE_EFFECT_GRID,
    baseline_fit_ctes,
    genre_fit_ctes,
    rate_fit_ctes,
    with_baseline,
    with_genres,
    with_rate,
)

DISTINCT_FEED = """(
    SELECT DISTINCT user_id, movie_id, rating, rated_at FROM rating_feed WHERE isfinite(rating)
)"""

_IS_WARM = """
(user_id IN (SELECT user_id FROM ratings) AND movie_id IN (SELECT movie_id FROM ratings))
"""

SPLIT_DESCRIPTIONS = " UNION ALL ".join(
    f"""
    SELECT '{split}' AS split, count(*) AS n_rows, format('{{:,}}', count(*)) AS n_shown,
           count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
           count(*) FILTER (isfinite(rating)) AS n_rated,
           avg(rating) FILTER (isfinite(rating)) AS mean_rating, count(rated_at) AS n_dated
    FROM {table}
    """
    for split, table in [
        ("train", "ratings"),
        ("test", "probe_ratings"),
        ("validation", "holdout_ratings"),
    ]
)

WARM_TEST_ROWS = f"SELECT * FROM probe_ratings WHERE {_IS_WARM}"

REPAIRED_DEVELOPMENT_SET = f"""
SELECT *, false AS returned FROM ratings
UNION ALL SELECT *, true FROM holdout_ratings WHERE NOT {_IS_WARM}
"""

LATEST_RATINGS = """
WITH candidates AS (
    SELECT *, true AS from_feed FROM rating_feed
    UNION ALL BY NAME SELECT *, false AS from_feed FROM ratings
)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN bool_and(from_feed) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
            WHEN from_feed THEN 'updated' ELSE 'kept' END AS status
FROM candidates WHERE isfinite(rating)
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, from_feed DESC, received_at DESC, rating DESC
) = 1
"""

MERGED_CATALOGUE = f"""
WITH {PARSED_MOVIES_CTE}, winners AS (
    SELECT * FROM parsed_movies WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
)
SELECT movie_id, w.title, w.genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN m.title = w.title AND m.genres = w.genres THEN 'unchanged'
            ELSE 'updated' END AS status
FROM winners w LEFT JOIN movies m USING (movie_id)
UNION ALL SELECT *, 'kept' FROM movies ANTI JOIN winners USING (movie_id)
"""

LEADERBOARD = f"""
WITH {rate_fit_ctes(f"0, {BASELINE_GRID}, {THREE_EFFECT_GRID}")}, {genre_fit_ctes(f"0, {BASELINE_GRID}")},
entrants(model, family, lam) AS (
    VALUES ('baseline', 'baseline', 0), ('baseline_reg', 'baseline', {BEST_BASELINE_PENALTY}),
           ('genre', 'genre', 0), ('genre_reg', 'genre', {BEST_BASELINE_PENALTY}),
           ('rate', 'rate', 0), ('rate_reg', 'rate', {BEST_RATE_PENALTY})
),
errors AS (
    SELECT 'baseline' AS family, lam, rating - base AS error FROM {with_baseline("test")}
    UNION ALL SELECT 'genre', genre_lam, rating - pred FROM {with_genres("test")} WHERE lam = 0
    UNION ALL SELECT 'rate', lam, rating - pred FROM {with_rate("test")}
)
SELECT *, CAST(row_number() OVER (ORDER BY round(rmse, 6) NULLS LAST, model) AS INTEGER) AS rank
FROM (SELECT model, lam, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse
      FROM entrants LEFT JOIN errors USING (family, lam) GROUP BY model, lam)
"""

FINAL_COEFFICIENTS = f"""
WITH {rate_fit_ctes(THREE_EFFECT_GRID)}, coefficients AS (
    SELECT 'mean' AS kind, 0 AS id, mu AS effect, lam FROM overall, grid
    UNION ALL SELECT 'movie', movie_id, b_i, lam FROM movie_fit
    UNION ALL SELECT 'user', user_id, b_u, lam FROM user_fit
    UNION ALL SELECT 'rate', movie_id, b_y, lam FROM rate_fit
)
SELECT * FROM coefficients WHERE lam = {BEST_RATE_PENALTY}
"""

FINAL_SCORE = f"""
WITH {rate_fit_ctes(THREE_EFFECT_GRID)}
SELECT {BEST_RATE_PENALTY} AS lam, count(pred) AS n_scored,
       (SELECT count(*) FROM holdout_ratings) - count(pred) AS n_unscored,
       sqrt(avg(pow(rating - pred, 2))) AS rmse
FROM {with_rate("holdout")} scored WHERE scored.lam = {BEST_RATE_PENALTY}
"""

SCORED_REQUESTS = f"""
WITH {rate_fit_ctes("4")}
SELECT request_id, user_id, movie_id, {PREDICTION_STATUS_EXPR} AS status, pred FROM {with_rate("score_requests")}
"""


def _baseline_coefficients(relation: str) -> str:
    return f"""(
        WITH {baseline_fit_ctes(rows=relation)}
        SELECT 'mean' AS kind, 0 AS id, n_ratings AS n, mu AS effect FROM overall
        UNION ALL SELECT 'movie', movie_id, movie_n, b_i FROM movie_fit
        UNION ALL SELECT 'user', user_id, user_n, b_u FROM user_fit
    )"""


REFRESHED_COEFFICIENTS = f"""
SELECT refit.*, earlier.effect AS old_effect
FROM {_baseline_coefficients(f"(FROM train UNION ALL FROM {DISTINCT_FEED})")} refit
LEFT JOIN {_baseline_coefficients("train")} earlier USING (kind, id)
"""

GENRE_MODEL_PREDICTIONS = f"""
WITH {baseline_fit_ctes("0")}, {genre_fit_ctes("0, 4.75")},
sums AS (
    SELECT movie_id, max(sum_beta) FILTER (genre_lam = 0) AS plain,
           max(sum_beta) FILTER (genre_lam > 0) AS shrunk
    FROM offsets GROUP BY movie_id
)
SELECT request_id, user_id, movie_id,
       CASE WHEN base IS NOT NULL AND plain IS NULL THEN 'no_genres' ELSE {PREDICTION_STATUS_EXPR} END AS status,
       base + plain AS pred, base + shrunk AS pred_reg
FROM {with_baseline("score_requests")} LEFT JOIN sums USING (movie_id)
"""
