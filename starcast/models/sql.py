"""Reference implementations of the model queries in DuckDB SQL.

The functions build CTEs and subqueries. Each penalty `lam` is fitted independently.
"""

from starcast.functions.genres import STANDARD_GENRES
from starcast.functions.sql import (
    INPUT_CTES,
    IS_DATED,
    MOVIE_RATES_CTE,
    RATED_ON,
    STANDARD_GENRE_LIST,
)

BASELINE_GRID = "4.75, 4.77, 4.79, 4.81, 4.83, 4.85"
THREE_EFFECT_GRID = "4, 4.2, 4.4, 4.6, 4.8, 5"


def baseline_fit_ctes(penalties: str = "4.75", rows: str = "train") -> str:
    """Build the CTEs `overall`, `movie_fit`, `user_fit` and the training `residuals`."""
    return f"""
    {INPUT_CTES},
    grid AS (SELECT DISTINCT CAST(unnest([{penalties}]) AS DOUBLE) AS lam),
    overall AS (SELECT avg(rating) AS mu, count(*) AS n_ratings FROM {rows}),
    movie_fit AS (
        SELECT lam, movie_id, count(*) AS movie_n, sum(rating - mu) / (count(*) + lam) AS b_i
        FROM {rows}, overall, grid GROUP BY lam, movie_id
    ),
    user_fit AS (
        SELECT lam, user_id, count(*) AS user_n, sum(rating - mu - b_i) / (count(*) + lam) AS b_u
        FROM {rows} JOIN movie_fit USING (movie_id), overall GROUP BY lam, user_id
    ),
    residuals AS (SELECT *, rating - base AS residual FROM {with_baseline(rows)})
    """


def with_baseline(rows: str) -> str:
    """Build a subquery of `rows` per penalty, with the effects and baseline prediction `base`."""
    return f"""(
        SELECT *, mu + b_i + b_u AS base FROM {rows} CROSS JOIN overall CROSS JOIN grid
        LEFT JOIN movie_fit USING (lam, movie_id) LEFT JOIN user_fit USING (lam, user_id)
    )"""


def rate_fit_ctes(penalties: str) -> str:
    """Build the baseline CTEs and `rate_fit`, which holds each movie's bucket effect."""
    return f"""
    {baseline_fit_ctes(penalties)}, {MOVIE_RATES_CTE},
    rate_fit AS (
        SELECT DISTINCT lam, movie_id, bucket, count(*) OVER same_bucket AS n_bucket,
               sum(residual) OVER same_bucket / (n_bucket + lam) AS b_y
        FROM residuals JOIN movie_rates USING (movie_id)
        WINDOW same_bucket AS (PARTITION BY lam, bucket)
    )
    """


def with_rate(rows: str) -> str:
    """Build a subquery of `rows` per penalty, with the three-effect prediction `pred`."""
    return f"""(
        SELECT *, base + b_y AS pred
        FROM {with_baseline(rows)} LEFT JOIN rate_fit USING (lam, movie_id)
    )"""


def genre_fit_ctes(genre_penalties: str) -> str:
    """Build the `genre_fit` and `offsets` CTEs per baseline `lam` and genre penalty `genre_lam`."""
    return f"""
    genre_grid AS (SELECT lam, CAST(unnest([{genre_penalties}]) AS DOUBLE) AS genre_lam FROM grid),
    genre_fit AS (
        SELECT lam, genre_lam, genre, n, total / (n + genre_lam) AS beta
        FROM (SELECT lam, genre, count(*) AS n, sum(residual) AS total
              FROM residuals JOIN model_genres USING (movie_id) GROUP BY ALL)
        JOIN genre_grid USING (lam)
    ),
    offsets AS (
        SELECT lam, genre_lam, movie_id, genres, CAST(count(genre) AS INTEGER) AS n_genres,
               coalesce(sum(beta), 0) AS sum_beta
        FROM movies CROSS JOIN genre_grid
        LEFT JOIN model_genres USING (movie_id, genres)
        LEFT JOIN genre_fit USING (lam, genre_lam, genre)
        WHERE genres <> '(no genres listed)' GROUP BY ALL
    )
    """


def with_genres(rows: str) -> str:
    """Build a subquery of the `rows` that have a genre string, with `pred` per penalty pair."""
    return f"""(
        SELECT *, base + sum_beta AS pred
        FROM {with_baseline(rows)} JOIN offsets USING (lam, movie_id)
    )"""


def curve(
    predictions: str, pred_col: str = "pred", penalties: str = "SELECT lam FROM grid"
) -> str:
    """Build a validation curve subquery with `lam`, `n_scored`, `rmse` and `is_best`."""
    return f"""(
        SELECT *, row_number() OVER (ORDER BY rmse NULLS LAST, lam) = 1 AS is_best
        FROM (SELECT lam, count({pred_col}) AS n_scored, sqrt(avg(pow(rating - {pred_col}, 2))) AS rmse
              FROM grid LEFT JOIN {predictions} USING (lam) WHERE lam IN ({penalties}) GROUP BY lam)
    )"""


BASELINE_CURVE = curve(with_baseline("test"), "base", BASELINE_GRID)
RATE_CURVE = curve(with_rate("test"), "pred", THREE_EFFECT_GRID)
BEST_BASELINE_PENALTY = f"(SELECT lam FROM {BASELINE_CURVE} WHERE is_best)"
BEST_RATE_PENALTY = f"(SELECT lam FROM {RATE_CURVE} WHERE is_best)"

PREDICTION_STATUS_EXPR = """
CASE WHEN b_u IS NULL AND b_i IS NULL THEN 'unknown_both' WHEN b_u IS NULL THEN 'unknown_user'
     WHEN b_i IS NULL THEN 'unknown_movie' ELSE 'scored' END
"""

# Must follow `baseline_fit_ctes`. Defines each pair's residual `e` and each movie's `neighbours`.
NEIGHBOURS_CTES = """
cells AS (SELECT user_id, movie_id, round(avg(residual), 13) AS e FROM residuals GROUP BY ALL),
similarities AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
           coalesce(sum(a.e * b.e) / nullif(sqrt(sum(a.e * a.e) * sum(b.e * b.e)), 0), 0)
               * count(*) / (count(*) + 100) AS similarity
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
),
neighbours AS (
    SELECT movie_id,
           CAST(row_number() OVER (PARTITION BY movie_id
                                   ORDER BY round(similarity, 9) DESC, neighbour_id) AS INTEGER)
               AS rank,
           neighbour_id, n_common, similarity
    FROM similarities WHERE round(similarity, 9) > 0 QUALIFY rank <= 20
)
"""

_RATING_COLUMNS = "user_id, movie_id, rating, rated_at"
_KNOWN_PAIRS = """(
    SELECT DISTINCT user_id, movie_id FROM probe_ratings
    WHERE user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)
)"""

MOVIE_EFFECTS = f"""
WITH {baseline_fit_ctes("0, 4.75")}
SELECT movie_id, plain.movie_n AS n, mu, plain.b_i, shrunk.b_i AS b_i_reg
FROM movie_fit plain JOIN movie_fit shrunk USING (movie_id), overall
WHERE plain.lam = 0 AND shrunk.lam > 0
"""

USER_EFFECTS = f"""
WITH {baseline_fit_ctes("0, 4.75")},
denoised AS (SELECT * REPLACE (CASE WHEN abs(b_u) < 1e-9 THEN 0 ELSE b_u END AS b_u) FROM user_fit)
SELECT user_id, plain.user_n AS n, plain.b_u, shrunk.b_u AS b_u_reg
FROM denoised plain JOIN denoised shrunk USING (user_id) WHERE plain.lam = 0 AND shrunk.lam > 0
"""

GENRE_EFFECTS = f"""
WITH {baseline_fit_ctes("0")}
SELECT genre, count(*) AS n, avg(residual) AS beta, sum(residual) / (count(*) + 4.75) AS beta_reg
FROM residuals JOIN model_genres USING (movie_id) GROUP BY genre
"""

GENRE_OFFSETS = f"""
WITH {baseline_fit_ctes("0")}, {genre_fit_ctes("0, 4.75")}
SELECT genres, n_genres, max(sum_beta) FILTER (genre_lam = 0) AS sum_beta,
       max(sum_beta) FILTER (genre_lam > 0) AS sum_beta_reg
FROM offsets SEMI JOIN train USING (movie_id) GROUP BY genres, n_genres
"""

_INDICATOR_COLUMNS = ", ".join(
    f"coalesce(sum(beta) FILTER (genre = '{genre}'), 0) AS {genre.lower().replace('-', '_')}"
    for genre in STANDARD_GENRES
)
GENRE_INDICATOR_MATRIX = f"""
WITH {baseline_fit_ctes("0")}, {genre_fit_ctes("0")}
SELECT genres, {_INDICATOR_COLUMNS},
       coalesce(sum(beta) FILTER (genre IN ({STANDARD_GENRE_LIST})), 0) AS total
FROM (SELECT DISTINCT genres FROM offsets SEMI JOIN train USING (movie_id))
LEFT JOIN genre_fit ON list_contains(string_split(genres, '|'), genre) GROUP BY genres
"""

RATE_EFFECTS = f"""
WITH {rate_fit_ctes("0, 4")}
SELECT movie_id, plain.bucket, plain.n_bucket, plain.b_y, shrunk.b_y AS b_y_reg
FROM rate_fit plain JOIN rate_fit shrunk USING (movie_id) WHERE plain.lam = 0 AND shrunk.lam > 0
"""

BASELINE_PREDICTIONS = f"""
WITH {baseline_fit_ctes("0")} SELECT {_RATING_COLUMNS}, base AS pred FROM {with_baseline("probe_ratings")}
"""

REGULARISED_BASELINE_PREDICTIONS = f"""
WITH {baseline_fit_ctes(BASELINE_GRID)}
SELECT {_RATING_COLUMNS}, lam, base AS pred FROM {with_baseline("probe_ratings")}
WHERE lam = {BEST_BASELINE_PENALTY}
"""

GENRE_PREDICTIONS = f"""
WITH {baseline_fit_ctes("0")}, {genre_fit_ctes("0")}
SELECT {_RATING_COLUMNS}, pred FROM {with_genres("probe_ratings")}
"""

REGULARISED_GENRE_PREDICTIONS = f"""
WITH {baseline_fit_ctes(f"0, {BASELINE_GRID}")}, {genre_fit_ctes(BASELINE_GRID)}
SELECT {_RATING_COLUMNS}, genre_lam AS lam, pred FROM {with_genres("probe_ratings")} scored
WHERE scored.lam = 0 AND genre_lam = {BEST_BASELINE_PENALTY}
"""

RATE_PREDICTIONS = f"WITH {rate_fit_ctes('0')} SELECT {_RATING_COLUMNS}, pred FROM {with_rate('probe_ratings')}"

REGULARISED_RATE_PREDICTIONS = f"""
WITH {rate_fit_ctes(THREE_EFFECT_GRID)}
SELECT {_RATING_COLUMNS}, lam, pred FROM {with_rate("probe_ratings")} WHERE lam = {BEST_RATE_PENALTY}
"""

_PERIOD_COLUMNS = f"""
year({RATED_ON}) AS rated_year,
CASE WHEN {IS_DATED} THEN greatest(coalesce(rated_at - debut, 0), 0) // 31536000 END AS tenure
"""
TEMPORAL_PREDICTIONS = f"""
WITH {baseline_fit_ctes()},
debuts AS (SELECT user_id, min(rated_at) AS debut FROM train WHERE {IS_DATED} GROUP BY user_id),
dated AS (SELECT residual, {_PERIOD_COLUMNS} FROM residuals JOIN debuts USING (user_id) WHERE {IS_DATED}),
year_fit AS (
    SELECT rated_year, sum(residual) / (count(*) + 4.75) AS b_year FROM dated GROUP BY rated_year
),
tenure_fit AS (
    SELECT tenure, sum(residual - b_year) / (count(*) + 4.75) AS b_tenure
    FROM dated JOIN year_fit USING (rated_year) GROUP BY tenure
)
SELECT {_RATING_COLUMNS}, base + coalesce(b_year, 0) + coalesce(b_tenure, 0) AS pred
FROM (SELECT *, {_PERIOD_COLUMNS} FROM {with_baseline("probe_ratings")} LEFT JOIN debuts USING (user_id))
LEFT JOIN year_fit USING (rated_year) LEFT JOIN tenure_fit USING (tenure)
"""

NEIGHBOURHOOD_PREDICTIONS = f"""
WITH {baseline_fit_ctes()}, {NEIGHBOURS_CTES},
evidence AS (
    SELECT asked.user_id, asked.movie_id, count(*) AS n,
           sum(similarity * e) / (sum(similarity) + 0.5) AS shift
    FROM {_KNOWN_PAIRS} asked JOIN neighbours ON neighbours.movie_id = asked.movie_id
    JOIN cells ON cells.user_id = asked.user_id AND cells.movie_id = neighbour_id
    GROUP BY asked.user_id, asked.movie_id
)
SELECT user_id, movie_id, CAST(coalesce(n, 0) AS INTEGER) AS n_neighbours,
       base + coalesce(shift, 0) AS pred
FROM {with_baseline(_KNOWN_PAIRS)} LEFT JOIN evidence USING (user_id, movie_id)
"""

SLOPE_ONE_PREDICTIONS = f"""
WITH {INPUT_CTES},
cells AS (SELECT user_id, movie_id, avg(rating) AS r FROM train GROUP BY ALL),
deviations AS (
    SELECT a.movie_id AS i, b.movie_id AS j, count(*) AS c, avg(a.r - b.r) AS dev
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
)
SELECT asked.user_id, asked.movie_id, CAST(coalesce(sum(c), 0) AS BIGINT) AS support,
       sum(c * (r + dev)) / sum(c) AS pred
FROM {_KNOWN_PAIRS} asked JOIN cells ON cells.user_id = asked.user_id
LEFT JOIN deviations ON i = asked.movie_id AND j = cells.movie_id
GROUP BY asked.user_id, asked.movie_id
"""
