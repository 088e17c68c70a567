"""DuckDB reference SQL for the tuning and evaluation queries."""

from starcast.functions.sql import INPUT_CTES, IS_DATED, RATED_ON
from starcast.models.sql import (
    BASELINE_CURVE,
    BASELINE_GRID,
    BEST_RATE_PENALTY,
    RATE_CURVE,
    PREDICTION_STATUS_EXPR,
    THREE_EFFECT_GRID,
    baseline_fit_ctes,
    curve,
    genre_fit_ctes,
    rate_fit_ctes,
    with_baseline,
    with_genres,
    with_rate,
)

BASELINE_RMSE = f"""
WITH {baseline_fit_ctes("0")}
SELECT count(base) AS n_scored, (SELECT count(*) FROM probe_ratings) - count(base) AS n_unscored,
       sqrt(avg(pow(rating - base, 2))) AS rmse
FROM {with_baseline("test")}
"""

BASELINE_TUNING_CURVE = (
    f"WITH {baseline_fit_ctes(BASELINE_GRID)} SELECT * FROM {BASELINE_CURVE}"
)

RATE_TUNING_CURVE = (
    f"WITH {rate_fit_ctes(THREE_EFFECT_GRID)} SELECT * FROM {RATE_CURVE}"
)

GENRE_TUNING_CURVE = f"""
WITH {baseline_fit_ctes(THREE_EFFECT_GRID)}, {genre_fit_ctes("lam")}
SELECT * FROM {curve(with_genres("test"))}
"""

TWO_WAY_TUNING_CURVE = f"""
WITH {baseline_fit_ctes("0, 2, 4, 6, 8, 10")},
both_grids AS (SELECT m.lam, u.lam AS lam_user FROM grid m, grid u),
users AS (
    SELECT lam, lam_user, user_id, sum(rating - mu - b_i) / (count(*) + lam_user) AS b_u
    FROM residuals JOIN both_grids USING (lam) GROUP BY lam, lam_user, user_id
),
errors AS (
    SELECT lam, lam_user, rating - mu - b_i - b_u AS error
    FROM test JOIN movie_fit USING (movie_id) JOIN users USING (lam, user_id), overall
)
SELECT *, row_number() OVER (ORDER BY rmse NULLS LAST, lam_movie, lam_user) = 1 AS is_best
FROM (SELECT lam AS lam_movie, lam_user, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse
      FROM both_grids LEFT JOIN errors USING (lam, lam_user) GROUP BY lam, lam_user)
"""


def _build_split_scores_sql(penalties: str, train_condition: str) -> str:
    """Build CTEs that fit and score each split as `scores`. Requires `parted` and `fits` CTEs."""
    return f"""
    grid AS (SELECT CAST(unnest([{penalties}]) AS DOUBLE) AS lam),
    training AS (
        SELECT *, avg(rating) OVER (PARTITION BY predicted) AS mu FROM fits JOIN parted ON {train_condition}
    ),
    movie_fit AS (
        SELECT predicted, lam, movie_id, max(mu) + sum(rating - mu) / (count(*) + lam) AS level
        FROM training, grid GROUP BY predicted, lam, movie_id
    ),
    user_fit AS (
        SELECT predicted, lam, user_id, sum(rating - level) / (count(*) + lam) AS b_u
        FROM training JOIN movie_fit USING (predicted, movie_id) GROUP BY predicted, lam, user_id
    ),
    scores AS (
        SELECT lam, predicted, count(level + b_u) AS n_scored,
               count(rating) - count(level + b_u) AS n_unscored,
               sqrt(avg(pow(rating - level - b_u, 2))) AS rmse
        FROM fits CROSS JOIN grid LEFT JOIN parted ON part = predicted
        LEFT JOIN movie_fit USING (predicted, lam, movie_id)
        LEFT JOIN user_fit USING (predicted, lam, user_id)
        GROUP BY lam, predicted
    )
    """


CROSS_VALIDATION = f"""
WITH {INPUT_CTES},
parted AS (SELECT *, ((CAST(user_id AS HUGEINT) + movie_id) % 5 + 5) % 5 AS part FROM train),
fits AS (SELECT unnest([0, 1, 2, 3, 4]) AS predicted),
{_build_split_scores_sql(BASELINE_GRID, "part <> predicted")},
means AS (
    SELECT lam, avg(rmse) AS cv_rmse,
           row_number() OVER (ORDER BY avg(rmse) NULLS LAST, lam) = 1 AS is_best
    FROM scores GROUP BY lam
)
SELECT lam, predicted AS fold, n_scored, n_unscored, rmse, cv_rmse, is_best
FROM scores JOIN means USING (lam)
"""

YEARLY_BACKTEST = f"""
WITH {INPUT_CTES},
parted AS (SELECT *, CAST(year({RATED_ON}) AS INTEGER) AS part FROM train WHERE {IS_DATED}),
fits AS (SELECT DISTINCT part AS predicted FROM parted),
{_build_split_scores_sql("4.75", "part < predicted")}
SELECT predicted AS year, n_train, n_scored, n_unscored, rmse
FROM scores
JOIN (SELECT predicted, count(*) AS n_train FROM training GROUP BY ALL) USING (predicted)
"""

EFFECT_MAGNITUDES = f"WITH {rate_fit_ctes(THREE_EFFECT_GRID)}" + " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, {BEST_RATE_PENALTY} AS lam, count(pred) AS n_scored,
           sqrt(avg(pow(b_i + b_u + b_y, 2))) AS magnitude, sqrt(avg(pow(rating - pred, 2))) AS rmse
    FROM {with_rate(relation)} scored WHERE scored.lam = {BEST_RATE_PENALTY}
    """
    for source, relation in [("probe_ratings", "test"), ("holdout_ratings", "holdout")]
)

REFIT_GAIN = " UNION ALL ".join(
    f"""(
    WITH {baseline_fit_ctes(rows=relation)}
    SELECT '{name}' AS fitted_on, count(base) AS n_scored, count(*) - count(base) AS n_unscored,
           sqrt(avg(pow(rating - base, 2))) AS rmse,
           sqrt(avg(pow(rating - base, 2)) FILTER (user_id IN (SELECT user_id FROM train)
                AND movie_id IN (SELECT movie_id FROM train))) AS rmse_common
    FROM {with_baseline("holdout")}
    )"""
    for name, relation in [
        ("train", "train"),
        ("development", "(FROM train UNION ALL FROM test)"),
    ]
)

PAIRED_COMPARISONS = f"""
WITH {baseline_fit_ctes("0, 4.75")},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM test),
scored AS (SELECT *, if(lam > 0, '_reg', '') AS suffix FROM {with_baseline("numbered")}
           WHERE base IS NOT NULL),
losses AS (
    SELECT row_no, 'mean' AS model, pow(rating - mu, 2) AS loss FROM scored WHERE lam = 0
    UNION ALL SELECT row_no, 'movie' || suffix, pow(rating - mu - b_i, 2) FROM scored
    UNION ALL SELECT row_no, 'baseline' || suffix, pow(rating - base, 2) FROM scored
),
models AS (SELECT unnest(['mean', 'movie', 'movie_reg', 'baseline', 'baseline_reg']) AS model),
differences AS (
    SELECT a.model AS model_a, b.model AS model_b, a.loss - b.loss AS difference
    FROM losses a JOIN losses b USING (row_no)
)
SELECT model_a, model_b, count(difference) AS n, avg(difference) AS mean_diff,
       stddev_samp(difference) / sqrt(count(difference)) AS se,
       CASE WHEN abs(mean_diff) > 3 * se THEN if(mean_diff < 0, model_a, model_b) END AS better
FROM (SELECT a.model AS model_a, b.model AS model_b
      FROM models a JOIN models b ON a.model < b.model)
LEFT JOIN differences USING (model_a, model_b) GROUP BY model_a, model_b
"""

ERROR_BY_SUPPORT = f"""
WITH {baseline_fit_ctes("0, 4.75")},
sides AS (
    SELECT lam, rating - base AS error, unnest(['movie', 'user']) AS side,
           unnest([movie_n, user_n]) AS support
    FROM {with_baseline("test")} WHERE base IS NOT NULL
)
SELECT side, CAST(pow(2, floor(log2(support + 0.5))) AS BIGINT) AS band,
       count(*) FILTER (lam = 0) AS n_scored,
       sqrt(avg(error * error) FILTER (lam = 0)) AS rmse_plain,
       sqrt(avg(error * error) FILTER (lam > 0)) AS rmse_reg
FROM sides GROUP BY side, band
"""

ERROR_BY_GENRE = f"""
WITH {baseline_fit_ctes()}
SELECT genre, count(*) AS n_scored, avg(rating - base) AS bias, avg(abs(rating - base)) AS mae,
       sqrt(avg(pow(rating - base, 2))) AS rmse
FROM {with_baseline("test")} JOIN listed_genres USING (movie_id)
WHERE base IS NOT NULL GROUP BY genre
"""

COLD_START_COVERAGE = f"""
WITH {baseline_fit_ctes()}
SELECT replace({PREDICTION_STATUS_EXPR}, 'scored', 'known') AS status, count(*) AS n,
       count(*) / (SELECT count(*) FROM holdout) AS share,
       sqrt(avg(pow(rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0), 2))) AS rmse,
       sqrt(avg(pow(rating - mu, 2))) AS rmse_mean_only
FROM {with_baseline("holdout")} GROUP BY status
"""

PREDICTION_CALIBRATION = f"""
WITH {baseline_fit_ctes()}
SELECT floor(2 * round(base, 12)) / 2 AS band, count(*) AS n_scored, avg(base) AS mean_pred,
       avg(rating) AS mean_rating, sqrt(avg(pow(rating - base, 2))) AS rmse,
       sqrt(avg(pow(rating - greatest(0.5, least(5, base)), 2))) AS rmse_clipped
FROM {with_baseline("test")} WHERE base IS NOT NULL GROUP BY band
"""
