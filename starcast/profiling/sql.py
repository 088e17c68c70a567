"""Reference implementations of the profiling queries in DuckDB SQL."""

from starcast.functions.sql import INPUT_CTES, MOVIE_RATES_CTE, RELEASE_YEAR

HEADLINE_METRICS = f"""
WITH {INPUT_CTES}, joined AS (SELECT * FROM ratings LEFT JOIN movies USING (movie_id))
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, (SELECT avg(rating) FROM train) AS mean_rating,
       (SELECT count(*) FROM (SELECT DISTINCT genres FROM joined)) AS n_combinations,
       (SELECT count(DISTINCT genre) FROM listed_genres SEMI JOIN ratings USING (movie_id))
           AS n_genres,
       count(*) FILTER (genres = '(no genres listed)') AS n_no_genre
FROM joined
"""

ENRICHED_RATINGS = f"""
SELECT ratings.*, title, genres, {RELEASE_YEAR} AS year
FROM ratings LEFT JOIN movies USING (movie_id)
"""


def _activity_histogram(key: str, count_col: str) -> str:
    return f"""
    WITH counts AS (SELECT count(*) AS n FROM ratings GROUP BY {key}),
    width AS (SELECT (log10(max(n)) - log10(min(n))) / 29 AS w FROM counts),
    placed AS (
        SELECT CAST(ceil(round(log10(n) / w - 0.5, 10)) AS BIGINT) AS k
        FROM counts, width WHERE w > 0
    ),
    intervals AS (SELECT unnest(range(min(k), max(k) + 1)) AS k, min(k) AS lowest FROM placed)
    SELECT CAST(k - lowest AS INTEGER) AS bin, pow(10, (k - 0.5) * w) AS lo,
           pow(10, (k + 0.5) * w) AS hi,
           (SELECT count(*) FROM placed WHERE placed.k = intervals.k) AS {count_col}
    FROM intervals, width
    UNION ALL
    SELECT 0, n, n, count(*) FROM counts, width WHERE w = 0 GROUP BY n
    """


MOVIE_ACTIVITY_HISTOGRAM = _activity_histogram("movie_id", "n_movies")
USER_ACTIVITY_HISTOGRAM = _activity_histogram("user_id", "n_users")

COMBINATION_INTERVALS = f"""
WITH {INPUT_CTES}, combinations AS (
    SELECT genres, count(*) AS n, avg(rating) AS mean_rating,
           stddev_samp(rating) / sqrt(count(*)) AS se
    FROM train LEFT JOIN movies USING (movie_id) GROUP BY genres
)
SELECT *, mean_rating - 3 * se AS lo, mean_rating + 3 * se AS hi, n >= 50000 AS charted,
       CAST(row_number() OVER (ORDER BY round(mean_rating, 9), genres NULLS LAST) AS INTEGER)
           AS rank
FROM combinations
"""

GENRE_VOCABULARY = f"""
WITH {INPUT_CTES}, pieces AS (
    SELECT genre, count(DISTINCT genres) AS n_combinations, genre <> '(no genres listed)' AS real
    FROM listed_genres SEMI JOIN ratings USING (movie_id) GROUP BY genre
)
SELECT genre, CAST(row_number() OVER (ORDER BY genre) AS INTEGER) AS position,
       CAST(CASE WHEN real THEN row_number() OVER (PARTITION BY real ORDER BY genre) END AS INTEGER)
           AS model_position,
       n_combinations
FROM pieces
"""

GENRE_MEANS = f"""
WITH {INPUT_CTES}
SELECT genre, count(*) AS n_ratings, sum(rating) / count(*) AS mean_rating,
       round_even(100 * sum(rating) / count(*), 0) / 100 AS mean_shown,
       format('{{:,}}', count(*)) AS n_shown
FROM train JOIN listed_genres USING (movie_id) GROUP BY genre
"""

GENRE_EXTREMES = f"""
WITH means AS ({GENRE_MEANS}),
real_genres AS (SELECT * FROM means WHERE genre <> '(no genres listed)')
(SELECT 'most_rated' AS measure, genre, CAST(n_ratings AS DOUBLE) AS value
 FROM means ORDER BY n_ratings DESC, genre LIMIT 1)
UNION ALL (SELECT 'least_rated', genre, n_ratings FROM real_genres ORDER BY 3, genre LIMIT 1)
UNION ALL (SELECT 'best_rated', genre, mean_rating FROM means ORDER BY 3 DESC, genre LIMIT 1)
UNION ALL (SELECT 'worst_rated', genre, mean_rating FROM real_genres ORDER BY 3, genre LIMIT 1)
"""

GENRE_PATTERN_MEANS = f"""
WITH {INPUT_CTES}, patterns AS (
    SELECT unnest(['Drama', 'War', 'Action', 'Sci-Fi|Fantasy', '^Comedy$', 'Horror.*IMAX'])
        AS pattern
)
SELECT pattern, count(rating) AS n_ratings, count(DISTINCT train.movie_id) AS n_movies,
       avg(rating) AS mean_rating
FROM patterns
LEFT JOIN movies ON regexp_matches(genres, pattern)
LEFT JOIN train ON train.movie_id = movies.movie_id
GROUP BY pattern
"""

RATINGS_PER_YEAR = f"WITH {INPUT_CTES}, {MOVIE_RATES_CTE} SELECT * FROM movie_rates"

RATE_TREND = f"""
WITH {INPUT_CTES}, {MOVIE_RATES_CTE},
points AS (
    SELECT CAST(yrate AS DOUBLE) AS x, mean_rating AS y FROM movie_rates WHERE x IS NOT NULL
),
grid AS (
    SELECT CAST(range AS INTEGER) AS point_no, low + (high - low) * range / 79 AS yrate
    FROM range(80), (SELECT min(x) AS low, max(x) AS high FROM points)
),
reaches AS (
    SELECT point_no, yrate, quantile_cont(abs(x - yrate), 0.75) AS h
    FROM grid, (SELECT DISTINCT x FROM points) GROUP BY ALL
),
weighted AS (
    SELECT point_no, yrate, x, y, x - yrate AS d,
           CASE WHEN abs(d) < h * (1 - 1e-14) THEN pow(1 - pow(abs(d) / h, 3), 3) ELSE 0 END AS w
    FROM reaches, points
),
moments AS (
    SELECT point_no, sum(w) AS s0, sum(w * d) AS s1, sum(w * d * d) AS s2
    FROM weighted GROUP BY point_no HAVING count(DISTINCT x) FILTER (w > 0) >= 2
),
fits AS (
    SELECT point_no, yrate, sum(l * y) AS fit, sum(l * l) AS leverage
    FROM (SELECT *, w * (s2 - d * s1) / (s0 * s2 - s1 * s1) AS l
          FROM weighted LEFT JOIN moments USING (point_no))
    GROUP BY ALL
),
pooled AS (
    SELECT sum(pow(y - level_mean, 2)) / nullif(count(*) - count(DISTINCT x), 0) AS variance
    FROM (SELECT *, avg(y) OVER (PARTITION BY x) AS level_mean FROM points)
)
SELECT point_no, yrate, fit, fit - 1.96 * sqrt(variance * leverage) AS lo,
       fit + 1.96 * sqrt(variance * leverage) AS hi
FROM fits, pooled
"""

_OUTLIER_FLAG_CTES = f"""
{INPUT_CTES}, {MOVIE_RATES_CTE},
boxes AS (
    SELECT bucket, quantile_cont(mean_rating, 0.25) AS q1, median(mean_rating) AS median,
           quantile_cont(mean_rating, 0.75) AS q3
    FROM movie_rates GROUP BY bucket
),
marked AS (
    SELECT boxes.*, movie_id, n, mean_rating,
           greatest(q1 - mean_rating, mean_rating - q3) > 1.5 * (q3 - q1) + 1e-9 AS outlier
    FROM movie_rates JOIN boxes ON boxes.bucket IS NOT DISTINCT FROM movie_rates.bucket
)
"""

RATE_BOX_STATISTICS = f"""
WITH {_OUTLIER_FLAG_CTES}
SELECT bucket, count(*) AS n_movies, q1, median, q3,
       min(mean_rating) FILTER (NOT outlier) AS whisker_lo,
       max(mean_rating) FILTER (NOT outlier) AS whisker_hi,
       count(*) FILTER (outlier) AS n_outliers
FROM marked GROUP BY bucket, q1, median, q3
"""

RATE_OUTLIERS = f"""
WITH {_OUTLIER_FLAG_CTES}
SELECT bucket, movie_id, n, mean_rating, if(mean_rating > q3, 'above', 'below') AS side
FROM marked WHERE outlier
"""

RATING_DISTRIBUTION = """
SELECT rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS share,
       rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) AS on_scale
FROM ratings WHERE isfinite(rating) GROUP BY rating
"""
