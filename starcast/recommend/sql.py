"""Reference implementations of the recommendation queries in DuckDB SQL."""

from starcast.models.sql import NEIGHBOURS_CTES, baseline_fit_ctes


def _top_ten_unseen(users_table: str, seen_table: str, order: str) -> str:
    """Build a subquery that selects each user's top ten unseen movies.

    For a user with s rows in `seen_table`, only the top s + 10 movies need to be considered.
    """
    return f"""(
        SELECT user_id, movie_id, b_i,
               CAST(row_number() OVER (PARTITION BY user_id ORDER BY place) AS INTEGER) AS rank
        FROM (SELECT user_id, unnest(range(1, count(*) + 11)) AS place
              FROM {seen_table} SEMI JOIN {users_table} USING (user_id) GROUP BY user_id)
        JOIN (SELECT *, row_number() OVER (ORDER BY {order} DESC, movie_id) AS place FROM movie_fit)
            USING (place)
        ANTI JOIN {seen_table} USING (user_id, movie_id)
        QUALIFY rank <= 10
    )"""


BEST_UNSEEN_MOVIES = f"""
WITH {baseline_fit_ctes()}
SELECT user_id, rank, movie_id, mu + b_i + b_u AS pred
FROM {_top_ten_unseen("user_fit", "ratings", "round(b_i, 9)")}
JOIN user_fit USING (user_id), overall
"""

RECOMMENDATION_QUALITY = f"""
WITH {baseline_fit_ctes()},
liked AS (
    SELECT DISTINCT user_id, movie_id FROM test SEMI JOIN train USING (user_id) WHERE rating >= 4
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{method}' AS method, count(*) AS n_users,
           CAST(coalesce(sum(hits), 0) AS BIGINT) AS n_hits, avg(hits / 10) AS precision_at_10,
           avg(hits / n_liked) AS recall_at_10, avg(sign(hits)) AS hit_rate
    FROM (SELECT count(rank) AS hits, count(*) AS n_liked FROM liked
          LEFT JOIN {_top_ten_unseen("liked", "train", order)} USING (user_id, movie_id)
          GROUP BY user_id)
    """
    for method, order in [("best_rated", "round(b_i, 9)"), ("most_rated", "movie_n")]
)

GENRE_RANKINGS = f"""
WITH {baseline_fit_ctes()},
scores AS (
    SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, max(mu + b_i) AS score
    FROM residuals GROUP BY movie_id
)
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id)
            AS INTEGER) AS rank,
       movie_id, title, n, mean_rating, score,
       row_number() OVER (PARTITION BY genre ORDER BY round(mean_rating, 9) DESC, movie_id)
           AS plain_rank
FROM scores JOIN movies USING (movie_id) JOIN model_genres USING (movie_id) QUALIFY rank <= 10
"""

TASTE_PROFILES = f"""
WITH {baseline_fit_ctes()}
SELECT user_id, genre, count(*) AS n, avg(rating) AS mean_rating, count(*) / user_n AS share,
       sum(residual) / (count(*) + 4.75) AS affinity
FROM residuals JOIN model_genres USING (movie_id) GROUP BY user_id, user_n, genre
"""

SIMILAR_MOVIES = (
    f"WITH {baseline_fit_ctes()}, {NEIGHBOURS_CTES} SELECT * FROM neighbours"
)

HYBRID_RECOMMENDATIONS = f"""
WITH {baseline_fit_ctes()},
affinities AS (
    SELECT user_id, genre, sum(residual) / (count(*) + 4.75) AS affinity
    FROM residuals JOIN model_genres USING (movie_id) GROUP BY ALL
),
scores AS (
    SELECT user_id, movie_id, mu + coalesce(b_i, 0) + b_u + avg(coalesce(affinity, 0)) AS score
    FROM (SELECT user_id, b_u, movie_id FROM user_fit, movies) CROSS JOIN overall
    ANTI JOIN ratings USING (user_id, movie_id)
    LEFT JOIN movie_fit USING (movie_id) LEFT JOIN model_genres USING (movie_id)
    LEFT JOIN affinities USING (user_id, genre)
    GROUP BY user_id, movie_id, mu, b_i, b_u
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)
            AS INTEGER) AS rank,
       movie_id, score
FROM scores QUALIFY rank <= 10
"""
