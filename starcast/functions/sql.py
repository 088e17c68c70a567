"""Shared DuckDB SQL fragments used by each package's `sql` module.

Those modules are reference implementations of the queries, written for clarity rather than
scale. The tests run them over views named after the tables and compare the results with Spark's.
"""

from starcast.functions.genres import STANDARD_GENRES

STANDARD_GENRE_LIST = ", ".join(f"'{genre}'" for genre in STANDARD_GENRES)

RELEASE_YEAR = r"TRY_CAST(regexp_extract(title, '(?s)([0-9]{4}).\z', 1) AS INTEGER)"
IS_DATED = "(rated_at > 0 AND rated_at < 253402300800)"
RATED_ON = f"CASE WHEN {IS_DATED} THEN DATE '1970-01-01' + CAST(rated_at // 86400 AS INTEGER) END"

# The finite ratings of each split, and each movie's genres with and without the no-genre
# placeholder.
INPUT_CTES = """
train AS (SELECT * FROM ratings WHERE isfinite(rating)),
test AS (SELECT * FROM probe_ratings WHERE isfinite(rating)),
holdout AS (SELECT * FROM holdout_ratings WHERE isfinite(rating)),
listed_genres AS (
    SELECT DISTINCT movie_id, genres, genre
    FROM (SELECT movie_id, genres, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
),
model_genres AS (SELECT * FROM listed_genres WHERE genre <> '(no genres listed)')
"""

MOVIE_RATES_CTE = f"""
movie_rates AS (
    SELECT movie_id, n, mean_rating, {RELEASE_YEAR} AS year, 2018 - year AS years,
           CAST(round_even(n / nullif(years, 0), 0) AS BIGINT) AS yrate,
           CAST(CASE WHEN years = 0 OR yrate > 1400 THEN 1500
                     WHEN yrate <= 50 THEN 50
                     ELSE (yrate + 99) // 100 * 100 END AS INTEGER) AS bucket
    FROM (SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM train GROUP BY movie_id)
    LEFT JOIN movies USING (movie_id)
)
"""


def _parse_integer_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[0-9]{{1,18}}') THEN CAST({field} AS BIGINT) END"


PARSED_RATINGS_CTE = rf"""
parsed_ratings AS (
    SELECT line_no, file_name, line, len(f) AS n_fields,
           {_parse_integer_sql("trim(f[1], ' ')")} AS user_id,
           {_parse_integer_sql("trim(f[2], ' ')")} AS movie_id,
           CASE WHEN regexp_full_match(trim(f[3], ' '), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
           {_parse_integer_sql("trim(f[4], ' ')")} AS rated_at,
           n_fields = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AS accepted
    FROM (SELECT *, string_split(line, '::') AS f FROM rating_lines)
)
"""

PARSED_MOVIES_CTE = f"""
parsed_movies AS (
    SELECT line_no, {_parse_integer_sql("trim(f[1], ' ')")} AS movie_id, coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(line, '::') AS f FROM movie_lines)
)
"""
