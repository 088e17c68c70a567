"""Reference implementations of the data quality audits in DuckDB SQL."""

from starcast.functions.sql import (
    INPUT_CTES,
    PARSED_RATINGS_CTE,
    RELEASE_YEAR,
    STANDARD_GENRE_LIST,
)

LINE_VALIDATION_SUMMARY = f"""
WITH {PARSED_RATINGS_CTE}
SELECT file_name,
       CASE WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN n_fields <> 4 THEN 'field_count'
            WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN rated_at IS NULL THEN 'bad_time'
            ELSE 'ok' END AS verdict,
       count(*) AS n_lines, min(line_no) AS first_line_no
FROM parsed_ratings GROUP BY ALL
"""

RATING_SET_ISSUES = """
WITH sources AS (SELECT unnest(['ratings', 'probe_ratings', 'holdout_ratings']) AS source),
every_row AS (
    SELECT 'ratings' AS source, * FROM ratings
    UNION ALL SELECT 'probe_ratings', * FROM probe_ratings
    UNION ALL SELECT 'holdout_ratings', * FROM holdout_ratings
),
marked AS (
    SELECT *, count(DISTINCT source) OVER (PARTITION BY user_id, movie_id) > 1 AS is_shared,
           movie_id NOT IN (SELECT movie_id FROM movies) AS is_unlisted,
           rating IS NULL OR NOT isfinite(rating) AS is_unrated,
           rated_at IS NULL OR rated_at <= 0 AS is_undated,
           row_number() OVER (PARTITION BY source, user_id, movie_id, rating, rated_at) AS copy_no,
           row_number() OVER (PARTITION BY source, user_id, movie_id) AS repeat_no
    FROM every_row
)
SELECT source, count(user_id) AS n_rows, count(*) FILTER (is_unrated) AS n_unrated,
       count(*) FILTER (NOT is_unrated AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5))
           AS n_off_scale,
       count(*) FILTER (is_undated) AS n_undated, count(*) FILTER (copy_no > 1) AS n_copies,
       count(*) FILTER (repeat_no > 1) AS n_repeated_pairs,
       count(*) FILTER (is_unlisted) AS n_unlisted, count(*) FILTER (is_shared) AS n_shared_pairs
FROM sources LEFT JOIN marked USING (source) GROUP BY source
"""

CATALOGUE_ISSUES = f"""
WITH {INPUT_CTES}, problems AS (
    SELECT movie_id, 'unlisted' AS problem FROM ratings ANTI JOIN movies USING (movie_id)
    UNION SELECT movie_id, 'no_year' FROM movies WHERE {RELEASE_YEAR} IS NULL
    UNION SELECT movie_id, 'too_recent' FROM movies WHERE {RELEASE_YEAR} >= 2018
    UNION SELECT movie_id, 'no_genre' FROM movies ANTI JOIN model_genres USING (movie_id)
    UNION SELECT movie_id, 'odd_genre' FROM model_genres WHERE genre NOT IN ({STANDARD_GENRE_LIST})
)
SELECT movie_id, problem, count(user_id) AS n_ratings
FROM problems LEFT JOIN ratings USING (movie_id) GROUP BY ALL
"""
