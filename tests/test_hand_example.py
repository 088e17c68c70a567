"""Check models on eight synthetic ratings whose effects were hand-computed as exact fractions."""

import pytest

from starcast.evaluation.scores import check_target_leakage, score
from starcast.evaluation.tuning import tune
from starcast.models.baseline import fit_baseline, movie_effect, user_effect
from starcast.models.genre import fit_genre_model, genre_effect
from starcast.models.rate import fit_rate_model, rate_effect
from starcast.sources.tables import MOVIE_SCHEMA
from tests.support import collect_sorted_rows

SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
MOVIES = [
    (1, "Alpha (1995)", "Action|Comedy"),
    (2, "Beta, The (2016)", "Horror"),
    (3, '"Gamma" Days (Jours) (2017)', "Horror|IMAX"),
    (4, "Delta: Part 2 (2000)", "(no genres listed)"),
    (5, "Épsilon (2010)", "Comedy"),
]
TRAIN = [
    (1, 1, 5.0),
    (1, 2, 3.0),
    (1, 3, 4.0),
    (2, 1, 4.0),
    (2, 2, 2.0),
    (3, 1, 4.5),
    (3, 3, 2.5),
    (3, 4, 3.0),
]
# The last two rows have an unseen user and an unseen movie.
TEST = [(2, 3, 3.0), (3, 2, 2.0), (1, 4, 4.0), (4, 1, 4.0), (2, 5, 3.5)]


@pytest.fixture(scope="module")
def held_out(spark):
    return spark.createDataFrame(TEST, SCHEMA)


@pytest.fixture(scope="module")
def models(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    movies = spark.createDataFrame(MOVIES, MOVIE_SCHEMA)
    return {
        "baseline": fit_baseline(train, [0, 1]),
        "genre": fit_genre_model(train, movies, [0, 1]),
        "rate": fit_rate_model(train, movies, [0, 1]),
    }


def collect_column(table, key_col, value_col):
    return [row[1] for row in sorted(table.select(key_col, value_col).collect())]


@pytest.mark.parametrize(
    ("penalty", "movies", "users"),
    [
        (0, [1, -1, -1 / 4, -1 / 2], [7 / 12, -1 / 2, -1 / 4]),
        (1, [3 / 4, -2 / 3, -1 / 6, -1 / 4], [19 / 48, -13 / 36, -5 / 24]),
    ],
)
def test_movie_and_user_effects(models, penalty, movies, users):
    baseline = models["baseline"]
    assert baseline.mean == 3.5
    assert collect_column(
        baseline.movies, "movie_id", movie_effect(penalty)
    ) == pytest.approx(movies)
    assert collect_column(
        baseline.users, "user_id", user_effect(penalty)
    ) == pytest.approx(users)


@pytest.mark.parametrize(
    ("penalty", "genres", "bucket"),
    [
        (0, [1 / 18, 1 / 18, -5 / 48, -1 / 6], 0),
        (1, [1 / 24, 1 / 24, -1 / 12, -1 / 9], -25 / 1296),
    ],
)
def test_genre_and_rate_effects(models, penalty, genres, bucket):
    assert collect_column(
        models["genre"].genres, "genre", genre_effect(penalty)
    ) == pytest.approx(genres)
    rate_effects = collect_column(
        models["rate"].movies, "movie_id", rate_effect(penalty)
    )
    assert rate_effects == pytest.approx([bucket] * 4)


@pytest.mark.parametrize(
    ("name", "penalty", "n_scored", "rmse"),
    [
        ("baseline", 0, 3, 0.315495),
        ("baseline", 1, 3, 0.415062),
        ("genre", 0, 2, 0.382449),
        ("genre", 1, 2, 0.335640),
        ("rate", 0, 3, 0.315495),
        ("rate", 1, 3, 0.411732),
    ],
)
def test_scores(models, held_out, name, penalty, n_scored, rmse):
    result = score(models[name], held_out, penalty).first()
    assert tuple(result) == pytest.approx(
        (n_scored, len(TEST) - n_scored, rmse), abs=1e-6
    )


@pytest.mark.parametrize(("penalty", "rmse"), [(0, 0.416667), (1, 0.348055)])
def test_genre_effect_can_be_substituted_from_another_genre(
    models, held_out, penalty, rmse
):
    model = models["genre"].borrowing({"Horror": "IMAX"})
    assert score(model, held_out, penalty).first().rmse == pytest.approx(rmse, abs=1e-6)


def test_leakage_check_reports_effect_magnitude_and_rmse(models, held_out):
    result = check_target_leakage(models["rate"], {"test": held_out}, 1.0).first()
    assert (result.magnitude, result.rmse) == pytest.approx(
        (0.609659, 0.411732), abs=1e-6
    )


@pytest.mark.parametrize("name", ["baseline", "genre", "rate"])
def test_predictions_do_not_depend_on_true_rating(models, held_out, name):
    expected = models[name].predict(held_out, 1).drop("rating")
    assert collect_sorted_rows(
        models[name].predict(held_out.drop("rating"), 1)
    ) == collect_sorted_rows(expected)


def test_tuning_breaks_ties_by_smallest_penalty(spark):
    constant_ratings = spark.createDataFrame([(1, 1, 3.0), (2, 2, 3.0)], SCHEMA)
    assert (
        tune(fit_baseline(constant_ratings, [5, 2, 9]), constant_ratings).penalty == 2
    )


@pytest.mark.parametrize("penalties", [[], [1, -0.5]])
def test_rejects_empty_or_negative_penalties(held_out, penalties):
    with pytest.raises(ValueError, match="penalties"):
        fit_baseline(held_out, penalties)
