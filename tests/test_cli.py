"""Tests that CLI commands dispatch to their jobs, using synthetic input files."""

import pytest

from starcast.cli import main
from starcast.sources.store import Store
from starcast.streaming import loading
from tests.support import write_lines


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert {"model_leaderboard", "genre_stats"} < {line.split()[0] for line in lines}
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    ("name", "table", "column"),
    [
        ("genre_extremes", "genre_extremes", "measure"),
        ("merge_catalogue", "movies", "status"),
    ],
)
def test_query_writes_result_table(
    spark, sample_dir, tmp_path, capsys, name, table, column
):
    main(["query", name, "--data", sample_dir, "--output", str(tmp_path)])
    capsys.readouterr()
    main(["show", str(tmp_path), table])
    assert column in capsys.readouterr().out


def test_split_accepts_fractions_and_seeds(spark, tmp_path):
    ratings_path = write_lines(
        tmp_path / "ratings.dat", [f"1::1::3::{ts}" for ts in range(100)]
    )
    movies_path = write_lines(tmp_path / "movies.dat", ["1::Alpha (1995)::War"])
    output_dir = str(tmp_path / "out")
    split_args = [
        "--holdout-fraction",
        "0.2",
        "--test-fraction",
        "0.5",
        "--test-seed",
        "3",
    ]
    main(
        [
            "split",
            "--ratings",
            ratings_path,
            "--movies",
            movies_path,
            "--output",
            output_dir,
            *split_args,
        ]
    )
    sizes_df = (
        Store.open(spark, output_dir).read("split_sizes").select("split", "n_rows")
    )
    assert dict(sizes_df.collect()) == {"validation": 20, "train": 40, "test": 40}


def test_stream_ingests_files_from_landing_directory(spark, tmp_path):
    write_lines(tmp_path / "landing" / "a.dat", ["1::2::3::4"])
    output_dir = str(tmp_path / "out")
    main(
        [
            "stream",
            "load-files",
            "--landing",
            str(tmp_path / "landing"),
            "--output",
            output_dir,
        ]
    )
    assert loading.read_loaded_ratings(spark, output_dir).count() == 1
