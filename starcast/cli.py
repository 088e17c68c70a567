"""Command-line interface. Run `python -m starcast --help`, or pass this file to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from starcast.evaluation import queries as evaluation_queries
from starcast.evaluation.leaderboard import MODEL_NAMES
from starcast.models import queries as model_queries
from starcast.models.saved import SavedModel
from starcast.plans import queries as job_queries
from starcast.plans.ingest import load_delivery, load_movies, load_ratings
from starcast.plans.splits import (
    HOLDOUT_SAMPLE_SPEC,
    TEST_SAMPLE_SPEC,
    Draw,
    split_delivery,
)
from starcast.plans.study import StudySettings, run_study, get_study_results
from starcast.profiling import queries as profiling_queries
from starcast.quality import queries as quality_queries
from starcast.recommend import queries as recommend_queries
from starcast.session import build_session
from starcast.sources.store import Store
from starcast.sources.tables import Tables
from starcast.streaming import loading, scoring, statistics
from starcast.streaming.runtime import Pace

QUERY_MODULES = (
    job_queries,
    quality_queries,
    profiling_queries,
    model_queries,
    evaluation_queries,
    recommend_queries,
)
MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)
    args.run(args)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _list(args: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:26} {inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    query = discover_queries()[args.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, args.output)
        if accepts_output
        else query(spark, args.data)
    )
    if args.output and not accepts_output:
        result = (
            Store.open(spark, args.output).commit({args.name: result}).read(args.name)
        )
    result.show(MAX_DISPLAY_ROWS, truncate=60)


def _show(args: argparse.Namespace) -> None:
    store = Store.open(_get_spark_session(), args.store)
    if args.table:
        store.read(args.table).show(MAX_DISPLAY_ROWS, truncate=60)
    else:
        _print_tables(store)


def _expired(args: argparse.Namespace) -> None:
    for folder in Store.open(_get_spark_session(), args.store).expired_folders(
        args.keep
    ):
        print(folder)


def _ingest(args: argparse.Namespace) -> None:
    if args.ratings and args.movies:
        store = load_delivery(
            _get_spark_session(), args.ratings, args.movies, args.output
        )
    elif args.ratings:
        store = load_ratings(_get_spark_session(), args.ratings, args.output)
    elif args.movies:
        store = load_movies(_get_spark_session(), args.movies, args.output)
    else:
        raise SystemExit("give --ratings, --movies or both")
    _print_tables(store)


def _split(args: argparse.Namespace) -> None:
    store = split_delivery(
        _get_spark_session(),
        args.ratings,
        args.movies,
        args.output,
        *_build_split_specs(args),
    )
    store.read("split_sizes").show()


def _study(args: argparse.Namespace) -> None:
    settings = StudySettings(
        *(getattr(args, field.name) for field in fields(StudySettings))
    )
    store = run_study(
        _get_spark_session(),
        args.ratings,
        args.movies,
        args.output,
        *_build_split_specs(args),
        settings,
    )
    get_study_results(store).show()


def _stream(args: argparse.Namespace) -> None:
    spark, job_kwargs = _get_spark_session(), {}
    if "model" in args:
        job_kwargs["model"] = SavedModel.load(spark, args.model)
    if "history_from" in args:
        job_kwargs["history"] = Tables(spark, args.history_from).ratings
    if "movies_from" in args:
        job_kwargs["movies"] = Tables(spark, args.movies_from).movies
    query = args.start(
        spark, args.landing, args.output, pace=Pace(args.every), **job_kwargs
    )
    query.awaitTermination()


def _build_split_specs(args: argparse.Namespace) -> tuple[Draw, Draw]:
    return Draw(args.holdout_fraction, args.holdout_seed), Draw(
        args.test_fraction, args.test_seed
    )


def _print_tables(store: Store) -> None:
    print(f"version {store.version} of {store.root}")
    for name in store.tables:
        print(f"{name:26} {', '.join(store.folders(name))}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starcast", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list, "list the queries")

    query_parser = add_command(
        "query", _query, "run a query on a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder with ratings.parquet and the rest"
    )
    query_parser.add_argument("--output", help="store to commit the result to")

    show_parser = add_command(
        "show", _show, "list a store's tables, or print the start of one"
    )
    show_parser.add_argument("store")
    show_parser.add_argument("table", nargs="?")

    expired_parser = add_command(
        "expired", _expired, "list the folders that only old versions need"
    )
    expired_parser.add_argument("store")
    expired_parser.add_argument(
        "--keep", type=int, default=1, help="versions that must stay readable"
    )

    ingest_parser = add_command(
        "ingest", _ingest, "load raw text files into typed tables"
    )
    split_parser = add_command(
        "split", _split, "turn raw files into train, test and validation sets"
    )
    study_parser = add_command(
        "study", _study, "run the whole study, from raw files to the final score"
    )
    for job_parser in (ingest_parser, split_parser, study_parser):
        job_parser.add_argument(
            "--ratings",
            required=job_parser is not ingest_parser,
            help="raw rating files",
        )
        job_parser.add_argument(
            "--movies",
            required=job_parser is not ingest_parser,
            help="raw catalogue files",
        )
        job_parser.add_argument(
            "--output", required=True, help="store to commit the tables to"
        )
    for job_parser in (split_parser, study_parser):
        for name, spec in (
            ("holdout", HOLDOUT_SAMPLE_SPEC),
            ("test", TEST_SAMPLE_SPEC),
        ):
            job_parser.add_argument(
                f"--{name}-fraction", type=float, default=spec.fraction
            )
            job_parser.add_argument(f"--{name}-seed", type=int, default=spec.seed)
    study_parser.add_argument(
        "--as-of-year", type=int, help="year up to which movie ages are counted"
    )
    study_parser.add_argument(
        "--charted-from", type=int, help="ratings that a charted combination needs"
    )
    study_parser.add_argument(
        "--baseline-grid", type=float, nargs="+", help="penalties to try"
    )
    study_parser.add_argument(
        "--rate-grid", type=float, nargs="+", help="penalties to try"
    )
    study_parser.add_argument(
        "--final-model", choices=MODEL_NAMES, help="model to store and validate"
    )
    study_parser.set_defaults(**asdict(StudySettings()))

    _add_stream_subcommands(
        add_command("stream", _stream, "run a streaming job on a landing folder")
    )
    return parser


def _add_stream_subcommands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(name: str, start_fn: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(start_fn).splitlines()[0]
        )
        subparser.set_defaults(start=start_fn)
        subparser.add_argument(
            "--landing", required=True, help="folder in which files arrive"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for tables and checkpoint"
        )
        subparser.add_argument(
            "--every", help="keep running at an interval such as '1 minute'"
        )
        return subparser

    data_dir_kwargs = {"required": True, "help": "folder of Parquet tables"}
    model_kwargs = {"required": True, "help": "store that holds the model"}
    add_job("load-files", loading.start_file_loader)
    add_job("load-feed", loading.start_feed_loader)
    add_job("movie-effects", statistics.start_movie_effects).add_argument(
        "--history-from", **data_dir_kwargs
    )
    add_job("genre-days", statistics.start_genre_days).add_argument(
        "--movies-from", **data_dir_kwargs
    )
    add_job("daily-errors", statistics.start_error_monitor).add_argument(
        "--model", **model_kwargs
    )
    add_job("score", scoring.start_scoring).add_argument("--model", **model_kwargs)


if __name__ == "__main__":
    main()
