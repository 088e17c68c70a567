"""Helpers for comparing Spark results with DuckDB and pandas reference implementations."""

from contextlib import closing, contextmanager
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrameWriter

from starcast.session import overridden
from tests.datasets import SCHEMAS


def disable_broadcast_joins(spark):
    """Temporarily disable automatic broadcast joins to exercise the large-table code paths."""
    return overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@contextmanager
def shuffle_loads(spark, tasks: int = 16):
    """Yield a list that records per-partition row counts for each shuffle in a Parquet write.

    Broadcast joins and AQE are disabled, so only the library's own skew handling applies.
    """
    loads = []
    original_write = DataFrameWriter.parquet
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(tasks),
    }

    def measure_and_write(writer, *args, **kwargs):
        nodes = [writer._df._jdf.queryExecution().executedPlan()]
        for node in nodes:
            nodes += map(node.children().apply, range(node.children().size()))
            if node.nodeName() == "Exchange":
                loads.append(
                    [len(rows) for rows in node.execute().toJavaRDD().glom().collect()]
                )
        original_write(writer, *args, **kwargs)

    with disable_broadcast_joins(spark), overridden(spark, conf):
        with patch.object(DataFrameWriter, "parquet", measure_and_write):
            yield loads


class Shuffle(NamedTuple):
    """A shuffle's child plan node and the names and types of the shuffled columns."""

    source: str
    columns: list[str]
    types: list[str]


@contextmanager
def planned_shuffles(spark):
    """Yield a list that records each shuffle in a Parquet write, with broadcast joins disabled."""
    shuffles = []
    original_write = DataFrameWriter.parquet
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"}

    def record_and_write(writer, *args, **kwargs):
        nodes = [writer._df._jdf.queryExecution().executedPlan()]
        for node in nodes:
            nodes += map(node.children().apply, range(node.children().size()))
            if node.nodeName() == "Exchange":
                names, fields = list(node.schema().fieldNames()), node.schema().fields()
                types = [field.dataType().typeName() for field in fields]
                shuffles.append(Shuffle(node.child().nodeName(), names, types))
        original_write(writer, *args, **kwargs)

    with disable_broadcast_joins(spark), overridden(spark, conf):
        with patch.object(DataFrameWriter, "parquet", record_and_write):
            yield shuffles


def run_sql(query: str, data_dir: str) -> pa.Table:
    with closing(duckdb.connect()) as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(conn.sql(query))


def assert_matches_sql(df, query: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.schema.names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-10, err_msg=name
        )


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def read_table(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def read_finite_ratings(data_dir: str, table: str = "ratings") -> pd.DataFrame:
    ratings = read_table(data_dir, table)
    return ratings[np.isfinite(ratings.rating)].reset_index(drop=True)


def build_genre_indicators(data_dir: str, movie_ids: pd.Series) -> np.ndarray:
    """Return a multi-hot matrix with one row per given movie and one column per modelled genre."""
    genres = read_table(data_dir, "movies").set_index("movie_id").genres.fillna("")
    indicators = genres.str.get_dummies("|").drop(
        columns="(no genres listed)", errors="ignore"
    )
    return indicators.reindex(movie_ids, fill_value=0).to_numpy(float)


def with_baseline(
    train_df: pd.DataFrame, df: pd.DataFrame, penalty: float = 4.75
) -> pd.DataFrame:
    """Add the regularized baseline prediction as `base`, dropping rows it cannot predict."""

    def estimate_bias(residual, key):
        groups = residual.groupby(train_df[key])
        return groups.sum() / (groups.size() + penalty)

    global_mean = train_df.rating.mean()
    movie_bias = estimate_bias(train_df.rating - global_mean, "movie_id")
    user_bias = estimate_bias(
        train_df.rating - global_mean - train_df.movie_id.map(movie_bias), "user_id"
    )
    base = global_mean + df.movie_id.map(movie_bias) + df.user_id.map(user_bias)
    return df.assign(base=base).dropna(subset="base").reset_index(drop=True)


def rmse(df: pd.DataFrame, prediction_col: str) -> float:
    return float(np.sqrt(((df.rating - df[prediction_col]) ** 2).mean(skipna=False)))


def write_lines(path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)
