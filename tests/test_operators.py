"""Test distributed operators against brute-force references on skewed and degenerate input."""

import math
from collections import Counter
from contextlib import nullcontext

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, spark_partition_id, when

from starcast.operators.arrays import top_k_per_group
from starcast.operators.histogram import log_histogram
from starcast.operators.joins import IterativeJoiner, fits_broadcast, lookup
from starcast.operators.quantiles import QUARTILES, quantiles
from starcast.operators.ranking import add_row_number_within, running_total
from starcast.operators.smoothing import local_linear_trend
from starcast.operators.solver import conjugate_gradient
from starcast.operators.unseen import top_n_unseen
from starcast.session import overridden
from starcast.sources.scratch import IterationScratch, materialise
from tests.support import collect_sorted_rows, shuffle_loads, disable_broadcast_joins


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a skewed join key and a lookup table to join it to.

    Key 7 holds a third of the rows and the null key about a tenth. Keys >= 900 have no match.
    """
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 7 != 0, row_id % 1000)
    skewed_df = spark.range(60_000, numPartitions=24).select(key.alias("key"))
    lookup_df = spark.range(900).select(
        row_id.cast("int").alias("key"), (row_id * 2).alias("double")
    )
    return skewed_df, materialise(lookup_df)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    ("limit", "join"), [("4k", "ShuffledHashJoin"), ("-1", "SortMergeJoin")]
)
def test_salted_lookup_matches_plain_join(spark, skewed, capsys, how, limit, join):
    skewed_df, lookup_df = skewed
    expected = Counter(skewed_df.join(lookup_df, "key", how).collect())
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = lookup(skewed_df, lookup_df, "key", how)
        joined_df.explain()
        assert Counter(joined_df.collect()) == expected
    assert join in capsys.readouterr().out


@pytest.mark.parametrize("counted", [False, True])
def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed, counted):
    frequency_df = skewed[0].dropna().groupBy("key").count() if counted else None
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with disable_broadcast_joins(spark), overridden(spark, shuffle_conf):
        joined_df = lookup(*skewed, "key", frequency=frequency_df)
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 60_000 / 6


def test_iterative_joiner_keeps_cached_rows_balanced_without_reshuffling(
    spark, skewed, capsys
):
    skewed_df, lookup_df = skewed
    expected = Counter(skewed_df.join(lookup_df, "key", "left").collect())
    scratch = IterationScratch(spark)
    conf_override = overridden(spark, {"spark.sql.shuffle.partitions": "32"})
    with disable_broadcast_joins(spark), conf_override, IterativeJoiner(
        skewed_df
    ) as joiner:
        for _ in range(3):
            with scratch.next():
                joined_df = joiner.lookup(lookup_df, "key")
                joined_df.explain()
                actual = joined_df.withColumn("task", spark_partition_id()).collect()
            assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1
            assert Counter(row[:-1] for row in actual) == expected
            assert max(Counter(row.task for row in actual).values()) < 60_000 / 6
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert Counter(joined_df.collect()) == expected


def test_fits_broadcast_respects_threshold(spark, skewed):
    _, lookup_df = skewed
    assert fits_broadcast(lookup_df)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not fits_broadcast(lookup_df)


def test_running_total(spark):
    df = spark.range(5000).repartition(7)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = dict(running_total(df, [desc("id")], col("id") % 5, "total").collect())
    descending_ids = np.arange(5000)[::-1]
    assert [totals[row_id] for row_id in descending_ids] == list(
        np.cumsum(descending_ids % 5)
    )


def test_row_number_within_key_splits_large_groups_across_tasks(spark):
    df = spark.range(6000, numPartitions=3).selectExpr(
        "id", "if(id % 3 = 0, id, id % 3) AS key"
    )
    with shuffle_loads(spark) as loads:
        numbered = materialise(
            add_row_number_within(df, "key", [desc("id")], "place", 100)
        ).toPandas()
    assert len(numbered) == 6000 and max(map(max, loads)) < 1500
    assert (numbered.place == numbered.groupby("key").id.rank(ascending=False)).all()


@pytest.mark.parametrize("distributed", [False, True])
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.integers(-8, 8)), min_size=1)
)
def test_quartiles_are_exact(spark, distributed, rows):
    df = spark.createDataFrame(
        [(g, x / 3) for g, x in rows] + [(1, None)], "g INT, x DOUBLE"
    )
    with disable_broadcast_joins(spark) if distributed else nullcontext():
        actual = {
            row[0]: row[1:] for row in quantiles(df, "x", QUARTILES, ["g"]).collect()
        }
    assert actual.keys() == {group for group, _ in rows}
    for group, quartiles in actual.items():
        group_values = [x / 3 for g, x in rows if g == group]
        assert quartiles == pytest.approx(
            tuple(np.quantile(group_values, [0.25, 0.5, 0.75]))
        )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 2, 9000]), st.floats(0, 50) | st.floats(0, 1e-14))
    )
)
def test_top_k_per_group_is_exact(rows):
    groups, scores = np.reshape(rows, (-1, 2)).T
    order = sorted(range(len(rows)), key=lambda i: -scores[i])
    expected = [
        (position, rank)
        for group in sorted(set(groups))
        for rank, position in enumerate(
            [i for i in order if groups[i] == group][:3], start=1
        )
    ]
    assert list(zip(*top_k_per_group(groups.astype(int), scores, 3))) == expected


def test_histogram_assigns_edge_value_to_lower_bin(spark):
    bins = log_histogram(
        spark.createDataFrame([(1,), (10,), (100,)], "x BIGINT"), "x"
    ).collect()
    assert len(bins) == 30
    assert {row.bin for row in bins if row.n} == {0, 14, 29}


def test_histogram_of_equal_values_has_one_bin(spark):
    df = spark.createDataFrame([(4,), (4,)], "x BIGINT")
    assert collect_sorted_rows(log_histogram(df, "x")) == [(0, 4.0, 4.0, 2)]


def test_trend_matches_weighted_least_squares(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 30, 200)
    y = np.sin(x / 5) + rng.normal(0, 0.2, 200)
    df = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x BIGINT, y DOUBLE")
    points = local_linear_trend(df, "x", "y").collect()
    assert len(points) == 80
    for point in points:
        bandwidth = np.quantile(abs(np.unique(x) - point.x), 0.75)
        weights = np.clip(1 - (abs(x - point.x) / bandwidth) ** 3, 0, None) ** 3
        assert point.fit == pytest.approx(
            np.polyfit(x - point.x, y, 1, w=np.sqrt(weights))[1]
        )
        assert point.lo < point.fit < point.hi


def test_trend_is_numerically_stable_with_extreme_outlier(spark):
    df = spark.createDataFrame(
        [(0, 9.0), (1, 1.0), (90_001, 4.0)], "x BIGINT, y DOUBLE"
    )
    for point in local_linear_trend(df, "x", "y").where("point_no >= 40").collect():
        assert point.fit == pytest.approx(1 + (point.x - 1) / 30_000, rel=1e-10)


def test_trend_is_null_for_single_distinct_x(spark):
    df = spark.createDataFrame([(3, 1.0), (3, 2.0)], "x BIGINT, y DOUBLE")
    trend_df = local_linear_trend(df, "x", "y", points=2)
    assert collect_sorted_rows(trend_df) == [
        (0, 3.0, None, None, None),
        (1, 3.0, None, None, None),
    ]


def test_solver_raises_when_not_converged(spark):
    system_df = spark.createDataFrame(
        [(1, 2.0, 1.0)], "key INT, diagonal DOUBLE, target DOUBLE"
    )
    with pytest.raises(ArithmeticError):
        conjugate_gradient(
            system_df, "key", lambda vector: vector, tolerance=1e-9, max_steps=0
        )


@pytest.mark.parametrize("count", [10, 70])
def test_top_n_unseen_paginates_past_seen_movies(spark, count):
    catalogue = range(300)
    seen_by_user = {
        "nothing": [],
        "a few, twice": [0, 2, 63, 64, 2],
        "just enough left on the first page": range(54),
        "one too few left on the first page": range(55),
        "three pages": range(192),
        "all but a scattered few": [movie for movie in catalogue if movie % 50],
        "everything": catalogue,
    }
    pairs = [(user, movie) for user, movies in seen_by_user.items() for movie in movies]
    recommendations_df = top_n_unseen(
        spark.createDataFrame([(user,) for user in seen_by_user], "user_id STRING"),
        spark.createDataFrame(pairs, "user_id STRING, movie_id BIGINT"),
        spark.range(len(catalogue)).toDF("movie_id"),
        ["movie_id"],
        count,
    )
    expected = [
        (user, rank, movie)
        for user, movies in seen_by_user.items()
        for rank, movie in enumerate(
            sorted(set(catalogue) - set(movies))[:count], start=1
        )
    ]
    assert sorted(recommendations_df.collect()) == sorted(expected)
