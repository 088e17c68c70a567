"""Tests for scoring batches whose key distribution differs from training, using synthetic rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, count, count_if, xxhash64

from starcast.models.baseline import DEFAULT_PENALTY, fit_baseline
from starcast.models.saved import SavedModel
from starcast.operators import joins
from starcast.operators.joins import Lookup, lookup_batch, prefilter_by_hash
from starcast.session import overridden
from starcast.sources.scratch import materialise
from tests.support import shuffle_loads, disable_broadcast_joins

N_REQUESTS = 30_000


@pytest.fixture(scope="module")
def table(spark):
    return materialise(spark.range(100_000).selectExpr("id * id AS key", "id AS root"))


@pytest.fixture(scope="module")
def baseline(spark):
    """Fit a baseline on data with no hot keys: one rating per user and ten per movie."""
    columns = "id AS user_id", "id % 1000 AS movie_id", "double(1 + id % 5) AS rating"
    return fit_baseline(spark.range(10_000).selectExpr(*columns))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("cut_up_to", [joins.SCREEN_KEYS, 10])
def test_lookup_batch_matches_regular_join(spark, table, monkeypatch, how, cut_up_to):
    monkeypatch.setattr(joins, "SCREEN_KEYS", cut_up_to)
    # The lookup table has keys outside the range of the batch's narrower join key type.
    batch_df = spark.range(300).selectExpr(
        "int(if(id % 3 = 0, 49, nullif(id % 70, 1))) AS key"
    )
    expected = Counter(batch_df.join(table, "key", how).collect())
    with disable_broadcast_joins(spark):
        assert (
            Counter(lookup_batch(batch_df, Lookup("key", table, how)).collect())
            == expected
        )


@pytest.mark.parametrize("size", [0, 3])
def test_empty_or_null_key_batch_has_no_matches(spark, table, size):
    batch_df = spark.range(size).selectExpr("bigint(NULL) AS key")
    with disable_broadcast_joins(spark):
        assert (
            lookup_batch(batch_df, Lookup("key", table)).collect()
            == [(None, None)] * size
        )


def test_avoids_shuffle_when_prefiltered_table_fits_broadcast(spark, table, capsys):
    batch_df = spark.range(50).toDF("key")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert not joins.fits_broadcast(table)
        joined_df = lookup_batch(batch_df, Lookup("key", table, "inner"))
        joined_df.explain()
        assert sorted(row.root for row in joined_df.collect()) == list(range(8))
    assert "hashpartitioning" not in capsys.readouterr().out


def test_batch_is_evaluated_once(spark, table):
    row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    batch_df = spark.range(40, numPartitions=2).selectExpr("id AS key", "id AS other")
    lookups = Lookup("key", table), Lookup("other", table.toDF("other", "other_root"))
    with disable_broadcast_joins(spark):
        assert (
            len(
                lookup_batch(
                    batch_df.mapInArrow(count_rows, batch_df.schema), *lookups
                ).collect()
            )
            == 40
        )
    assert row_count.value == 40


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000)
    members_df = spark.range(0, 400_000, 4)
    filtered_df = prefilter_by_hash(df, members_df, xxhash64("id"), "semi")
    total, false_positives = filtered_df.agg(
        count("*"), count_if(col("id") % 4 != 0)
    ).first()
    assert total - false_positives == 100_000 and false_positives < 30
    assert (
        prefilter_by_hash(df, members_df, xxhash64("id"), "anti").count()
        == 400_000 - total
    )


@pytest.mark.parametrize(
    ("user", "movie"),
    [
        pytest.param("id", "if(id % 3 = 0, -1, id % 1000)", id="an unknown movie"),
        pytest.param("if(id % 3 = 0, 7, id)", "id % 1000", id="a user with one rating"),
    ],
)
@pytest.mark.parametrize("stored", [True, False])
def test_hot_key_only_in_requests_does_not_skew_shuffles(
    spark, baseline, stored, user, movie
):
    columns = "id AS request_id", f"{user} AS user_id", f"{movie} AS movie_id"
    requests_df = spark.range(N_REQUESTS, numPartitions=4).selectExpr(*columns)
    model = SavedModel.of(baseline, DEFAULT_PENALTY)

    def score():
        return (
            model.score(requests_df)
            if stored
            else baseline.predict(requests_df, DEFAULT_PENALTY)
        )

    with shuffle_loads(spark) as loads:
        scored_df = materialise(score())
    assert [sum(load) for load in loads].count(N_REQUESTS) == 2
    assert max(map(max, loads)) < N_REQUESTS / 6
    assert scored_df.toArrow().sort_by("request_id").to_pydict() == (
        score().toArrow().sort_by("request_id").to_pydict()
    )
