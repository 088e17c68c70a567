"""Recommendation queries over a data folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from starcast.recommend.hybrid import recommend_hybrid
from starcast.recommend.similar_users import find_similar_users
from starcast.sources.store import open_output
from starcast.sources.tables import Tables

logger = logging.getLogger(__name__)


def hybrid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen catalogue movies per user, based on ratings and genre affinities."""
    tables = Tables(spark, data_dir)
    return recommend_hybrid(tables.ratings, tables.movies)


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's five nearest neighbours by genre preference."""
    tables = Tables(spark, data_dir)
    return find_similar_users(tables.ratings, tables.movies)
