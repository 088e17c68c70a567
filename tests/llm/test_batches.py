"""Tests that Arrow batches are limited in bytes and that batch size does not affect results."""

import pyarrow as pa
import pytest

from starcast.llm.batches import BATCH_BYTES, BATCH_SETTING, limit_arrow_batch_size
from starcast.llm.stages import tokenize
from starcast.session import overridden
from tests.llm.support import documents, make_edge_case_rows, generate_text


@pytest.fixture
def session(spark):
    """Yield the session with the batch size limit unset, and restore the setting afterwards."""
    with overridden(spark, {BATCH_SETTING: "1"}):
        spark.conf.unset(BATCH_SETTING)
        yield spark


def test_limits_batch_bytes_without_truncating_long_texts(session):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    limit_arrow_batch_size(session)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    sizes = [
        size
        for (size,) in texts_df.mapInArrow(measure_batch_sizes, "size long").collect()
    ]
    assert sum(sizes) == 200 * 100_000
    assert max(sizes) <= BATCH_BYTES + 100_000


def test_existing_batch_limit_is_preserved_and_does_not_change_tokens(session):
    docs_df = documents(
        session,
        make_edge_case_rows() + [(i, generate_text(i), "a") for i in range(10, 60)],
    )
    expected = tokenize(session, docs_df, "").orderBy("start").collect()
    session.conf.set(BATCH_SETTING, "1000")
    assert tokenize(session, docs_df, "").orderBy("start").collect() == expected
    assert session.conf.get(BATCH_SETTING) == "1000"
