"""Tests for applying Python functions to Arrow batches."""

import numpy as np

from channelmill.llm.workers import MAX_BATCH_BYTES, compute_batch_columns
from channelmill.session import SMALL_ARROW_BATCH_CONFIG
from channelmill.sources.scratch import stage
from tests.support import collect_sorted_rows


def test_splits_large_batches_and_leaves_session_config_unchanged(spark):
    def get_batch_bytes(texts):
        return [np.full(len(texts), texts.nbytes)]

    fresh_session = spark.newSession()
    texts = fresh_session.range(2000, numPartitions=1).selectExpr(
        "repeat('x', 5000) AS text"
    )
    sizes = texts.withColumns(
        compute_batch_columns(fresh_session, get_batch_bytes, ["text"], "size bigint")
    ).select("size")
    for result in (sizes, stage(sizes, "sizes")):
        assert (
            result.count() == 2000
            and max(collect_sorted_rows(result))[0] <= MAX_BATCH_BYTES
        )
    assert all(
        fresh_session.conf.get(key, None) is None for key in SMALL_ARROW_BATCH_CONFIG
    )
