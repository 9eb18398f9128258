"""Tests for the batch and broadcast size limits used by the corpus operators."""

import pyarrow as pa
import pytest

from pitlake.llm.frames import (
    BATCH_BYTES_SETTING,
    TEXT_BATCH_BYTES,
    limit_arrow_batch_size,
)
from pitlake.session import session_settings


@pytest.mark.parametrize(
    "configured, limit", [("64MB", TEXT_BATCH_BYTES), ("1m", 1 << 20)]
)
def test_arrow_batch_ends_at_row_that_reaches_byte_limit(spark, configured, limit):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [[len(text) for text in batch["text"].to_pylist()]]}
            )

    texts_df = spark.range(100, numPartitions=1).selectExpr(
        "repeat('x', if(id = 50, 6000000, 100000)) AS text"
    )
    with session_settings(spark, {BATCH_BYTES_SETTING: configured}):
        limit_arrow_batch_size(spark)
        batches = [
            row.lengths
            for row in texts_df.mapInArrow(
                get_text_lengths, "lengths array<bigint>"
            ).collect()
        ]
    assert sum(batches, []) == [100_000] * 50 + [6_000_000] + [100_000] * 49
    assert all(sum(batch[:-1]) < limit <= sum(batch) for batch in batches[:-1])
    assert sum(batches[-1][:-1]) < limit
