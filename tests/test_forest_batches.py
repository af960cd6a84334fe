"""Tests for per-task memory usage when reading a large forest, using synthetic pages."""

import tracemalloc

import pyarrow as pa

from staycast.models import pages
from staycast.models.forests import Forests


def test_reading_a_batch_copies_one_page_at_a_time():
    batch = pa.record_batch({"cuts": [bytes(100_000)] * 100})
    tracemalloc.start()
    try:
        bytes_read = sum(len(page["cuts"]) for page in pages.records([batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert bytes_read == 10_000_000
    assert peak_bytes < 500_000


def test_large_forest_is_read_in_small_arrow_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    pages_df = (
        spark.newSession()
        .range(0, 400, 1, 1)
        .selectExpr("binary(repeat('x', 100000 + int(id))) AS cuts")
    )
    batch_sizes = [
        row.size
        for row in Forests({}, {}, {}, pages_df)
        .pages.mapInArrow(get_batch_sizes, "size long")
        .collect()
    ]
    assert sum(batch_sizes) > 40_000_000
    assert max(batch_sizes) < 18_000_000
