"""Tests that Arrow batches sent to Python are limited to a few megabytes, regardless of partition size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendcast.llm import mixing
from spendcast.session import limit_arrow_batch_size

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def fresh(spark):
    return spark.newSession()


def test_mixing_processes_large_partition_in_small_batches(fresh, monkeypatch):
    original_measure = mixing._measure

    def measure_with_size_limit(texts: pa.Array) -> pa.Array:
        if texts.nbytes > 2**22:
            raise MemoryError(f"A batch has {texts.nbytes} bytes.")
        return original_measure(texts)

    monkeypatch.setattr(mixing, "_measure", measure_with_size_limit)
    columns = {
        "doc_id": F.col("id"),
        "source": F.lit("web"),
        "text": F.concat(F.lit("word " * 2000), "id"),
    }
    docs_df = fresh.range(2000, numPartitions=1).withColumns(columns)
    mixed_df = mixing.mix_sources(docs_df, mixing.MixConfig(volume=1.5))
    assert tuple(mixed_df.agg(F.count("*"), F.count_distinct("doc_id")).first()) == (
        3000,
        2000,
    )


def test_preserves_configured_batch_size_limit(fresh):
    fresh.conf.set(MAX_BATCH_BYTES_CONF, "16m")
    limit_arrow_batch_size(fresh)
    assert fresh.conf.get(MAX_BATCH_BYTES_CONF) == "16m"
