import numpy as np
from pyspark.sql import functions as F

from spendcast.llm.blocks import Blocks


def test_skewed_key_uses_small_tiles_and_reshuffles_only_outliers(spark):
    """All items share one key and match each other, except for a separate cluster of three and one singleton."""
    items_df = spark.range(3000).select(
        "id", F.expr("if(id % 1000 = 999, 1, if(id = 7, 2, 0))").alias("kind")
    )
    rows_processed = spark.sparkContext.accumulator(0)
    rows_emitted = spark.sparkContext.accumulator(0)

    def find_edges(tile):
        kinds = tile.rows["kind"].to_numpy()
        if len(kinds) > 150:
            raise MemoryError(f"A tile has {len(kinds)} rows.")
        rows_processed.add(len(kinds))
        for row in range(tile.first_probe, len(kinds)):
            is_new_edge = (kinds == kinds[row]) & (tile.groups != tile.groups[row])
            neighbors = np.flatnonzero(is_new_edge[: min(row, tile.hosts)])
            if len(neighbors):
                rows_emitted.add(1)
                yield row, neighbors

    keys_df = items_df.select("id", F.lit(1).alias("key"))
    weighted_df = items_df.withColumn("weight", F.lit(1000))
    components_df = Blocks(
        keys_df, weighted_df, find_edges, block_weight=100_000
    ).components()
    assert dict(components_df.groupBy("component").count().collect()) == {
        0: 2996,
        999: 3,
    }
    assert rows_processed.value < 2.1 * 3000 and rows_emitted.value < 1.1 * 3000
