import random
from collections import defaultdict

import numpy as np

from spendcast.llm.components import connected_components
from spendcast.llm.shared_keys import entries, find_shared_keys
from spendcast.llm.tokens import mix64
from spendcast.sources.tables import create_small_df
from tests.llm.corpus import label_connected_components


def test_resolves_chains_stars_and_cycles_across_tasks(spark):
    rng = random.Random(0)
    edges = [
        *((node, node + 1) for node in range(-50, 150)),
        *((500, node) for node in range(300, 480)),
        *((rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)),
        (2**62, 2**62),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), links_per_task=100
    )
    assert sorted(components_df.collect()) == sorted(
        label_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_shared_keys_require_multiple_distinct_ids(spark):
    rng = random.Random(1)
    pairs = [
        (0 if i % 3 else rng.randrange(1, 3000), rng.randrange(-2000, 2000))
        for i in range(9000)
    ]
    pairs = [(5000, 1), *pairs, *pairs[:50], (5000, 1)]
    pairs = list(
        zip(
            mix64(np.array(pairs)[:, 0].astype(np.uint64)).view(np.int64).tolist(),
            (item_id for _, item_id in pairs),
        )
    )
    ids_by_key = defaultdict(set)
    for key, item_id in pairs:
        ids_by_key[key].add(item_id)

    def extract_entries(batches):
        return (
            entries(batch["key"].to_numpy(), batch["id"].to_numpy())
            for batch in batches
        )

    actual = find_shared_keys(
        create_small_df(spark, pairs, "key bigint, id bigint"),
        extract_entries,
        len(pairs),
    ).collect()
    assert set(map(tuple, actual)) == {
        (key, item_id) for key, item_id in pairs if len(ids_by_key[key]) > 1
    }
