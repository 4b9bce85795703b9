"""Small test corpora and naive reference implementations. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import functions as F

from spendcast.sources.tables import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash row key size score kept count id term component weight copies original start chunk words "
    "position rank payload content quality good col matches detections phrases labels runs n_words terms"
).split()

_SYLLABLES = "ba de fi go hu ka lé mo ni ßu".split()


def table(spark, rows, schema: str = DOCUMENTS_SCHEMA):
    """Create a DataFrame with extra columns whose names could collide with an operator's internal columns."""
    df = create_small_df(spark, rows, schema)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(1000)}"
    return " ".join(words)


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", lower(text))


def ngrams(tokens, n: int) -> set:
    return {
        tuple(tokens[start : start + n]) for start in range(max(len(tokens) - n + 1, 1))
    } - {()}


def find_similar_pairs(sets: dict, threshold_pct: int = 80) -> list[tuple]:
    non_empty = {key: members for key, members in sets.items() if members}
    pairs = combinations(non_empty.items(), 2)
    return [
        (key_a, key_b)
        for (key_a, a), (key_b, b) in pairs
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def label_connected_components(nodes: Iterable, edges: list[tuple]) -> dict:
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
