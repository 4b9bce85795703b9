"""Source mixing to target weights using Efraimidis-Spirakis sampling.

Each source is assigned a target word count and first contributes as many full epochs as fit in that target.
To fill the remainder, each document gets an exponentially distributed key divided by its quality weight, and
documents are selected in key order until their cumulative word count is closest to the remainder.
This is weighted sampling without replacement (Efraimidis and Spirakis 2006).

Keys are derived from hashes, so one cutoff key defines each source's sample and reruns are deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.arrays import rebatch_by_text_size
from spendcast.llm.documents import text_or_empty
from spendcast.llm.tokens import Words, repeats_previous
from spendcast.operators.ranking import with_position, with_running_totals
from spendcast.session import limit_arrow_batch_size
from spendcast.sources.scratch import stored
from spendcast.sources.tables import broadcast_if_small

_IS_LETTER = np.array([byte > 0x7F or chr(byte).isalpha() for byte in range(256)])
_LEAST_QUALITY, _MOST_QUALITY = 1e-30, 1e30


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how much to sample from each source.

    ``weights`` is either a mapping from source name to weight, defaulting to 0 for unlisted sources, or a
    sequence assigned round-robin to sources in name order, with the null source last. A budget of ``volume``
    times the total word count is split by weight. Each source is capped at ``max_epochs`` times its own
    word count, and any excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < float("inf")
            for value in (*weights, self.volume, self.max_epochs)
        ):
            raise ValueError(
                "A mix needs weights, and its numbers must be finite and not negative."
            )


def plan_mix(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` and the sampled word count ``taken`` per row.

    ``quality`` is the document's sampling weight and defaults to the fraction of well-formed words in its text.
    Documents with null, NaN or non-positive quality are sampled last. Documents are never split, so a source
    misses its target by at most half a document. Null text has no words and is only included in full
    epochs. Null sources and ids are treated as regular values. Rows with the same id, text and quality get
    the same key and are sampled together. Other columns are ignored, and empty input produces empty output.
    """
    keyed_docs = stored(_assign_sampling_keys(docs, config, quality, F.col("doc_id")))
    return _with_copies(keyed_docs, _plan_sources(keyed_docs, config)).select(
        F.col("row").alias("doc_id"),
        *("source", "size", "source_size", "target", "copies"),
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Repeat each row of ``docs`` as many times as ``plan_mix`` specifies, without shuffling the texts."""
    source_plan = _plan_sources(
        _assign_sampling_keys(docs, config, quality, F.col("doc_id")), config
    )
    rows = _with_copies(
        _assign_sampling_keys(docs, config, quality, F.struct("*")), source_plan
    )
    return rows.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _measure(texts: pa.Array) -> pa.Array:
    """Compute each text's word count and smoothed fraction of well-formed words.

    A well-formed word starts and ends with a letter, allowing one trailing mark, and differs from the previous word.
    """
    word_counts = [np.zeros(0, np.int64)]
    well_formed_counts = [np.zeros(0, np.int64)]
    for batch in rebatch_by_text_size([pa.record_batch({"text": texts})]):
        words = Words(batch["text"])
        first = words.data[words.starts]
        penultimate = words.data[np.maximum(words.ends - 2, words.starts)]
        is_well_formed = words.by_text(
            _IS_LETTER[first]
            & _IS_LETTER[penultimate]
            & ~repeats_previous(words.hashes())
        )
        word_counts.append(is_well_formed.lengths)
        well_formed_counts.append(is_well_formed.sums())
    size = np.concatenate(word_counts)
    return pa.StructArray.from_arrays(
        [size, (np.concatenate(well_formed_counts) + 1) / (size + 2)],
        ["size", "ordinary"],
    )


def _assign_sampling_keys(
    docs: DataFrame, config: MixConfig, quality: Column | None, row: Column
) -> DataFrame:
    """Return ``row, source, size`` and the sampling ``key`` for each row."""
    limit_arrow_batch_size(docs.sparkSession)
    word_stats_udf = F.arrow_udf(_measure, "size long, ordinary double")
    doc_stats = docs.select(
        row.alias("row"),
        F.col("source").cast("string"),
        word_stats_udf(text_or_empty()).alias("words"),
        F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty()).alias("bits"),
        (F.lit(None) if quality is None else quality).cast("double").alias("quality"),
    )
    raw_weight = F.nanvl("words.ordinary" if quality is None else "quality", F.lit(0.0))
    weight = F.least(
        F.greatest(raw_weight, F.lit(_LEAST_QUALITY)), F.lit(_MOST_QUALITY)
    )
    uniform = (F.shiftrightunsigned("bits", 12) + 0.5) / 2**52
    return doc_stats.select(
        "row", "source", "words.size", (-F.log(uniform) / weight).alias("key")
    )


def _plan_sources(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and the ``last_key`` cutoff for its partial epoch."""
    key_sizes = stored(
        keyed_docs.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    targets = stored(
        _allocate_targets(
            stored(key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))),
            config,
        )
    )

    eligible = _join_source(key_sizes, targets).where(
        (F.col("missing") > 0) & (F.col("size") > 0)
    )
    candidates = stored(eligible.select("source_no", "missing", "key", "size"))
    cumulative = with_running_totals(
        candidates, ["key"], {"through": F.col("size")}, within=["source_no"]
    )
    sampled = cumulative.where(F.col("through") - F.col("size") / 2 <= F.col("missing"))
    return stored(
        targets.join(
            sampled.groupBy("source_no").agg(F.max("key").alias("last_key")),
            "source_no",
            "left",
        )
    )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate ``min(cap, level * weight)`` to each source by water-filling, so the targets sum to the word budget."""
    numbered = with_position(sources, [F.isnull("source"), "source"]).withColumnRenamed(
        "position", "source_no"
    )
    cap = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    weighted = stored(
        numbered.select(
            *sources.columns, "source_no", _source_weight(config).alias("weight")
        )
    )
    word_budget = config.volume * (weighted.agg(F.sum("source_size")).first()[0] or 0)

    # Sources reach their caps in order of cap / weight. Assuming that exactly the preceding sources are capped
    # gives a lower bound on the level for each source. One of these bounds is tight, so take the maximum.
    active = weighted.where(weight > 0)
    cumulative = with_running_totals(
        active,
        [F.try_divide(cap, weight), "source_no"],
        {"caps": cap, "weights": weight},
    )
    level_bound = (word_budget - F.col("caps") + cap) / (
        F.col("weights_total") - F.col("weights") + weight
    )
    level = cumulative.agg(F.max(level_bound)).first()[0] or 0.0

    target = F.least(cap, level * weight)
    epochs = F.zeroifnull(F.floor(F.try_divide(target, "source_size")))
    return weighted.withColumns(
        {
            "target": target,
            "epochs": epochs,
            "missing": target - epochs * F.col("source_size"),
        }
    )


def _source_weight(config: MixConfig) -> Column:
    if not isinstance(config.weights, Mapping):
        return F.lit([float(weight) for weight in config.weights])[
            (F.col("source_no") - 1) % len(config.weights)
        ]
    weights = {
        name: float(weight)
        for name, weight in config.weights.items()
        if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit([*weights]).cast("array<string>"),
        F.lit([*weights.values()]).cast("array<double>"),
    )
    null_weight = float(config.weights.get(None, 0))
    return F.when(F.isnull("source"), null_weight).otherwise(
        F.zeroifnull(F.try_element_at(weight_map, "source"))
    )


def _join_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    sources = broadcast_if_small(
        sources.withColumnRenamed("source", "planned"), sources.count()
    )
    return df.join(sources, F.col("source").eqNullSafe(F.col("planned")))


def _with_copies(keyed_docs: DataFrame, source_plan: DataFrame) -> DataFrame:
    is_sampled = (F.col("key") <= F.col("last_key")) & (F.col("size") > 0)
    return _join_source(keyed_docs, source_plan).withColumn(
        "copies", F.col("epochs") + F.when(is_sampled, 1).otherwise(0)
    )
