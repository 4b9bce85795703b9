"""Per-customer tables that are updated incrementally in batches.

Each batch writes one row per customer in that batch. Other customers' rows are read only during
compaction, every ``rewrite_every`` batches. Both classes persist all state under their path, so a
new instance on the same path resumes after a restart.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.cleaning import drop_incomplete
from spendcast.operators.features import customer_totals, features_as_of, merge_totals
from spendcast.operators.runs import latest_scores, filter_valid_scores
from spendcast.operators.timeline import latest_date
from spendcast.sources.manifest import MANIFEST_SCHEMA, FileBatch, unconsumed
from spendcast.sources.merged_table import COMPACTION_INTERVAL, MergedTable
from spendcast.sources.scratch import materialize
from spendcast.sources.tables import broadcast_if_small, create_small_df

# A set of seq values is stored as a sparse bitmap, with one row per non-empty 64-bit word.
_STATE_TABLE_SCHEMAS = {
    "counted_seqs": "word bigint, counted bigint",
    "consumed_files": MANIFEST_SCHEMA,
}


def _seq_word_index() -> Column:
    return F.shiftright(F.col("seq").cast("long"), 6).alias("word")


def _seq_bit_mask() -> Column:
    return F.expr("shiftleft(1L, int(seq & 63))")


def _merge_bitmaps(seqs: DataFrame) -> DataFrame:
    """Merge bitmaps into one row per word, sorted so that reads can skip data outside a batch's word range."""
    return (
        seqs.groupBy("word")
        .agg(F.bit_or("counted").alias("counted"))
        .sortWithinPartitions("word")
    )


class FeatureTable:
    """Customer features over all purchases added so far, deduplicated by ``seq``.

    Totals are committed atomically with two state tables: counted seq values and consumed files.
    The first prevents double counting from duplicates, overlapping batches and compacted files; the
    second avoids rereading files. Neither depends on load times, so batches may arrive out of order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        rewrite_every: int = COMPACTION_INTERVAL,
    ):
        state_merge_fns = {
            "counted_seqs": _merge_bitmaps,
            "consumed_files": lambda files: files.distinct(),
        }
        self._totals = MergedTable(
            spark, path, merge_totals, rewrite_every, state_merge_fns
        )

    def unconsumed(self, data_dir: str) -> FileBatch:
        """Return the ``purchases`` files in ``data_dir`` that ``add`` has not recorded as consumed."""
        return unconsumed(data_dir, "purchases", self._record("consumed_files"))

    def add(
        self, raw_purchases: DataFrame, consumed_files: DataFrame | None = None
    ) -> None:
        """Merge complete rows with a new ``seq`` into the totals. Rows sharing a seq are treated as duplicates.

        ``consumed_files`` holds the manifest entries of files that are fully processed after this batch.
        """
        batch = drop_incomplete(raw_purchases)
        batch_no = self._totals.last_batch_no() + 1
        bitmaps = self._compare(batch)
        batch_bits = F.col("offered")
        counted_bits = F.col("counted")
        new_bits = batch_bits.bitwiseAND(F.bitwise_not(counted_bits))
        has_overlap = batch_bits.bitwiseAND(counted_bits) != 0
        new_word_count, overlap_word_count, duplicate_word_count = bitmaps.agg(
            F.count_if(new_bits != 0),
            F.count_if(has_overlap),
            F.count_if(F.bit_count(batch_bits) < F.col("rows")),
        ).first()
        files = (
            self._nothing("consumed_files")
            if consumed_files is None
            else consumed_files
        )
        if batch_no and not new_word_count and files.isEmpty():
            return

        # A typical batch skips both deduplication steps and is aggregated without shuffling raw purchases.
        if overlap_word_count:
            overlap_bitmaps = broadcast_if_small(
                bitmaps.where(has_overlap).select("word", "counted"), overlap_word_count
            )
            joined = batch.select("*", _seq_word_index()).join(
                overlap_bitmaps, "word", "left"
            )
            batch = joined.where(
                F.zeroifnull(counted_bits).bitwiseAND(_seq_bit_mask()) == 0
            )
        if duplicate_word_count:
            batch = batch.dropDuplicates(["seq"])
        new_seqs = (
            bitmaps.where(new_bits != 0)
            .select("word", new_bits.alias("counted"))
            .sortWithinPartitions("word")
        )
        self._totals.apply(
            customer_totals(batch),
            batch_no,
            counted_seqs=new_seqs,
            consumed_files=files,
        )

    def _compare(self, batch: DataFrame) -> DataFrame:
        """Return the row count and the incoming (``offered``) and stored (``counted``) bitmaps per batch word."""
        batch_bitmaps = materialize(
            batch.groupBy(_seq_word_index()).agg(
                F.bit_or(_seq_bit_mask()).alias("offered"), F.count("*").alias("rows")
            )
        )
        min_word, max_word, null_word_count = batch_bitmaps.agg(
            F.min("word"), F.max("word"), F.count_if(F.isnull("word"))
        ).first()
        if null_word_count:
            raise ValueError(
                "Some purchases have no seq, so there is no telling whether they were counted."
            )
        stored_bitmaps = _merge_bitmaps(
            self._record("counted_seqs").where(
                F.col("word").between(min_word or 0, max_word or 0)
            )
        )
        return materialize(
            batch_bitmaps.join(stored_bitmaps, "word", "left").withColumn(
                "counted", F.zeroifnull("counted")
            )
        )

    def _record(self, table_name: str) -> DataFrame:
        return (
            self._totals.read_unmerged(table_name)
            if self._totals.last_batch_no() >= 0
            else self._nothing(table_name)
        )

    def _nothing(self, table_name: str) -> DataFrame:
        return create_small_df(
            self._totals.folder.spark, [], _STATE_TABLE_SCHEMAS[table_name]
        )

    def read(self) -> DataFrame:
        """Return the features. Recency is computed on read, as it also changes for customers with no new purchases."""
        totals = self._totals.read()
        return features_as_of(totals, latest_date(totals, "last_date"))


class ScoreTable:
    """Each customer's scores from the latest run that scored them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        rewrite_every: int = COMPACTION_INTERVAL,
    ):
        self._scores = MergedTable(spark, path, latest_scores, rewrite_every)

    def add(self, past_scores: DataFrame) -> None:
        """Upsert valid scores. The operation is idempotent, and batches may arrive out of order."""
        self._scores.apply(latest_scores(filter_valid_scores(past_scores)))

    def read(self) -> DataFrame:
        return self._scores.read()
