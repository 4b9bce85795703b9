"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and returns a
DataFrame. All stages except the last leave row values unchanged and preserve every column of ``docs``,
regardless of its name. In every stage, null text is treated as empty, text is never truncated, and empty
input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from spendcast.llm.exact_dedup import drop_exact_duplicates
from spendcast.llm.jaccard_join import drop_near_duplicates
from spendcast.llm.mixing import mix_sources
from spendcast.llm.piece_model import PieceModel
from spendcast.llm.pieces import encode_texts
from spendcast.llm.quality import drop_low_quality, train_quality_model
from spendcast.llm.queries import TRAINING_MIX
from spendcast.sources.scratch import stored, stored_briefly
from spendcast.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the rows of ``docs`` found in ``labels``, then drop the rows it rejects.

    Scores depend only on the text, so duplicate rows are kept or dropped together. If there are no negative
    examples, all rows are kept.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest ``doc_id``. Rows with a null id are dropped."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ``doc_id``, from each connected component of near-duplicate texts.

    Texts match at a Jaccard similarity threshold of 0.8 on five-word shingles. Texts without words never
    match and are kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to the target training mix, emitting each row zero, one or two times.

    A null source is treated as its own source, and duplicate rows are sampled together.
    """
    return mix_sources(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and check that the tokens decode to the original text."""
    return encode_texts(docs, PieceModel.load())


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_targets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet.

    Each intermediate table is deleted as soon as the next one is written.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for _, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(stored_briefly(stage(spark, docs, sf_dir)))
        return stored(final_stage(spark, docs, sf_dir))
