"""Queries that run each corpus operator over its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.capture_index import build_capture_index
from spendcast.llm.documents import DOCUMENT_KEY, select_keyed_texts
from spendcast.llm.exact_dedup import find_exact_duplicates
from spendcast.llm.jaccard_join import jaccard_join
from spendcast.llm.language_models import score_texts
from spendcast.llm.lexical_search import ranked_search
from spendcast.llm.licenses import scan_licenses
from spendcast.llm.line_dedup import dedup_lines
from spendcast.llm.main_text import extract_main_text
from spendcast.llm.mixing import MixConfig, plan_mix
from spendcast.llm.neighbours import find_nearest_neighbours
from spendcast.llm.periodic_runs import Periodicity, find_runs
from spendcast.llm.piece_model import PieceModel
from spendcast.llm.pieces import encode_texts
from spendcast.llm.quality import score_quality, train_quality_model
from spendcast.llm.warc import read_archives, write_archives
from spendcast.sources.scratch import new_scratch_path
from spendcast.sources.tables import read_table

TRAINING_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)

_HELD_OUT_FOLD = 2
_LANGUAGE_MODEL_FOLDS = 7
_CLASSIFIER_FOLDS = 4
_QUERY_EVERY = 50


def _is_held_out(folds: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(_HELD_OUT_FOLD)
        .alias("held_out")
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with PPM and unigram models trained on six of seven folds."""
    held_out = _is_held_out(_LANGUAGE_MODEL_FOLDS)
    scores = score_texts(read_table(spark, data_dir, "documents"), learn_from=~held_out)
    return scores.select("doc_id", held_out, *scores.drop("doc_id").columns)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def archived_captures(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write every page to WARC files, read them back, and build a single sorted capture index."""
    output_dir = archive_dir or new_scratch_path(spark)
    write_archives(
        read_table(spark, data_dir, "pages"), output_dir, rename=archive_dir is not None
    )
    return build_capture_index(read_archives(spark, output_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % _QUERY_EVERY == 0), k=5
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document into its best SentencePiece segmentations, and check that it round-trips."""
    return encode_texts(
        read_table(spark, data_dir, "documents"), PieceModel.load(model_file)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(_CLASSIFIER_FOLDS)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of copies of each document in the training mix."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.8 on five-word shingles, and count links."""
    groups = jaccard_join(read_table(spark, data_dir, "documents"), count_links=True)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the copy retained by exact deduplication, with a SHA-256 digest for auditing."""
    docs = read_table(spark, data_dir, "documents")
    digests = (
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY, F.sha2("text", 256).alias("text_sha256"))
        .distinct()
    )
    groups = find_exact_duplicates(docs).join(digests, DOCUMENT_KEY)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_matches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank all documents for each benchmark item by BM25 to detect possible benchmark contamination."""
    return ranked_search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        k,
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with its declared licenses, and count and locate the key phrases."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def collapsed_runs(
    spark: SparkSession, data_dir: str, periodicity: Periodicity = Periodicity()
) -> DataFrame:
    """Find the periodic runs of words in every document, and collapse each to its first period."""
    return find_runs(read_table(spark, data_dir, "documents"), periodicity)
