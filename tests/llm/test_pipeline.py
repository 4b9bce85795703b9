from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spendcast.sources.scratch import stored
from spendcast.sources.tables import to_arrow_table
from tests.llm.corpus import apply_random_edits, generate_text, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"

CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(40)} | {
    40: generate_text(40, 20_000)
}
# Deliberately corrupted texts.
LOW_QUALITY_DOCS = {
    doc_id: "!! ".join(generate_text(doc_id, 60).upper().split())
    for doc_id in range(50, 62)
}
DUPLICATE_DOCS = {
    70: CLEAN_DOCS[1],
    71: apply_random_edits(CLEAN_DOCS[2], 0, 1),
    72: None,
    73: "",
}


def write_input_tables(path, **tables) -> str:
    for name, (rows, schema) in tables.items():
        pq.write_table(to_arrow_table(rows, schema), path / f"{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    texts = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS).items(),
        (3, CLEAN_DOCS[3]),
        (None, generate_text(99, 80)),
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], None)
        for doc_id, text in texts
    ]
    labels = [
        *((doc_id, 1) for doc_id in [*range(10, 41), 73]),
        *((doc_id, 0) for doc_id in range(50, 58)),
    ]
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("corpus"), labels=(labels, LABELS_SCHEMA)
    )
    results = {"input": (docs_df := table(spark, rows, DOCUMENTS_SCHEMA))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = stored(stage(spark, docs_df, data_dir))
    return results


def ids(df) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


@pytest.mark.parametrize(
    "before, stage, dropped",
    [
        ("input", "quality_classifier", list(LOW_QUALITY_DOCS)),
        ("quality_classifier", "exact_dedup", [1, 3, 72, None]),
        ("exact_dedup", "jaccard_join", [71]),
    ],
)
def test_each_filter_stage_drops_only_expected_rows(stages, before, stage, dropped):
    assert stages[stage].dtypes == stages["input"].dtypes
    assert stages[stage].exceptAll(stages[before]).isEmpty()
    assert ids(stages[before]) - ids(stages[stage]) == Counter(dropped)


def test_mixing_upsamples_documents_and_all_rows_are_encoded(stages):
    mixed_counts = ids(stages["source_mixing"])
    assert stages["source_mixing"].dtypes == stages["input"].dtypes
    assert mixed_counts.keys() <= ids(stages["jaccard_join"]).keys() and set(
        mixed_counts.values()
    ) == {1, 2}
    assert ids(stages["sentencepiece"].where("round_trips")) == mixed_counts


def test_deletes_intermediate_tables_once_consumed(spark, tmp_path, monkeypatch):
    input_paths, exists_by_stage = [], []

    def record_stage_input(_, docs_df, __):
        input_paths.append(Path(urlsplit(docs_df.inputFiles()[0]).path))
        exists_by_stage.append([path.exists() for path in input_paths])
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", record_stage_input)] * 3)
    result_df = corpus_pipeline.run(
        spark,
        write_input_tables(
            tmp_path, documents=([(1, "a", None, None, 1)], DOCUMENTS_SCHEMA)
        ),
    )
    assert exists_by_stage[-1] == [True, False, True] and [
        path.exists() for path in input_paths
    ] == [True, False, False]
    assert result_df.count() == 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, documents=([], DOCUMENTS_SCHEMA), labels=([], LABELS_SCHEMA)
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
