"""Tests for the corpus jobs and pipeline, run against the sample tables."""

import zlib
from collections import Counter
from functools import partial

import duckdb
import pytest

import corpus_pipeline
from staycast.llm import definitions, jobs
from staycast.llm.__main__ import COMMANDS
from staycast.llm.jobs import DOCUMENT_COLUMNS
from staycast.llm.toxicity import THRESHOLD
from staycast.session import run_together
from staycast.sources.scratch import stage
from tests.llm.support import table
from tests.support import (
    Stopped,
    assert_same_rows,
    group_rows_by,
    collect_dicts,
    run_jobs,
    fail_before_commit,
    count_table_versions,
)

PER_DOCUMENT_JOBS = [
    "score_quality",
    "score_toxicity",
    "group_similar_documents",
    "mix_documents",
    "shard_documents",
]
OTHER_JOBS = [
    "pack_documents",
    "archive_pages",
    "extract_page_texts",
    "group_similar_embeddings",
    "nearest_embeddings",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_duckdb_query(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in ("documents", "labels", "embeddings", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def word_count(document: dict) -> int:
    return len((document["text"] or "").encode().split())


@pytest.fixture(scope="module")
def results(spark, sample_dir, tokenizer_path) -> dict[str, list[dict]]:
    return run_jobs(
        spark,
        {
            name: partial(getattr(jobs, name), spark, sample_dir)
            for name in PER_DOCUMENT_JOBS + OTHER_JOBS
        },
    )


@pytest.fixture(scope="module")
def documents(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in run_duckdb_query(
            sample_dir, "FROM documents LEFT JOIN labels USING (doc_id)"
        )
    }


@pytest.fixture(scope="module")
def stages(
    spark, sample_dir, documents, tokenizer_path
) -> dict[str, dict[str, list[dict]]]:
    """Return each pipeline stage's output for the sample documents, edge cases derived from them, and empty input."""

    def run_stages(docs_df) -> dict[str, list[dict]]:
        return {
            name: collect_dicts(docs_df := stage(stage_fn(spark, docs_df, sample_dir)))
            for name, stage_fn in corpus_pipeline.STAGES
        }

    clean_docs = (
        row
        for row in documents.values()
        if (row["quality"], row["toxic"]) == (1, 0) and row["n_chars"] > 900
    )
    clean_texts = list(dict.fromkeys(row["text"] for row in clean_docs))
    edge_case_rows = [
        *[(1, clean_texts[0], "en", "a", 1)] * 9,
        (None, clean_texts[1], None, None, None),
    ]
    edge_case_rows += [
        (3, "\n".join(clean_texts[2:]), "en", "a", 0),
        (4, None, "en", "a", 0),
        (5, "", "en", "a", 0),
    ]
    sample_df = jobs.read_table(spark, sample_dir, "documents")
    inputs = {
        "sample": sample_df,
        "odd": table(spark, edge_case_rows, SCHEMA),
        "empty": table(spark, [], SCHEMA),
    }
    return run_together(
        spark, {name: partial(run_stages, docs_df) for name, docs_df in inputs.items()}
    )


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("archive_pages", definitions.ARCHIVED_PAGES_SQL),
        ("nearest_embeddings", definitions.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["archive", "search"],
)
def test_job_matches_reference_sql(results, sample_dir, name, statement):
    assert_same_rows(results[name], run_duckdb_query(sample_dir, statement))


def test_jobs_cover_all_input_rows(results, documents, sample_dir):
    for name in PER_DOCUMENT_JOBS:
        assert sorted(row["doc_id"] for row in results[name]) == sorted(documents)
    assert set(group_rows_by(results["pack_documents"], "doc_id")) == set(documents)
    assert len(results["group_similar_embeddings"]) == len(
        run_duckdb_query(sample_dir, "FROM embeddings")
    )
    assert len(results["extract_page_texts"]) == len(
        run_duckdb_query(sample_dir, "FROM pages")
    )
    assert all(
        row["text"] and "track(" not in row["text"]
        for row in results["extract_page_texts"]
    )


@pytest.mark.parametrize(
    ("job", "decision", "label"),
    [
        (jobs.score_toxicity, "predicted", "toxic"),
        (jobs.score_quality, "kept", "quality"),
    ],
)
def test_classifier_beats_majority_class_baseline(
    spark, data_root, job, decision, label
):
    predictions = dict(
        job(spark, f"{data_root}/sf0.1").select("doc_id", decision).collect()
    )
    held_out = [
        row
        for row in run_duckdb_query(f"{data_root}/sf0.1", "FROM labels")
        if is_held_out(row["doc_id"])
    ]
    baseline_errors = min(Counter(row[label] for row in held_out).values())
    assert (
        sum(predictions[row["doc_id"]] != row[label] for row in held_out)
        < baseline_errors / 5
    )


def test_toxicity_model_trained_on_small_sample_generalizes_to_another_corpus(
    spark, data_root, sample_dir
):
    labelled = run_duckdb_query(
        f"{data_root}/sf0.1",
        "SELECT doc_id, text, toxic FROM documents JOIN labels USING (doc_id)",
    )
    held_out = [row for row in labelled if is_held_out(row["doc_id"])]
    scores = jobs.fit_toxicity(spark, sample_dir).probabilities(
        [row["text"] for row in held_out]
    )
    confusion_matrix = Counter(
        (row["toxic"], bool(score >= THRESHOLD))
        for row, score in zip(held_out, scores, strict=True)
    )
    assert confusion_matrix[1, False] < confusion_matrix[1, True] / 5
    assert confusion_matrix[0, True] < confusion_matrix[0, False] / 50


def test_held_out_labels_do_not_affect_scores(spark, results, sample_dir, tmp_path):
    assert all(
        row["held_out"] == is_held_out(row["doc_id"])
        for row in results["score_toxicity"]
    )
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(jobs.is_held_out().cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    text_only_df = jobs.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        jobs.score_toxicity(spark, str(tmp_path)), results["score_toxicity"]
    )


def test_shard_manifest_records_document_size_and_checksum(results, documents):
    for row in results["shard_documents"]:
        text_bytes = documents[row["doc_id"]]["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        assert row["grown_shard"] in (row["shard"], jobs.SHARDS)


def test_cli_writes_shards_matching_manifest(spark, sample_dir, documents, tmp_path):
    shards_dir = str(tmp_path / "shards")
    result_dir = str(tmp_path / "result")
    COMMANDS.run(
        [
            "shard_documents",
            sample_dir,
            "--shards",
            "3",
            "--output-dir",
            shards_dir,
            "--result",
            result_dir,
        ]
    )
    written, manifest = (
        dict(spark.read.parquet(path).select("doc_id", "shard").collect())
        for path in (shards_dir, result_dir)
    )
    assert (
        written == manifest
        and set(manifest) == set(documents)
        and set(manifest.values()) == {0, 1, 2}
    )


def test_pipeline_resumes_after_failure_and_sequences_match_packed_chunks(
    spark, sample_dir, stages, tmp_path
):
    with fail_before_commit("toxicity"), pytest.raises(Stopped):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    sequences_df = corpus_pipeline.training_sequences(spark, sample_dir, str(tmp_path))
    assert count_table_versions(tmp_path) == {
        "quality": 1,
        "toxicity": 2,
        "near_duplicates": 1,
        "mixing": 1,
    }

    token_ids = dict(sequences_df.select("sequence_id", "ids").collect())
    chunks = stages["sample"]["packing"]
    assert sum(map(len, token_ids.values())) == 4 * sum(
        chunk["length"] for chunk in chunks
    )
    for chunk in chunks:
        assert (
            zlib.crc32(
                token_ids[chunk["sequence_id"]][4 * chunk["offset"] :][
                    : 4 * chunk["length"]
                ]
            )
            == chunk["ids_crc32"]
        )


def test_each_stage_consumes_previous_stage_output(stages, results):
    ids_by_stage = {
        name: {row["doc_id"] for row in rows} for name, rows in stages["sample"].items()
    }
    assert ids_by_stage["quality"] == {
        row["doc_id"] for row in results["score_quality"] if row["kept"]
    }
    toxic_ids = {row["doc_id"] for row in results["score_toxicity"] if row["predicted"]}
    assert ids_by_stage["toxicity"] == ids_by_stage["quality"] - toxic_ids
    assert (
        ids_by_stage["packing"]
        == ids_by_stage["mixing"]
        < ids_by_stage["near_duplicates"]
        < ids_by_stage["toxicity"]
    )

    input_rows = [
        row
        for row in results["group_similar_documents"]
        if row["doc_id"] in ids_by_stage["toxicity"]
    ]
    deduplicated_rows = [
        row for row in input_rows if row["doc_id"] in ids_by_stage["near_duplicates"]
    ]
    assert set(group_rows_by(deduplicated_rows, "component_id")) == set(
        group_rows_by(input_rows, "component_id")
    )
    assert len(group_rows_by(deduplicated_rows, "fingerprint")) == len(
        deduplicated_rows
    )


def test_mixing_preserves_corpus_size_and_follows_source_weights(stages):
    input_rows = stages["sample"]["near_duplicates"]
    mixed_rows = stages["sample"]["mixing"]
    words_by_source = {
        source: sum(map(word_count, rows))
        for source, rows in group_rows_by(mixed_rows, "source").items()
    }
    assert sum(words_by_source.values()) == pytest.approx(
        sum(map(word_count, input_rows)), abs=len(words_by_source)
    )
    _, second, third, *_ = (
        words_by_source[source] for source in sorted(words_by_source)
    )
    assert second == pytest.approx(2 * third, abs=2)


def test_all_stages_handle_edge_case_and_empty_inputs(stages):
    assert not any(stages["empty"].values())
    *document_outputs, packed_rows = stages["odd"].values()
    assert all(tuple(rows[0]) == DOCUMENT_COLUMNS for rows in document_outputs)
    assert Counter(row["doc_id"] for row in stages["odd"]["toxicity"]) == {
        1: 9,
        None: 1,
        3: 1,
    }
    assert Counter(row["doc_id"] for row in stages["odd"]["near_duplicates"]) == {
        1: 1,
        None: 1,
        3: 1,
    }
    first_chunks = (row for row in packed_rows if row["piece"] == 0)
    assert Counter(row["doc_id"] for row in first_chunks) == Counter(
        row["doc_id"] for row in document_outputs[-1]
    )
