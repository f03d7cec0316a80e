"""Test the LLM jobs on the sample tables: output schemas, holdout splits and result quality."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from quoteloom.llm import queries
from tests.llm.support import index_by_doc_id
from tests.support import (
    assert_rows_equal,
    group_rows,
    read_input_rows,
    collect_rows,
    run_duckdb_query,
)

SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
FIRST_COLUMNS = {
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.quality_scores: SCORES_SCHEMA,
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.near_copy_components: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
    "kept_sha256 string",
    queries.secret_findings: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
    "base_sha256 string, spans string",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.source_mixture: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.training_batches: "doc_id bigint, token_offset bigint, n_tokens int, bucket int",
    queries.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score double",
}


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> dict:
    """Return each job's schema and rows. Small jobs mostly wait, so they run concurrently."""

    def run_job(job):
        result_df = job(spark, sample_dir)
        return ", ".join(map(" ".join, result_df.dtypes)), collect_rows(result_df)

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(FIRST_COLUMNS, pool.map(run_job, FIRST_COLUMNS)))


@pytest.fixture(scope="module")
def documents(sample_dir) -> dict:
    labels = index_by_doc_id(read_input_rows(sample_dir, "labels"))
    return {
        row["doc_id"]: row | labels.get(row["doc_id"], {})
        for row in read_input_rows(sample_dir, "documents")
    }


@pytest.mark.parametrize("job", FIRST_COLUMNS, ids=lambda job: job.__name__)
def test_output_schema_and_document_coverage(results, documents, job):
    schema, rows = results[job]
    assert schema.startswith(FIRST_COLUMNS[job])
    assert job is queries.nearest_embeddings or set(index_by_doc_id(rows)) == set(
        documents
    )


@pytest.mark.parametrize(
    "job, fold, folds, answer, truth, least",
    [
        (queries.document_languages, 2, 4, "lang_pred", "lang", 0.97),
        (queries.quality_scores, 0, 5, "predicted", "quality", 0.85),
        (queries.toxicity_scores, 2, 4, "predicted", "toxic", 0.8),
    ],
    ids=["language", "quality", "toxicity"],
)
def test_holdout_macro_recall_meets_threshold(
    results, documents, job, fold, folds, answer, truth, least
):
    rows = [documents[row["doc_id"]] | row for row in results[job][1]]
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % folds == fold)
        for row in rows
    )
    rows_by_class = group_rows(
        [row for row in rows if row["held_out"] and row.get(truth) is not None], truth
    )
    recalls = [
        np.mean([row[answer] == label for row in class_rows])
        for label, class_rows in rows_by_class.items()
    ]
    assert np.mean(recalls) >= least


def test_near_duplicate_components_match_reference_sql(results, sample_dir):
    expected = run_duckdb_query(
        sample_dir, "near_copy_components", tables=["documents"]
    )
    assert_rows_equal(results[queries.near_copy_components][1], expected)


def test_digests_and_counts_are_consistent_with_spans(results, documents):
    docs_by_text = group_rows(documents.values(), "text")
    for row in results[queries.repeated_passages][1]:
        text = documents[row["doc_id"]]["text"]
        assert (row["kept_sha256"] == hashlib.sha256(text.encode()).hexdigest()) == (
            row["n_spans"] == 0
        )
        if docs_by_text[text][1:] and row["n_bytes"] >= 400:
            assert row["n_removed"] == len(text.encode())
    for row in results[queries.secret_findings][1]:
        base_spans = [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ]
        assert len(base_spans) == row["n_assign"] + row["n_access"] + row["n_hex"]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )


def test_nearest_embeddings_recall_at_10(results, sample_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_input_rows(sample_dir, "embeddings")
    }
    neighbors_by_query = group_rows(results[queries.nearest_embeddings][1], "query_id")
    recalls = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 100 == 0):
        ranked_ids = sorted(
            vectors.keys() - {query_id},
            key=lambda vec_id: np.linalg.norm(vectors[vec_id] - vectors[query_id]),
        )
        recalls.append(
            len(
                {row["vec_id"] for row in neighbors_by_query[query_id]}
                & set(ranked_ids[:10])
            )
            / 10
        )
    assert np.mean(recalls) >= 0.95
