"""End-to-end pipeline tests on a small corpus seeded with low-quality text, duplicates and a fake secret."""

from collections import Counter

import corpus_pipeline
from quoteloom.llm.tokens import Tokenizer
from quoteloom.llm.workspace import stored
from tests.llm.support import (
    index_by_doc_id,
    corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    passed_through,
    make_text,
)
from tests.support import group_rows, collect_rows

SECRET = "hunter2hunter2"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    texts = [make_text(seed, 150) for seed in range(30)]
    texts[1:5] = (
        f"{texts[0]} extra",
        "too short",
        "spam and eggs " * 50,
        f"{texts[4]} password={SECRET}",
    )
    docs = make_edge_case_corpus(
        spark, [(n, text, "aa", "Archive", len(text)) for n, text in enumerate(texts)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    outputs = {}

    def store_and_capture(df, stage):
        return outputs.setdefault(stage, stored(df, stage))

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    batches = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))

    *document_dfs, _ = (outputs[name] for name, _ in corpus_pipeline.STAGES)
    assert all(df.dtypes == docs.dtypes for df in document_dfs)
    filtered, deduped, redacted, mixed = map(passed_through, document_dfs)
    assert set(range(30)) - set(index_by_doc_id(filtered)) == {2, 3}
    assert len(filtered) - len(deduped) == 2 and set(index_by_doc_id(filtered)) - set(
        index_by_doc_id(deduped)
    ) == {1}
    (changed_row,) = [row for row in redacted if row not in deduped]
    assert len(redacted) == len(deduped) and changed_row["text"] == texts[4].replace(
        SECRET, "[REDACTED]"
    )
    assert changed_row["n_chars"] == len(changed_row["text"])
    assert mixed.count(changed_row) == 2

    encode = Tokenizer.from_file().encode
    token_counts = Counter()
    for row in mixed:
        token_counts[row["doc_id"]] += len(encode(row["text"]))
    packed = group_rows(batches, "doc_id")
    assert {
        doc_id: sum(row["n_tokens"] for row in rows) for doc_id, rows in packed.items()
    } == token_counts
    assert packed[4][0]["token_ids"] == encode(changed_row["text"]).tobytes()


def test_redaction_preserves_rows_without_secrets(spark):
    rows = passed_through(
        corpus_pipeline.redact(spark, make_edge_case_corpus(spark), "")
    )
    assert [tuple(row.values())[:5] for row in rows] == make_edge_case_rows()


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
