import base64
import random
import re

import numpy as np
import pytest

from quoteloom.llm.quality_classifier import (
    SHARPNESS,
    fit_quality_model,
    score_quality,
    predict_knn,
)
from quoteloom.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    calibrate_rules,
    drop_rejected,
)
from tests.llm.support import (
    index_by_doc_id,
    corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    passed_through,
    make_text,
)
from tests.support import create_df, collect_rows

LABELS_SCHEMA = "doc_id long, label int"

# Transformations that corrupt clean text to produce low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:7] * 15),
]


def compute_expected_statistics(text: str) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigram_starts: dict[tuple, list] = {}
    for i in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated_indices = {
        i + offset
        for starts in trigram_starts.values()
        if starts[1:]
        for i in starts
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": len(words) < 50 or 2 * len(repeated_indices) > len(words),
    }


def test_word_statistics_for_boundary_values_and_edge_case_rows(spark):
    unique_words = [f"word{i}" for i in range(50)]
    texts = [
        " ".join(unique_words),
        " ".join(unique_words[:49]),
        " ".join(unique_words[:45] + unique_words[:15]),
        " ".join(unique_words[:44] + unique_words[:15]),
        "a a a a",
        "<a>\n \n<a>\n \n<a>\r\n#1\x1c\x85&\n<a>",
    ]
    rows = passed_through(
        apply_quality_rules(make_edge_case_corpus(spark, enumerate(texts))),
        "kept",
        "n_words",
    )
    assert len(rows) == len(make_edge_case_rows()) + len(texts)
    for row in rows:
        assert row == row | compute_expected_statistics(row["text"] or "")
        assert not (row["base_failed"] and row["kept"])
    assert [index_by_doc_id(rows)[doc_id]["base_failed"] for doc_id in range(4)] == [
        False,
        True,
        False,
        True,
    ]
    accepted_rows = passed_through(drop_rejected(make_edge_case_corpus(spark)))
    assert [row["doc_id"] for row in accepted_rows] == [
        1003,
        1004,
        1004,
        1005,
        1005,
        None,
    ]


def test_compression_filter_rejects_texts_that_pass_word_rules(spark):
    rng = random.Random(1)
    log_paths = " ".join(f"/var/log/service/archive/entry-{i}.log" for i in range(150))
    noise = " ".join(base64.b64encode(rng.randbytes(45)).decode() for _ in range(100))
    clean = [make_text(n_words, n_words) for n_words in (50, 200, 2000, 40_000)]
    rows = collect_rows(
        apply_quality_rules(
            corpus(spark, [log_paths, noise, f"{log_paths} {noise}", *clean])
        )
    )
    assert not any(row["base_failed"] for row in rows)
    assert [row["reason"] for row in rows[:2]] == ["repetitive", "incompressible"]
    min_ratio, max_ratio = QualityRules().band(len(log_paths + noise))
    assert min_ratio < rows[2]["compression_ratio"] < max_ratio
    assert [row["kept"] for row in rows] == [False] * 3 + [True] * 4


def test_calibration_rejects_padded_words_and_tolerates_other_scripts_and_duplicates(
    spark,
):
    clean = [make_text(seed, 900)[:3000] for seed in range(60)]
    cyrillic = make_text(1, 900, "абвгдежзиклмнопрстуфхцчшщы")[:1650]
    padded = " ".join(f"{word}######" for word in make_text("padded", 900).split())[
        :3000
    ]
    docs = make_edge_case_corpus(
        spark, enumerate([padded, cyrillic, *clean, *clean[:1] * 200])
    )

    def collect_rejected(rules: QualityRules) -> list:
        evaluated_df = apply_quality_rules(docs, rules)
        return (
            evaluated_df.filter("NOT kept AND NOT base_failed")
            .select("doc_id")
            .collect()
        )

    assert collect_rejected(calibrate_rules(corpus(spark, []))) == []
    assert collect_rejected(calibrate_rules(docs)) == [(0,)]


@pytest.mark.parametrize("kind", ["padded", "varied"])
def test_near_duplicates_do_not_skew_compression_bounds_for_their_length(spark, kind):
    clean = [make_text(i, 1500)[: round(2048 * 2 ** (i / 96))] for i in range(120)]
    padded = " ".join(f"{word}######" for word in make_text("padded", 900).split())
    alphabets = "abcdefghijklm", "nopqrstuvwxyz", "ABCDEFGHIJKLM", "NOPQRSTUVWXYZ"
    varied = " ".join(make_text(alphabet, 110, alphabet) for alphabet in alphabets)
    base_text = {"padded": padded, "varied": varied + make_text(0, 900)}[kind][:3100]
    docs = corpus(
        spark, [*clean, padded[:3100], *(f"{base_text} {i}" for i in range(300))]
    )
    accepted_ids = {
        row.doc_id for row in drop_rejected(docs, calibrate_rules(docs)).collect()
    }
    assert accepted_ids >= set(range(len(clean))) and len(clean) not in accepted_ids


def test_max_compression_ratio_is_lower_for_longer_texts():
    assert QualityRules().band(100_000)[1] < 0.7 < QualityRules().band(500)[1]


def test_knn_predictions_match_brute_force():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = vectors[:10]
    examples = vectors[10:]
    labels = rng.integers(0, 2, 50)
    for vector, score in zip(queries, predict_knn(queries, examples, labels, 4)):
        nearest = np.argsort(examples @ vector)[-4:]
        weights = (examples[nearest] @ vector) ** SHARPNESS
        assert score == pytest.approx(np.average(labels[nearest], weights=weights))
    assert predict_knn(
        queries[:1], queries[[0, 0, 0, 0]], np.array([1, 0, 0, 0]), 2
    ) == [0.25]


@pytest.fixture(scope="module")
def graded() -> list[tuple]:
    """Return (doc_id, text, label) tuples in which every other document is corrupted."""
    texts = [make_text(seed, 100) for seed in range(240)]
    return [
        (n, text if n % 2 else TEXT_CORRUPTIONS[n % 3](text.split()), n % 2)
        for n, text in enumerate(texts)
    ]


def test_held_out_corrupted_texts_score_low_and_edge_case_rows_are_scored(
    spark, graded
):
    docs = make_edge_case_corpus(spark, [row[:2] for row in graded])
    edge_case_labels = [(None, 1), (1, None), (3, 1), (5000, 0), (1004, 1), (1001, 0)]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, label) for doc_id, _, label in graded[:180]] + edge_case_labels,
    )
    model = fit_quality_model(docs, labels, max_examples=150)
    assert len(model.labels) == 150
    rows = passed_through(score_quality(docs, model), "score")
    assert len(rows) == len(graded) + len(make_edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    scores = {doc_id: row["score"] for doc_id, row in index_by_doc_id(rows).items()}
    assert [scores[doc_id] >= 0.3 for doc_id, _, _ in graded[180:]] == [
        row[2] for row in graded[180:]
    ]
    assert scores[1000] == scores[1001] == model.labels.mean()


@pytest.mark.parametrize("texts", [[], [None], ["some words"]])
def test_scores_default_to_half_without_labels(spark, texts):
    docs = corpus(spark, texts)
    scored_df = score_quality(
        docs, fit_quality_model(docs, create_df(spark, LABELS_SCHEMA, []))
    )
    assert [row.score for row in scored_df.collect()] == [0.5] * len(texts)
