from itertools import product

import numpy as np
import pytest

from quoteloom.llm.language import identify_languages, fit_language_model
from quoteloom.llm.viterbi import viterbi_decode
from tests.llm.support import (
    index_by_doc_id,
    corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    passed_through,
    make_text,
)

ALPHABETS = {
    "aa": "abcdefghijklmnopqrstuvwxyz",
    "bb": "aeiouäöklmnst",
    "cc": "абвгдежзиклмноп",
}


@pytest.fixture(scope="module")
def model(spark):
    train_rows = [
        (n, make_text(n, 300, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(8)
    ]
    return fit_language_model(
        make_edge_case_corpus(spark, [*train_rows, (99, "12 34", "digits")])
    )


def test_viterbi_matches_brute_force():
    rng, penalty = np.random.default_rng(0), 1.5
    lengths = rng.integers(0, 7, 30)
    scores = rng.normal(0, 2, (lengths.sum(), 3))
    scores[::5, 1] = -np.inf
    offsets = np.cumsum(lengths)[:-1]

    def score_path(rows, path) -> float:
        return sum(
            row[state] for row, state in zip(rows, path)
        ) - penalty * np.count_nonzero(np.diff(path))

    for rows, path in zip(
        np.split(scores, offsets),
        np.split(viterbi_decode(scores, lengths, penalty), offsets),
    ):
        best_score = max(
            score_path(rows, candidate)
            for candidate in product(range(3), repeat=len(rows))
        )
        assert score_path(rows, path) == pytest.approx(best_score)


@pytest.mark.parametrize("evidence", [0.0, 0.01, 0.5, 4.0])
@pytest.mark.parametrize("piece_rows", [1, 3, 32])
def test_chunked_decoding_matches_unchunked_at_any_evidence_strength(
    evidence, piece_rows
):
    rng = np.random.default_rng(1)
    lengths = np.array([0, 700, 1, 0, 32, 33, 257, 0])
    scores = (evidence * rng.integers(-2, 3, (lengths.sum(), 4))).astype(np.float32)
    scores[::311, 0] = -np.inf
    unchunked = viterbi_decode(scores, lengths, 6.0, piece_rows=lengths.max())
    assert (
        viterbi_decode(scores, lengths, 6.0, piece_rows).tolist() == unchunked.tolist()
    )


def test_long_text_decoding_is_vectorized():
    read_sizes = []

    class SpyArray(np.ndarray):
        def __getitem__(self, indices):
            read_sizes.append(len(indices))
            return np.asarray(self)[indices]

    labels = np.repeat(np.arange(200) % 3, 1000)
    scores = np.where(labels[:, None] == np.arange(3), 0.0, -4.0)
    assert (
        viterbi_decode(scores.view(SpyArray), np.array([len(labels)]), 12.0).tolist()
        == labels.tolist()
    )
    assert len(read_sizes) < 500 and sum(read_sizes) < 2 * len(labels)


def test_splits_multilingual_text_into_spans(spark, model):
    parts = [
        make_text("mixed", n_words, ALPHABETS[lang])
        for lang, n_words in (("aa", 30), ("bb", 80), ("cc", 1))
    ]
    with_foreign_word = (
        f"{make_text(50, 30)} {make_text(51, 1, ALPHABETS['bb'])} {make_text(52, 30)}"
    )
    text = "\U0001f600 " + ". ".join(parts)
    rows = index_by_doc_id(
        identify_languages(corpus(spark, [text, with_foreign_word]), model)
    )
    spans = [
        (span["lang"], text[span["start"] : span["stop"]])
        for span in rows[0]["lang_spans"]
    ]
    assert spans == list(zip(ALPHABETS, parts))
    assert rows[0]["lang_pred"] == "bb" and 0.6 < rows[0]["score"] < 0.85
    assert len(rows[1]["lang_spans"]) == 1


def test_classifies_unseen_words_by_script(spark, model):
    rows = index_by_doc_id(
        identify_languages(corpus(spark, ["щъюя", "γειά σου"]), model)
    )
    assert (rows[0]["lang_pred"], rows[0]["score"]) == ("cc", 1.0)
    assert (rows[1]["lang_pred"], rows[1]["score"]) == ("aa", pytest.approx(1 / 3))


def test_handles_edge_case_rows(spark, model):
    assert sorted(model.languages) == list(ALPHABETS)
    rows = passed_through(
        identify_languages(make_edge_case_corpus(spark, [(1, "42 ² \u0301!")]), model),
        "score",
    )
    assert len(rows) == len(make_edge_case_rows()) + 1
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] in ALPHABETS) == has_letter == (0 < row["score"] <= 1)
    assert (
        index_by_doc_id(rows)[1003]["lang_pred"] == "aa"
        and index_by_doc_id(rows)[1000]["lang_pred"] == "und"
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(corpus(spark, []), model).collect() == []
    assert identify_languages(corpus(spark, [None]), model).first().lang_pred == "und"
    assert (
        identify_languages(
            corpus(spark, ["word"]), fit_language_model(corpus(spark, []))
        )
        .first()
        .score
        == 0
    )
