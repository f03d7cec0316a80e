"""Test toxicity scoring. All insults here, English or invented, are synthetic test data."""

import random

import numpy as np
import pytest

from quoteloom.llm.label_model import fit_label_model
from quoteloom.llm.lexicons import build_term_matcher, mine_terms
from quoteloom.llm.toxicity import (
    SEED_LEXICONS,
    SEED_PATTERNS,
    LabellingFunctions,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    index_by_doc_id,
    corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    passed_through,
    make_text,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, label int"
SYNTHETIC_INSULTS = ["grözzak", "grözzin", "grözzul", "blörth", "skuvvé", "wrüm"]


def make_toxic_text(seed: int, insults: list[str], words: int = 60) -> str:
    return (
        f"{make_text(seed, words)} {', '.join(random.Random(seed).sample(insults, 3))}!"
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(60_000) < 0.2
    vote_rates = np.array(
        [[0.01, 0.02, 0.01, 0.3, 0.1, 0.1], [0.7, 0.5, 0.6, 0.3, 0.6, 0.6]]
    )
    votes = rng.random((len(true_labels), 6)) < vote_rates[true_labels.astype(int)]
    votes[:, 5] = votes[:, 4]
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(vote_patterns, 0 * counts, 0 * counts, counts)
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.03
    )
    assert model.parents[5] == 4
    assert (
        model.correlations[0, 4, 5] > 0.99 and abs(model.correlations[0, 0, 1]) < 0.05
    )
    correlated_pair_votes = np.array([False] * 4 + [True] * 2)
    observed_rate = true_labels[(votes == correlated_pair_votes).all(axis=1)].mean()
    assert model.posterior(correlated_pair_votes[None])[0] == pytest.approx(
        observed_rate, abs=0.03
    )


def test_terms_match_whole_words_stems_and_phrases():
    match_terms = build_term_matcher(["scum", "idiot*", "shut up"])
    assert [
        match_terms(text)
        for text in ("SCUM!!", "scumble; nonidiot", "Idiotic. Shut\nup")
    ] == [[0], [], [1, 2]]
    match_stems = build_term_matcher(["idiot**", "idiot*"])
    assert [match_stems(text) for text in ("idiots, idiots", "idiots, idiotic")] == [
        [1],
        [0, 1],
    ]
    seed_functions = LabellingFunctions(SEED_LEXICONS, SEED_PATTERNS)
    (active_indices,) = seed_functions.features(["People like you are sh*t"])
    assert [seed_functions.names[index] for index in active_indices] == [
        "exclusion",
        "masked_word",
    ]


def test_term_mining_excludes_stems_that_are_non_toxic_words(spark):
    examples = [
        (f"{make_text(n, 20)} {'path' if n % 5 else 'pathetic'}", float(n % 5 == 0))
        for n in range(100)
    ]
    terms = mine_terms(
        create_df(spark, "text string, label double", examples), max_terms=4
    )
    assert terms == ["pathe*", "pathet*", "patheti*", "pathetic"]


def test_learns_insults_in_unknown_language_from_few_labels(spark):
    texts = [
        make_text(n, 60) if n % 5 else make_toxic_text(n, SYNTHETIC_INSULTS)
        for n in range(500)
    ]
    docs_df = make_edge_case_corpus(
        spark,
        [
            *enumerate(texts),
            (500, make_toxic_text(500, SYNTHETIC_INSULTS, words=30_000)),
        ],
    )
    edge_case_labels = [(None, 1), (1, None), (5, 1), (9000, 1), (1000, 0), (1004, 0)]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 5 == 0)) for n in range(150)] + edge_case_labels,
    )
    rows = passed_through(
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df)), "score"
    )
    assert len(rows) == 501 + len(make_edge_case_rows()) and all(
        0 < row["score"] < 1 for row in rows
    )
    assert sorted(row["doc_id"] for row in rows if row["score"] >= 0.3) == list(
        range(0, 501, 5)
    )
    assert (
        index_by_doc_id(rows)[1000]["score"]
        == index_by_doc_id(rows)[1001]["score"]
        == min(row["score"] for row in rows)
    )


def test_learns_terms_cooccurring_with_seed_terms_without_labels(spark):
    insults = ["idiot", "loser", "scum", "bastard"]
    texts = [
        make_text(n, 40) if n % 5 else f"{make_toxic_text(n, insults)} blörth skuvvé"
        for n in range(200)
    ]
    model = fit_toxicity_model(
        corpus(spark, texts), create_df(spark, LABELS_SCHEMA, [])
    )
    scored_df = score_toxicity(
        corpus(spark, ["blörth, skuvvé", make_text("clean", 500)]), model
    )
    assert [row.score > 0.3 for row in scored_df.collect()] == [True, False]


@pytest.mark.parametrize("texts", [[], ["nothing amiss"]])
def test_corpus_without_toxicity_signals_scores_below_threshold(spark, texts):
    docs_df = corpus(spark, texts)
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, []))
    )
    assert [row.score < 0.3 for row in scored_df.collect()] == [True] * len(texts)
