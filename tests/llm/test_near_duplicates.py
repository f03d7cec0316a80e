import random
from itertools import combinations

import numpy as np
import pytest

from quoteloom.llm import near_duplicates
from quoteloom.llm.minhash import (
    SequentialTest,
    MinHasher,
    SimilarityConfig,
    posterior_link_probability,
)
from quoteloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    index_by_doc_id,
    corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    passed_through,
    make_text,
)
from tests.support import collect_rows

BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def brute_force_components(texts: list[str]) -> list[int]:
    shingles = [
        set(zip(words, words[1:])) for words in (text.split() for text in texts)
    ]
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(shingles[i] & shingles[j]) >= 80 * len(shingles[i] | shingles[j]):
            merged_roots = component_ids[i], component_ids[j]
            component_ids = [
                min(merged_roots) if root in merged_roots else root
                for root in component_ids
            ]
    return component_ids


def test_posterior_matches_numerical_integration():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches in (0, 12, 19, 24):
        likelihood = grid**matches * (1 - grid) ** (24 - matches)
        expected = likelihood[grid >= 0.8].sum() / likelihood.sum()
        assert posterior_link_probability(24, 0.8)[matches] == pytest.approx(
            expected, rel=1e-4
        )


def test_signatures_estimate_jaccard_and_only_dissimilar_pairs_are_pruned():
    rng = np.random.default_rng(1)
    hasher = MinHasher(BIGRAM_SIMILARITY.signature_rows)
    pairs = np.arange(600).reshape(-1, 2)
    for n_unshared, similarity, expected_candidates in ((10, 0.8, 300), (25, 0.5, 0)):
        pools = rng.integers(0, 2**64, (300, 100), np.uint64)
        signatures = np.array(
            [
                hasher(shingles)
                for pool in pools
                for shingles in (pool[n_unshared:], pool[:-n_unshared])
            ]
        )
        agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
        assert (
            agreement.mean() == pytest.approx(similarity, abs=0.01)
            and agreement.std() < 0.04
        )
        assert (
            len(SequentialTest(BIGRAM_SIMILARITY).survivors(signatures, pairs))
            == expected_candidates
        )


def test_near_threshold_clusters_and_chains_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        apply_random_edits(make_text(n % 5, 100), rng.randint(3, 6), rng)
        for n in range(150)
    ]
    texts.append(make_text("chain", 100))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 4, rng))
    rng.shuffle(texts)
    expected = brute_force_components(texts)
    assert 20 < len(set(expected)) < 145
    rows = index_by_doc_id(
        group_near_duplicates(corpus(spark, texts), BIGRAM_SIMILARITY, block_size=3)
    )
    assert [rows[doc_id]["component_id"] for doc_id in range(len(texts))] == expected


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    unresolved_counts = []
    cross_tiles = near_duplicates._cross_tiles

    def spy_cross_tiles(unresolved_df, block_size):
        unresolved_counts.append(unresolved_df.count())
        return cross_tiles(unresolved_df, block_size)

    monkeypatch.setattr(near_duplicates, "_cross_tiles", spy_cross_tiles)
    original = make_text("original", 100)
    texts = [apply_random_edits(original, 4, rng) for _ in range(600)] + [
        original
    ] * 300
    assert {
        row["component_id"]
        for row in collect_rows(
            group_near_duplicates(corpus(spark, texts), BIGRAM_SIMILARITY)
        )
    } == {0}
    assert unresolved_counts == [0]


def test_handles_exact_threshold_short_texts_and_edge_case_rows(spark):
    texts = [
        "a b c d e f",
        "A b\tc d\ne",
        "g h i j k",
        "g h i j",
        "Word",
        " word ",
        "É",
        "é",
        "",
    ]
    texts.append(make_edge_case_rows()[8][1])
    grouped_df = group_near_duplicates(
        make_edge_case_corpus(spark, enumerate(texts)), BIGRAM_SIMILARITY
    )
    rows = passed_through(grouped_df, "kept", "Component_ID")
    assert len(rows) == len(make_edge_case_rows()) + len(texts)
    dropped = {(row["doc_id"], row["component_id"]) for row in rows if not row["kept"]}
    assert dropped == {(1, 0), (5, 4), (None, 9)}
    assert [
        index_by_doc_id(rows)[doc_id]["n_shingles"] for doc_id in (0, 4, 8, 1000, 1002)
    ] == [5, 1, 0, 0, 0]


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = make_edge_case_rows()[3][1]
    rows = passed_through(
        drop_near_duplicates(
            make_edge_case_corpus(spark, [(7, long_text[50:]), (2000, long_text)])
        )
    )
    ids = sorted(row["doc_id"] or 0 for row in rows)
    assert ids == [0, 0, 7, 1000, 1001, 1002, 1004, 1005, 1005, 1006, 1007]


def test_handles_empty_corpus(spark):
    assert group_near_duplicates(corpus(spark, [])).collect() == []
