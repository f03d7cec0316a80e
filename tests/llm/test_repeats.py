import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from quoteloom.llm import repeats
from quoteloom.llm.queries import repeated_passages
from quoteloom.llm.repeats import remove_repeats
from quoteloom.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.support import (
    index_by_doc_id,
    corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    passed_through,
    make_text,
)
from tests.support import collect_rows, count_shuffled_rows, settings


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\x00\x01\xff", b"zzzzzzzzya", bytes(range(256))]
)
def test_suffix_and_lcp_arrays_match_brute_force(alphabet):
    rng = random.Random(1)
    for size in [*range(1, 40), 300]:
        text = bytes(rng.choices(alphabet, k=size)) * rng.randint(1, 3)
        sorted_suffixes = sorted(text[start:] for start in range(len(text)))
        byte_array = np.frombuffer(text, np.uint8)
        suffix_array = build_suffix_array(byte_array)
        assert [text[start:] for start in suffix_array] == sorted_suffixes
        expected_lcp = [
            len(commonprefix(pair))
            for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
        ]
        assert build_lcp_array(byte_array, suffix_array).tolist() == expected_lcp


def assert_windows_match_brute_force(rows: list[dict], window_size: int) -> None:
    texts = [(row["text"] or "").encode() for row in rows]
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for row, text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = True
        removed_spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        assert row["removed"] == [
            {"start": span[0], "stop": span[-1] + 1} for span in removed_spans
        ]
        assert (
            row["kept_bytes"]
            == np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        )


def test_substring_deduplication_handles_boundaries_and_edge_cases(spark):
    at_threshold, below_threshold, self_repeated, split_text = (
        make_text(seed, 200).upper()[:400] for seed in range(4)
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold[:399]}2",
        f"3{below_threshold[:399]}4",
        f"{self_repeated}5{self_repeated}",
        f"{make_text(5, 90)}6{split_text[:200]}",
        f"{split_text[200:]}7{make_text(6, 90)}",
        split_text,
        "é" * 201,
        make_edge_case_rows()[3][1][65_300:66_100],
    ]
    rows = passed_through(
        remove_repeats(make_edge_case_corpus(spark, enumerate(texts))), "removed"
    )
    assert len(rows) == len(make_edge_case_rows()) + len(texts)
    assert_windows_match_brute_force(rows, 400)
    kept_bytes = {
        doc_id: row["kept_bytes"] for doc_id, row in index_by_doc_id(rows).items()
    }
    assert (
        kept_bytes[0],
        len(kept_bytes[2]),
        kept_bytes[4],
        len(kept_bytes[7]),
        kept_bytes[1004],
    ) == (b"12", 401, b"5", 400, b"")


def test_skewed_shards_are_split_with_longer_anchors_without_missing_duplicates(
    spark, monkeypatch
):
    anchor_lengths = []
    original_places = repeats._places
    monkeypatch.setattr(
        repeats,
        "_places",
        lambda *args: anchor_lengths.append(args[2]) or original_places(*args),
    )
    rng = random.Random(2)
    passage = make_text("passage", 14)

    def make_noise() -> str:
        return "".join(rng.choices("abé", k=rng.randint(0, 70)))

    texts = [
        make_noise() + passage[: rng.choice([30, 55, 99])] + make_noise()
        for _ in range(150)
    ]
    rows = collect_rows(remove_repeats(corpus(spark, texts), 50, shard_bytes=150))
    assert_windows_match_brute_force(rows, 50)
    assert anchor_lengths == [16, 48, 50]


@pytest.mark.parametrize(
    "slots, most_texts", [(2**18, 100), (1, 500)], ids=["roomy", "crowded"]
)
def test_texts_without_duplicates_skip_span_join_shuffle(
    spark, monkeypatch, slots, most_texts
):
    monkeypatch.setattr("quoteloom.llm.corpus._FILTER_SLOTS", slots)
    rng = random.Random(3)
    texts = [
        rng.randbytes(40).hex() + "a passage that is shared " * 2 * (i < 100)
        for i in range(500)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = remove_repeats(corpus(spark, texts), 50)
        rows = [row.asDict(recursive=True) for row in result_df.collect()]
    assert sorted(row["doc_id"] for row in rows) == list(range(500))
    assert_windows_match_brute_force(rows, 50)
    span_rows = filter_rows = 100
    assert count_shuffled_rows(result_df) <= most_texts + span_rows + filter_rows


def assert_passages_match_brute_force(rows: list[dict], window_size: int) -> None:
    tokenized_texts = [tuple((row["text"] or "").encode().split()) for row in rows]
    counts = Counter(
        words[i : i + window_size]
        for words in tokenized_texts
        for i in range(len(words) - window_size + 1)
    )
    for row, words in zip(rows, tokenized_texts):
        starts = [
            i
            for i in range(len(words) - window_size + 1)
            if counts[words[i : i + window_size]] > 1
        ]
        duplicate_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        expected_spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(words)), duplicate_indices.__contains__
            )
            if is_duplicate
        ]
        assert row["passages"] == [
            {"start": span[0], "stop": span[-1] + 1} for span in expected_spans
        ]


def test_passage_over_fifty_short_words_is_counted_but_not_removed(spark, tmp_path):
    over_limit, at_limit = (
        " ".join(f"{prefix}{i}" for i in range(size))
        for prefix, size in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {over_limit} two",
        over_limit.replace(" ", "\r\n"),
        f"one {at_limit} two",
        f"three {at_limit} four",
        None,
    ]
    corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_rows(repeated_passages(spark, str(tmp_path)).orderBy("doc_id"))
    assert [row["n_passage_words"] for row in rows] == [51, 51, 0, 0, 0]
    assert [row["n_removed"] for row in rows] == [0] * 5


def test_passage_detection_handles_boundaries_and_edge_cases(spark):
    words = [f"é{at}" for at in range(70_000)]
    texts = [
        " ".join(words),
        "\t" + " \x0b\x0c".join(words[65_500:65_600]) + "\n",
        "\u00a0".join(words[:60]),
        " ".join(words[100:130]),
        " ".join(words[130:160]),
        " ".join("a" * 51),
        " ".join("b" * 52),
        *[" ".join("c" * 51)] * 2,
    ]
    rows = passed_through(
        remove_repeats(
            make_edge_case_corpus(spark, enumerate(texts)), passage_words=51
        ),
        "removed",
    )
    assert len(rows) == len(make_edge_case_rows()) + len(texts)
    assert_passages_match_brute_force(rows, 51)
    assert_windows_match_brute_force(rows, 400)
    assert [len(index_by_doc_id(rows)[doc_id]["passages"]) for doc_id in range(9)] == [
        1,
        1,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_frequent_passage_is_detected_regardless_of_whitespace(spark):
    rng = random.Random(4)
    passage = make_text("passage", 40).split()

    def make_noise() -> list[str]:
        return rng.choices("abé", k=rng.randint(0, 30))

    tokenized_texts = [
        make_noise() + passage[: rng.choice([15, 28, 40])] + make_noise()
        for _ in range(150)
    ]
    texts = [
        "".join(word + rng.choice([" ", "\n", "  "]) for word in words)
        for words in tokenized_texts
    ]
    rows = collect_rows(
        remove_repeats(corpus(spark, texts), shard_bytes=300, passage_words=25)
    )
    assert_passages_match_brute_force(rows, 25)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(corpus(spark, [])).collect() == []
