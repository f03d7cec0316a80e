import base64
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from quoteloom.llm.packing import optimal_bucket_lengths, pack_batches
from quoteloom.llm.tokens import Tokenizer
from tests.llm.support import (
    corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    make_text,
)
from tests.support import group_rows, collect_rows

# A vocabulary of all single bytes and one merge.
TOKENS = [*(bytes([value]) for value in range(256)), b"xx"]
TOKENIZER = Tokenizer({token: rank for rank, token in enumerate(TOKENS)})


def compute_total_padding(histogram: dict, lengths) -> int:
    return sum(
        n * (min(length for length in lengths if length >= size) - size)
        for size, n in histogram.items()
    )


def test_bucket_lengths_match_brute_force_minimum_padding():
    rng = random.Random(1)
    for _ in range(300):
        sizes = sorted(rng.sample(range(1, 40), rng.randint(1, 9)))
        histogram, n_buckets = {
            size: rng.choice([1, 1, 3, 50]) for size in sizes
        }, rng.randint(1, 5)
        lengths = optimal_bucket_lengths(histogram, n_buckets)
        candidates = combinations(sizes[:-1], min(n_buckets, len(sizes)) - 1)
        assert len(lengths) <= n_buckets
        assert compute_total_padding(histogram, lengths) == min(
            compute_total_padding(histogram, [*candidate, sizes[-1]])
            for candidate in candidates
        )


def test_batches_contain_every_token_once_and_respect_token_budget(spark):
    extra_rows = [(doc_id, make_text(doc_id, 1 + doc_id % 25)) for doc_id in range(200)]
    docs = make_edge_case_corpus(spark, extra_rows)
    rows = collect_rows(
        pack_batches(docs, TOKENIZER, max_length=128, buckets=4, token_budget=500)
    )

    def decode_tokens(row: dict) -> bytes:
        return b"".join(
            TOKENS[token] for token in np.frombuffer(row["token_ids"], "<u2")
        )

    expected = Counter()
    for doc_id, text, *_ in make_edge_case_rows() + extra_rows:
        ids = TOKENIZER.encode(text or "")
        assert b"".join(TOKENS[token] for token in ids) == (text or "").encode()
        for offset in range(0, len(ids), 128):
            expected[
                doc_id,
                offset,
                b"".join(TOKENS[token] for token in ids[offset : offset + 128]),
            ] += 1
    assert (
        Counter(
            (row["doc_id"], row["token_offset"], decode_tokens(row)) for row in rows
        )
        == expected
    )

    histogram = Counter(row["n_tokens"] for row in rows)
    assert sum(row["padding"] for row in rows) == compute_total_padding(
        histogram, optimal_bucket_lengths(histogram, 4)
    )
    batches = group_rows(rows, "batch_id")
    partial_batch_counts = Counter()
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        (length,) = {row["bucket_length"] for row in batch}
        assert sorted(row["slot"] for row in batch) == list(range(len(batch)))
        assert len(batch) * length <= 500
        partial_batch_counts[length] += len(batch) < 500 // length
    assert len(partial_batch_counts) == 4 and max(partial_batch_counts.values()) <= 1


def test_batches_are_independent_of_partitioning(spark):
    docs = corpus(spark, [(i % 30, make_text(i % 30, 5 + i % 3)) for i in range(90)])
    expected, actual = (
        pack_batches(docs.repartition(n_partitions), TOKENIZER, 64, 2, 200).collect()
        for n_partitions in (1, 5)
    )
    assert sorted(expected) == sorted(actual)


def test_handles_empty_corpus_and_rejects_invalid_token_budget(spark):
    assert pack_batches(corpus(spark, []), TOKENIZER).collect() == []
    with pytest.raises(ValueError, match="token_budget"):
        pack_batches(corpus(spark, []), TOKENIZER, max_length=10, token_budget=9)


def test_tokenizer_loads_vocabulary_from_path(tmp_path, monkeypatch):
    path = tmp_path / "ranks"
    path.write_bytes(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(TOKENS)
        )
    )
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    assert Tokenizer.from_file(str(path)) == TOKENIZER
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Tokenizer.from_file()
