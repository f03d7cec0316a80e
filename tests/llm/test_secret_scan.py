"""Test secret detection and redaction. All keys and passwords here are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pytest
from pyspark.sql.functions import col

from quoteloom.llm.queries import secret_findings
from quoteloom.llm.randomness import ENCODINGS, randomness_tests
from quoteloom.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import (
    corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    passed_through,
)
from tests.support import group_rows, collect_rows

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
NON_SECRET_TEXTS = [
    "AbstractSingletonProxyFactoryBean",
    "/usr/local/lib/python3/site-packages/numpy",
    "ten-ways-to-cook-rice-in-2024-and-beyond",
    "Donaudampfschifffahrtsgesellschaft",
    "pneumonoultramicroscopicsilicovolcanoconiosis",
    "DEFAULT_CONNECTION_TIMEOUT_SECONDS",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "DEADBEEFDEADBEEFDEADBEEF",
    "31415926535897932384626433",
    "aB3aB3aB3aB3aB3aB3aB3aB3aB3aB3",
    "-" * 60,
]


def keys(alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(alphabet)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def get_secret_spans(row: dict, *kinds: str) -> list[tuple]:
    return [
        tuple(secret.values()) for secret in row["secrets"] if secret["kind"] in kinds
    ]


def make_adversarial_texts() -> list[str]:
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_KEY",
        "paſsword",
        "secret'",
        "=",
        ": ",
        ' = "',
        "AKIA",
        "ABCDEF123456",
    ]
    fragments += [
        "x",
        " ",
        "\n",
        "\U0001f600",
        "\ufeff",
        "é",
        "token=",
        "0a1b2c3d" * 2,
        "0a1b2c3d" * 4,
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(300)
    ]
    return fuzzed_texts + ["é token=abcdefgh " * 3000]


def test_pattern_findings_match_python_regex_and_all_findings_are_redacted(spark):
    docs_df = make_edge_case_corpus(spark, enumerate(make_adversarial_texts()))
    rows = passed_through(find_secrets(docs_df), "secrets")
    assert len(rows) == len(make_edge_case_rows()) + 301
    for row, redacted in zip(
        rows, passed_through(redact_secrets(docs_df, mask="¤")), strict=True
    ):
        expected = [
            (kind, *match.span(group))
            for kind, pattern, group, min_length in RULES
            for match in re.finditer(pattern, row["text"] or "")
            if len(match[group]) >= min_length
        ]
        assert get_secret_spans(row, "assign", "access", "hex") == sorted(
            expected, key=lambda span: span[1]
        )
        masked_chars = list(row["text"] or "")
        for secret in row["secrets"]:
            masked_chars[secret["start"] : secret["stop"]] = "¤" * (
                secret["stop"] - secret["start"]
            )
        assert redacted["text"] == (
            row["text"] and re.sub("¤+", "¤", "".join(masked_chars))
        )
    assert {secret["kind"] for row in rows for secret in row["secrets"]} >= {
        "assign",
        "access",
        "hex",
    }


def test_report_lists_full_matches_and_redaction_preserves_key_name(spark, tmp_path):
    expected_by_text = {
        "\U0001f600 Token = 'abcdefgh' passwd=abcdefg": (1, 0, 0, "assign:2:19"),
        "api_key:AKIA" + "A" * 12: (1, 1, 0, "assign:0:24,access:8:24"),
        "0" * 31 + "apikey=" + "1" * 32: (1, 0, 2, "hex:0:32,assign:31:70,hex:38:70"),
        None: (0, 0, 0, ""),
    }
    docs_df = corpus(spark, expected_by_text)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_rows(secret_findings(spark, str(tmp_path)))
    rows.sort(key=lambda row: row["doc_id"])
    for row, expected in zip(rows, expected_by_text.values(), strict=True):
        assert (
            row["n_assign"],
            row["n_access"],
            row["n_hex"],
            row["spans"],
        ) == expected
        assert row["base_sha256"] == hashlib.sha256(expected[-1].encode()).hexdigest()
    assert (
        redact_secrets(docs_df, mask="¤").first().text
        == "\U0001f600 Token = '¤' passwd=abcdefg"
    )


def test_random_string_scores_are_standard_normal_for_each_encoding(spark):
    input_rows = [
        (0, key, encoding.name)
        for encoding in ENCODINGS
        for key in keys("".join(encoding.classes), 400, 150)
    ]
    scored_df = corpus(spark, input_rows).select(
        "text", "lang", randomness_tests(col("text")).alias("tests")
    )
    for encoding_name, rows in group_rows(
        collect_rows(scored_df.select("text", "lang", "tests.*")), "lang"
    ).items():
        assert {row["encoding"] for row in rows} == {encoding_name}
        for test_name in ("uniformity", "runs", "serial"):
            scores = [row[test_name] for row in rows]
            assert abs(np.mean(scores)) < 0.3 and 0.8 < np.std(scores) < 1.2


def test_randomness_scores_match_manual_calculation(spark):
    scores = corpus(spark, ["0099"]).select(randomness_tests(col("text"))).first()[0]
    chi_squared = sum((Counter("0099")[digit] - 0.4) ** 2 / 0.4 for digit in digits)
    assert scores.uniformity == pytest.approx(
        ((chi_squared / 9) ** (1 / 3) - 79 / 81) / math.sqrt(2 / 81)
    )
    assert (scores.runs, scores.serial) == pytest.approx(
        (-1 / math.sqrt(3), 20.25 / 8.25 / math.sqrt(3))
    )


def test_detects_random_keys_without_false_positives(spark):
    base62 = ascii_letters + digits
    alphabets = base62, base62 + "+/", digits + "ABCDEF", ascii_uppercase + "234567"
    random_keys = [key for alphabet in alphabets for key in keys(alphabet, 40, 50)]
    rows = collect_rows(
        find_secrets(
            corpus(
                spark,
                [f"sée {token}, then" for token in random_keys + NON_SECRET_TEXTS],
            )
        )
    )
    assert (
        sum(
            get_secret_spans(row, "random") == [("random", 4, 44)] for row in rows[:200]
        )
        >= 194
    )
    assert [row["text"] for row in rows[200:] if row["secrets"]] == []


def test_short_keys_need_more_evidence_among_many_candidates(spark):
    distractors = " ".join(NON_SECRET_TEXTS * 10)
    tokens = keys(ascii_letters + digits, 20, 40) + keys(ascii_letters + digits, 64, 40)
    rows = collect_rows(
        find_secrets(
            corpus(spark, tokens + [f"{token} {distractors}" for token in tokens])
        )
    )
    finding_counts = [len(row["secrets"]) for row in rows]
    short_hits, long_hits, noisy_short_hits, noisy_long_hits = np.reshape(
        finding_counts, (4, 40)
    ).sum(axis=1)
    assert (
        short_hits > 30 and noisy_short_hits < 20 and long_hits == noisy_long_hits == 40
    )


def test_operators_avoid_python_udfs_and_shuffles_and_handle_empty_input(spark):
    for operator in (find_secrets, redact_secrets):
        plan = (
            operator(spark.range(3).selectExpr("string(id) AS text"))
            ._jdf.queryExecution()
            .executedPlan()
        )
        assert not re.search("Python|Arrow|Exchange", plan.toString())
        assert operator(corpus(spark, [])).collect() == []
