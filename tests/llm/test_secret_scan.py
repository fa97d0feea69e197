import hashlib
import re
import string
from random import Random

import pytest
from tokenizers import Tokenizer

from stockwright.llm import queries
from stockwright.llm.secret_scan import find_secrets, redact_secrets
from stockwright.llm.tokenization import tokenizer_path
from tests.llm.support import (
    to_multiset,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

RANKS_PATH = tokenizer_path(queries.SCANNING_RANKS)

# All credentials in this file are fake test data.
KEY = "q7Zx2LkV9pWm4TbY8nRc1HdJ6sGf"
PATTERN_CASES = [
    '😀 API_KEY" : "0123456789abcdef0123" AKIAEXAMPLEEXAMPLE AKIAEXAMPLEEXAMPL',
    "password=elevenchars passwd='twelve.chars'",
    "token=token= abcdefghijklmnop and secret=secret=abcdefgh",
    "ſecret=notasciiletters toKen=notasciiletters token\t=tabisnotaspace",
    "0123456789abcde 0123456789ABCDEF g0123456789abcdefg",
]
NON_SECRETS = [
    "123E4567-E89B-12D3-A456-426614174000",
    "D41D8CD98F00B204E9800998ECF8427E",
    "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
    "checksum: 47DEQpj8HBSaTImW5JCeuQeRkm5N",
    "01ARZ3NDEKTSV4RRFFQ69G5FAV",
    "AbstractSingletonProxyFactoryBean getHTTPResponseCodeForURL",
    "MAX_TX_Q_LEN_V2_CFG_0X1 /usr/lib/x86_64-linux-gnu/libgtk",
    "Donaudampfschifffahrtsgesellschaft THSTNDWHNTTHWHNDSHSTND",
]


def pattern_findings(text: str) -> list[tuple]:
    name_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        rf"""{name_pattern}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    findings = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.A | re.I)
        if len(m[2]) >= 12
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(findings, key=lambda finding: finding[1])


def collect_findings(spark, texts) -> list[list[tuple]]:
    rows = find_secrets(table(spark, enumerate(texts)), RANKS_PATH).collect()
    return [list(map(tuple, row.secrets)) for row in sorted(rows)]


def test_pattern_findings_match_regex_reference(spark):
    findings = collect_findings(spark, PATTERN_CASES)
    assert findings == list(map(pattern_findings, PATTERN_CASES))
    assert findings[0] == [("assign", 2, 34), ("hex", 14, 34), ("access", 36, 54)]


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, tmp_path):
    # Fake credential for testing.
    docs_df = table(spark, [(1, 'é Token = "0123456789abcdef" end'), (2, None)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    serialized_findings = "assign:2:27,hex:11:27"
    assert sorted(queries.secret_findings(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(serialized_findings.encode()).hexdigest(),
            serialized_findings,
            0,
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0),
    ]
    assert to_multiset(redact_secrets(docs_df, RANKS_PATH, "*")) == to_multiset(
        [(1, 'é Token = "*" end'), (2, None)]
    )


def test_detects_random_strings_but_not_digests_or_identifiers(spark):
    rng = Random(1)
    alphabet = string.ascii_letters + string.digits + "_-"
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 60))) for _ in range(300)]
    findings = collect_findings(spark, [*NON_SECRETS, *(f"use {key}." for key in keys)])
    assert findings[: len(NON_SECRETS)] == [[]] * len(NON_SECRETS)
    findings_by_key = zip(keys, findings[len(NON_SECRETS) :])
    assert (
        sum(actual == [("random", 4, 4 + len(key))] for key, actual in findings_by_key)
        >= 294
    )


@pytest.mark.parametrize(
    "alphabet, lengths, ending",
    [
        (string.ascii_lowercase, [32], ""),
        (string.ascii_uppercase, [32], ""),
        (string.ascii_lowercase, [30], "42"),
        (string.ascii_letters + string.digits, range(16, 20), ""),
    ],
    ids=["lower", "upper", "numbered", "short"],
)
def test_detects_single_case_and_short_keys_by_token_density(
    spark, alphabet, lengths, ending
):
    # The keys and non-secret strings are synthetic test data.
    rng = Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=rng.choice(lengths))) + ending
        for _ in range(200)
    ]
    benign_text = "incomprehensibilities INTERNATIONALIZATION getElementsByName GATTACAGCTTAGCGTACGT"
    false_positives, *findings = collect_findings(
        spark, [benign_text, *(f"use {key}." for key in keys)]
    )
    assert false_positives == []
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))
    token_dense_keys = {
        key for key in keys if len(key) <= 1.9 * len(tokenizer.encode(key))
    }
    assert token_dense_keys and findings == [
        [("random", 4, 4 + len(key))] * (key in token_dense_keys) for key in keys
    ]


def test_redaction_handles_edge_case_rows(spark):
    long_text = generate_text(1, 500_000)
    clean_rows = [(1, None), (2, ""), (3, "a" + "Z" * 100_000)]
    secret_rows = [(4, PATTERN_CASES[0])] * 2 + [(None, f"{long_text} {KEY}")]
    docs_df = with_conflicting_columns(
        table(spark, clean_rows + secret_rows).selectExpr(
            "*", "length(text) AS n_chars"
        )
    )
    redacted_df = redact_secrets(docs_df, RANKS_PATH, "*")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = (
        clean_rows
        + [(4, '😀 API_KEY" : "*" * AKIAEXAMPLEEXAMPL')] * 2
        + [(None, f"{long_text} *")]
    )
    expected_with_lengths = [
        (doc_id, text, None if text is None else len(text), "mine")
        for doc_id, text in expected
    ]
    assert to_multiset(
        redacted_df.select("doc_id", "text", "n_chars", "secrets")
    ) == to_multiset(expected_with_lengths)
    assert redact_secrets(table(spark, []), RANKS_PATH).count() == 0


def test_job_matches_regex_reference(spark, samples):
    expected = []
    for doc_id, text in read_sample_rows(
        samples / "sf0.01", "documents", "doc_id", "text"
    ):
        serialized_findings = ",".join(
            "{}:{}:{}".format(*finding) for finding in pattern_findings(text)
        )
        counts = map(serialized_findings.count, ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_findings.encode()).hexdigest(),
                serialized_findings,
            )
        )
    assert to_multiset(
        queries.secret_findings(spark, str(samples / "sf0.01")).drop("n_random")
    ) == to_multiset(expected)
