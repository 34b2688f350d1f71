"""Tests for detecting, linking and redacting credential components."""

import random
import re
from collections import Counter
from hashlib import sha256

from blotter.llm import queries
from blotter.llm.secrets import redact_secrets, scan_secrets
from tests.llm import corpus

# These credentials, and all others in this file, are made up for the test.
ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "MadeUp0/Xy" * 4

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_SECRET_RULES = [
    ("assign", rf"""(?ai)(?:{SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def reference_spans(text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, min_length) in enumerate(REFERENCE_SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [formatted_span for *_, formatted_span in spans]


def detect_secret_kinds(spark, texts):
    result = scan_secrets(corpus.make_documents(spark, enumerate(texts))).collect()
    return {
        row.text: " ".join(finding.kind for finding in row.findings) for row in result
    }


def test_weak_candidates_require_nearby_complementary_component(spark):
    expected = {
        RANDOM_KEY: "",
        f"{ACCESS_ID}\n{RANDOM_KEY}": "access random_key",
        f"{RANDOM_KEY}{' ' * 300}{ACCESS_ID}": "random_key access",
        f"{RANDOM_KEY}{' ' * 301}{ACCESS_ID}": "access",
        f"{ACCESS_ID}\n \n{RANDOM_KEY}": "access",
        "[one]\nuser=kim\n[two]\npwd=abc": "",
        "Server=db.example;Uid=kim;Pwd=abc": "host account passphrase",
        "user: kim, host: db.example": "",
        f"pwd=abc {RANDOM_KEY}": "",
        "postgres://kim:abc@db.example/shop": "service_url url_login",
        "postgres://db.example/shop": "",
        "ghp_" + "madeup" * 4: "service_token",
        "-----BEGIN PRIVATE KEY-----\nmade\nup\n-----END PRIVATE KEY-----": "private_key",
    }
    assert detect_secret_kinds(spark, expected) == expected


def test_plain_secret_kinds_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ApiKey",
        ":",
        "=",
        " ",
        '"',
        "\n\n",
        "abcde",
    ]
    fragments += ["0123456789ab", "AKIA", "MADEUP00", "\U0001f600", "é", "token:"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(500)] + [
        "token: token: madeup1"
    ]
    for row in scan_secrets(corpus.make_documents(spark, enumerate(texts))).collect():
        plain_findings = [
            f for f in row.findings if f.kind in queries.PLAIN_SECRET_KINDS
        ]
        assert [
            f"{f.kind}:{f.start}:{f.end}" for f in plain_findings
        ] == reference_spans(row.text)


def test_redaction_handles_edge_case_rows(spark):
    secret_text = f'\U0001f600 token = "{"ab" * 16}" é\n'
    secret_rows = [
        (1, secret_text),
        (1, secret_text),
        (None, secret_text * 5000),
        (9006, ACCESS_ID),
    ]
    docs = corpus.with_clashing_columns(
        corpus.make_documents(spark, corpus.edge_case_rows() + secret_rows)
    )
    result = redact_secrets(docs, marker="#").collect()
    redacted = '\U0001f600 #" é\n'
    expected = [
        *corpus.edge_case_rows(),
        (1, redacted),
        (1, redacted),
        (None, redacted * 5000),
        (9006, "#"),
    ]
    assert Counter((row.doc_id, row.text) for row in result) == Counter(expected)
    assert corpus.preserves_clashing_columns(result)
    assert detect_secret_kinds(spark, []) == {}


def test_report_hashes_and_counts_plain_secret_spans(spark, data_dir):
    texts = dict(corpus.read_sample_table(data_dir, "documents", "doc_id", "text"))
    for row in queries.secret_scan(spark, data_dir).collect():
        spans = reference_spans(texts.pop(row.doc_id))
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        for kind, *_ in REFERENCE_SECRET_RULES:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
    assert not texts
