"""All keys, passwords and hosts in this file are fake test data."""

import random
import re
from hashlib import sha256

from docketbell.llm.credentials import (
    STRONG_KINDS,
    find_credentials,
    redact_credentials,
)
from docketbell.llm.queries import credential_findings, read_table
from tests.llm.corpus import documents, make_edge_case_rows, collect_checked_results
from tests.support import assert_same_rows, get_final_plan, rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_TOKEN = "madeUp0" * 5

STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def find_strong_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_strong_findings_match_reference_regexes(spark):
    rng = random.Random(19)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "AKIA",
        "ABCDEFG",
    ]
    fragments += ["0123abcd", "0123abcd", "token="]
    docs = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(400)]
    docs += [
        *make_edge_case_rows(),
        (None, FAKE_ACCESS_KEY),
        (500, FAKE_ACCESS_KEY),
        (500, FAKE_ACCESS_KEY),
    ]
    docs.append((501, f"é {FAKE_ACCESS_KEY} token=abcdefghijkl " * 5000))
    actual = collect_checked_results(
        find_credentials(documents(spark, docs)), "doc_id", "credentials"
    )
    strong_findings = [
        (doc_id, tuple(span[:3] for span in spans if span[0] in STRONG_KINDS))
        for doc_id, spans in actual
    ]
    assert_same_rows(
        strong_findings, [(doc_id, find_strong_spans(text)) for doc_id, text in docs]
    )


def test_weak_findings_require_nearby_complementary_match(spark):
    expected = {
        FAKE_TOKEN: [],
        "password=hunter": [],
        "user=maria at db.example.com 192.0.2.1": [],
        f"password=hunter {FAKE_TOKEN}": [],
        f"{FAKE_ACCESS_KEY} {FAKE_TOKEN}": [("access", True), ("opaque", True)],
        "user: maria\npassword=hunter\nhost=db.test": [
            ("identity", True),
            ("short_secret", True),
            ("endpoint", True),
        ],
        "user: maria\n \npassword=hunter": [],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_TOKEN}": [
            ("access", True),
            ("opaque", True),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_TOKEN}": [("access", False)],
        f"{FAKE_TOKEN * 30} 192.0.2.1:5432": [("opaque", True), ("endpoint", True)],
        f"https://example.com/a.{FAKE_TOKEN}": [],
        f"{'4' * 16} 192.0.2.1": [("hex", False)],
        f"{'4f' * 8} 192.0.2.1": [("hex", True), ("endpoint", True)],
    }
    actual = collect_checked_results(
        find_credentials(documents(spark, enumerate(expected))), "text", "credentials"
    )
    assert {
        text: [(kind, linked) for kind, _, _, linked in spans] for text, spans in actual
    } == expected


def test_redaction_merges_overlapping_findings(spark):
    docs = documents(
        spark,
        [(1, f"é token={'4f' * 8}, ok {FAKE_ACCESS_KEY}"), (2, None), (3, "clean")],
    )
    redacted = collect_checked_results(
        redact_credentials(docs, replacement="#"), "doc_id", "text"
    )
    assert sorted(redacted) == [(1, "é #, ok #"), (2, None), (3, "clean")]


def test_empty_input_returns_no_findings(spark):
    assert find_credentials(documents(spark, [])).isEmpty()


def test_job_summarizes_strong_findings_without_python_udfs(spark, medium_dir):
    texts = dict(rows(read_table(spark, medium_dir, "documents"), "doc_id", "text"))
    findings = credential_findings(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Pandas", get_final_plan(findings)
    ) and findings.count() == len(texts)
    for doc_id, *counts, checksum, spans, _ in rows(findings):
        expected = [
            ":".join(map(str, span)) for span in find_strong_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in STRONG_PATTERNS
        ]
        assert checksum == sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.startswith(STRONG_KINDS)
        ] == expected
