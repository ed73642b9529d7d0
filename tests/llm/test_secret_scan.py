"""Test secret scanning and the scan ledger. All credentials are fake test data."""

import re

import pytest

from earshot.llm import queries
from earshot.llm.secret_scan import (
    BASE_RULES,
    Ledger,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from earshot.sources.tables import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    span_report,
    texts_table,
)
from tests.support import NO_BROADCASTS, assert_rows

VERSIONS_SCHEMA = "path string, revision int, text string"
KEY_COLUMNS = ["path", "revision"]
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def base_spans(text):
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 6]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        spans += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    return spans


def test_secret_findings_match_regex_reference(spark, texts, corpus_of):
    secret_texts = [
        f"🎸 API_key' : \"{'0f' * 12}\" and PassWd=12345 apikey=123456",
        "token:token:abcdefg to\u212aen=abcdefg",
        f"{ACCESS_KEY[:-1]} {ACCESS_KEY} AKIA{'1' * 24} {'a' * 23}",
        f"{LONG_TEXT} secret={ACCESS_KEY}",
    ]
    texts = [*secret_texts, *secret_texts[:2], *EDGE_CASE_TEXTS, *texts]
    report_df = queries.secret_findings(spark, corpus_of(texts))
    expected = [
        span_report(base_spans(text or ""), ["assign", "access", "hex"])
        for text in texts
    ]
    assert (
        collect_by_doc_id(report_df, "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )
    assert collect_by_doc_id(report_df, "spans")[:2] == [
        "assign:2:38,hex:14:38,assign:57:70",
        "",
    ]


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCASTS], ids=["few blobs", "many blobs"]
)
def test_scans_only_new_blob_rule_pairs(spark, tmp_path, configure, settings):
    configure(settings)
    password_text = "password=hunter22"
    pin_text = "pin 1234"
    history = [
        ("a.cfg", 1, password_text),
        ("a.cfg", 2, pin_text),
        ("b.cfg", 2, password_text),
        ("b.cfg", 2, password_text),
    ]
    history += [("c.cfg", 2, "first"), ("d.cfg", 2, "second")]
    ledger = Ledger(spark, tmp_path / "ledger", BASE_RULES)
    assert (
        ledger.update(
            create_small_df(spark, history[1:2], VERSIONS_SCHEMA), KEY_COLUMNS
        )
        == 1
    )
    assert (
        ledger.update(create_small_df(spark, history, VERSIONS_SCHEMA), KEY_COLUMNS)
        == 3
    )
    history += [("a.cfg", 3, password_text), (None, None, None)]
    versions_df = create_small_df(spark, history, VERSIONS_SCHEMA)
    assert [ledger.update(versions_df, KEY_COLUMNS) for _ in range(2)] == [1, 0]

    pin_rule = SecretRule("pin", "[0-9]{4}")
    ledger = Ledger(spark, tmp_path / "ledger", [BASE_RULES[0], pin_rule])
    findings_df = find_secrets(versions_df, ledger, KEY_COLUMNS).select(
        "text", "secrets.kind"
    )
    clean_rows = [(text, []) for text in (None, "first", "second")]
    assert_rows(
        findings_df,
        [(password_text, ["assign"])] * 4 + [(pin_text, ["pin"]), *clean_rows],
    )
    rule_counts = sorted(
        len(entry.rule_versions) for entry in ledger.entries().collect()
    )
    assert rule_counts == [1] * 5 + [3] * 5

    stricter_ledger = Ledger(
        spark, tmp_path / "ledger", [SecretRule("pin", "[0-9]{5}")]
    )
    assert (
        find_secrets(versions_df, stricter_ledger, KEY_COLUMNS)
        .filter("size(secrets) > 0")
        .count()
        == 0
    )


def test_redacts_known_secret_formats_and_preserves_clean_text(spark, tmp_path):
    private_key = "-----BEGIN RSA PRIVATE KEY-----\nmade+up+for+a+test\n-----END RSA PRIVATE KEY-----"
    secrets = [
        private_key,
        "ghp_" + "X" * 36,
        "xoxb-" + "0-" * 6 + "X",
        f"token={'ab' * 20}",
    ]
    secrets += [
        "eyJmadeupxx.eyJmadeupxx.signature",
        "Bearer " + "Z" * 30,
        "AIza" + "X" * 35,
    ]
    clean_texts = [None, "", "the secret of a token is its length"]
    docs_df = texts_table(
        spark, [*(f"é {secret} end" for secret in secrets), *clean_texts]
    )
    redacted_df = redact_secrets(docs_df, Ledger(spark, tmp_path / "ledger"))
    assert (
        collect_by_doc_id(redacted_df, "text")
        == ["é [REDACTED] end"] * len(secrets) + clean_texts
    )
