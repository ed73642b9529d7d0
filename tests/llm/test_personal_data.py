"""Tests for PII handling against reference regexes and hand-computed disclosure. All PII is synthetic."""

import math
import random
import re

import pytest

from earshot.llm import queries
from earshot.llm.identifiers import DEFAULT_DETECTORS, build_name_detector
from earshot.llm.personal_data import PrivacyPolicy, sanitise
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    span_report,
    texts_table,
)
from tests.support import NO_BROADCASTS


def extract_digits(found):
    return [int(digit) for digit in re.findall("[0-9]", found)]


def is_card(found):
    weighted = (
        digit * (1 + index % 2)
        for index, digit in enumerate(extract_digits(found)[::-1])
    )
    return (
        12 <= len(extract_digits(found)) <= 19
        and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}


def base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_report_matches_reference_regexes(spark, texts, corpus_of):
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        ".",
        "0",
        "00",
        "25",
        "256",
        " ",
        "-",
        "+1",
        "(",
        "_",
        "é",
        "0000",
    ]
    pii_texts = [
        "🎸 a@example.org_b@example.org, 192.0.2.1.5 and 999.0.2.1.5, 0000192.0.2.001",
        "4111 1111-1111 1111, 4111111111111112, +1 (202) 555-0100, +0000 0000 0000, +12345678",
        f"{LONG_TEXT} last@example.org",
        *("".join(rng.choices(fragments, k=80)) for _ in range(200)),
    ]
    texts = [*pii_texts, *EDGE_CASE_TEXTS, *texts]
    report = queries.personal_data_findings(spark, corpus_of(texts))
    expected = [span_report(base_spans(text or ""), list(RULES)) for text in texts]
    assert (
        collect_by_doc_id(report, "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
        == expected
    )


def test_scans_long_non_matching_runs_in_linear_time(spark):
    text = f"{'7' * 500_000} a@example.org {'7' * 9_000}.1.1.1 192.0.2.1"
    spans = collect_by_doc_id(sanitise(texts_table(spark, [text])), "spans.kind")
    assert spans == [["email", "ip"]]


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCASTS], ids=["few terms", "many terms"]
)
def test_generalises_or_removes_quasi_identifiers(spark, configure, settings):
    configure(settings)
    email_texts = [
        f"{day} the harpist of Quuxby, Zed: Ann@example.org"
        for day in ("mon", "tue", "wed")
    ]
    duplicate_texts = ["the falconer, 192.0.2.1"] * 5
    clean_texts = [f"the harbour of town {i}" for i in range(40)] + [None, ""]
    name_texts = ["Ann Example is a person"]
    detectors = (*DEFAULT_DETECTORS, build_name_detector(["ann example"]))
    policy = PrivacyPolicy(detectors, taxonomy={"quuxby": "town"})
    result = sanitise(
        texts_table(spark, email_texts + duplicate_texts + name_texts + clean_texts),
        policy,
    )
    assert collect_by_doc_id(result, "sanitised") == [
        *(
            f"{day} the har* of town, [REMOVED]: [EMAIL]"
            for day in ("mon", "tue", "wed")
        ),
        *["the [REMOVED], [IP]"] * 5,
        "[NAME] [REMOVED] [REMOVED] [REMOVED]",
        *clean_texts,
    ]


@pytest.mark.parametrize(
    ("margin", "kinds"), [(0.01, ["ip"]), (-0.01, ["removed", "ip"])]
)
def test_disclosure_is_mutual_information_over_information_content(
    spark, margin, kinds
):
    texts = [f"kiln 192.0.2.1{'!' * n}" for n in range(3)] + ["192.0.2.1"]
    texts += ["kiln"] * 3 + ["other"] * 25
    disclosure = math.log((3 / 6) / (4 / 32)) / -math.log(4 / 32)
    result = sanitise(
        texts_table(spark, texts), PrivacyPolicy(max_disclosure=disclosure + margin)
    )
    assert (
        collect_by_doc_id(result, "spans.kind")
        == [kinds] * 3 + [["ip"]] + [kinds[:-1]] * 3 + [[]] * 25
    )


@pytest.mark.parametrize("copies", [1, 200])
def test_protects_entity_that_appears_in_one_distinct_text(spark, copies):
    clean_texts = [f"write to us at desk {i}" for i in range(400)]
    texts = ["write to Zorblat at z@example.org"] * copies + clean_texts
    result = sanitise(texts_table(spark, texts))
    assert (
        collect_by_doc_id(result, "sanitised")
        == ["write to [REMOVED] at [EMAIL]"] * copies + clean_texts
    )


def test_name_far_from_identifier_is_masked_in_all_documents(spark):
    filler = "and so on " * 20
    clean_texts = [f"{filler}{i}" for i in range(400)]
    pii_texts = [f"Zorblat {filler}{i} z@example.org" for i in range(20)]
    result = sanitise(texts_table(spark, [*pii_texts, "so Zorblat", *clean_texts]))
    assert collect_by_doc_id(result, "sanitised") == [
        *(f"[REMOVED] {filler}{i} [EMAIL]" for i in range(20)),
        "so [REMOVED]",
        *clean_texts,
    ]


def test_word_inside_identifier_counts_as_cooccurrence(spark):
    texts = [
        "Zorblat: zorblat@example.org",
        *["zorblat@example.org"] * 3,
        *["other"] * 20,
    ]
    assert (
        collect_by_doc_id(sanitise(texts_table(spark, texts)), "sanitised")[0]
        == "[REMOVED]: [EMAIL]"
    )
