"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from hearthline.llm import queries
from hearthline.llm.pii import detect_pii, find_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    with_conflicting_columns,
)


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_required_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"1..@@ -+_()é🏠\n",
        "a@b.c",
        "10.0.0255.1",
        "256",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
        "0" * 14,
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6000)),
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for text, row in zip(
        texts,
        sorted(queries.personal_data_spans(spark, str(tmp_path)).collect()),
        strict=True,
    ):
        spans = reference_pii_spans(text or "")
        serialized_spans, kinds = [":".join(map(str, span)) for span in spans], [
            kind for kind, _, _ in spans
        ]
        counts = [kinds.count(kind) for kind in ("email", "ip", "card", "phone")]
        assert row[1:6] == (
            *counts,
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        ), text
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "to GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32", 0.8)],
        ),
        ("IBAN DE89370400440532013000", [("iban", "DE89370400440532013000", 1.0)]),
        ("IBAN DE89370400440532013001", []),
        ("visa 4111111111111111", [("card", "4111111111111111", 1.0)]),
        ("order 4111111111111111", [("card", "4111111111111111", 0.4)]),
        ("visa 4111111111111112", []),
        ("call 030 5550 1999", [("national_phone", "030 5550 1999", 0.6)]),
        ("some 030 5550 1999", []),
        ("SSN 219-09-9999", [("ssn", "219-09-9999", 0.8)]),
        ("invoice 219-09-9999, 000-12-3456", []),
        ("at 2001:db8::1, 12:30:45", [("ipv6", "2001:db8::1", 0.6)]),
        (
            'token = "9f84c612aa5c", password: forgotten',
            [("secret", "9f84c612aa5c", 0.6)],
        ),
        (
            "+1 (555) 010-9999 4111111111111111",
            [
                ("phone_layout", "+1 (555) 010-9999", 0.6),
                ("card_layout", "4111111111111111", 0.6),
            ],
        ),
    ],
)
def test_validates_checksums_and_adjusts_scores_for_context_words(text, expected):
    assert [
        (span.kind, text[span.start : span.end], span.score)
        for span in find_spans(text)
    ] == expected


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    long_runs = f"{'a' * 300_000} @ {'1' * 300_000} 1.2.3 +1{' ' * 300_000}x"
    texts = [*EDGE_CASE_TEXTS, long_runs, "🏠 1.2.3.4@example.com, or 10.0.0.1."]
    result_df = detect_pii(with_conflicting_columns(create_documents_df(spark, texts)))
    assert collect_sorted_by_id(result_df, "redacted_text") == [
        *(text or "" for text in texts[:-1]),
        "🏠 <EMAIL>, or <IP>.",
    ]
    assert detect_pii(create_documents_df(spark, [])).collect() == []
