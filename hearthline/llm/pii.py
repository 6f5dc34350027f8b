"""PII detection: regexes find candidate spans, validators confirm them, and context keywords adjust their score."""

import ipaddress
import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from hearthline.llm.columns import (
    Arrays,
    apply_text_udf,
    text_or_empty,
    with_struct_fields,
)
from hearthline.llm.ragged import Ragged

_SCHEMA = "pii_spans array<struct<kind: string, start: int, end: int, score: double>>, redacted_text string"
_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 40, 20
_CONTEXT_WEIGHT = 0.3
_LETTERS = regex.compile(r"\p{L}+")


class Span(NamedTuple):
    """A PII match. Offsets are zero-based code point indices, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def passes_luhn(value: str) -> bool:
    reversed_digits = _digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


def passes_mod_97(value: str) -> bool:
    """Validate an IBAN checksum: with the first four characters moved to the end, the number mod 97 must be 1."""
    compact = value.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _is_card(value: str) -> bool:
    return 14 <= len(_digits(value)) <= 19 and passes_luhn(value)


def _is_phone(value: str) -> bool:
    return 10 <= len(_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _has_high_entropy(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    return not value.isalpha() and -sum(p * math.log2(p) for p in probabilities) >= 2


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    `pattern` finds leftmost non-overlapping matches, and `confirm` validates each one. `hint` is a cheap RE2 prefilter
    that must match every text containing a match. A nearby keyword from `signs` raises `score`, and one from `doubts`
    lowers it. If `binding` is set, spans are reported regardless of score. `mask` replaces the span on redaction.
    """

    kind: str
    mask: str
    hint: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    signs: str = ""
    doubts: str = ""
    binding: bool = False

    def find(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                start, end = match.span()
                context = f"{text[max(start - _CHARACTERS_BEFORE, 0) : start]} {text[end : end + _CHARACTERS_AFTER]}"
                context_words = set(_LETTERS.findall(context.lower()))
                polarity = context_words.isdisjoint(
                    self.doubts.split()
                ) - context_words.isdisjoint(self.signs.split())
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(
                        min(max(self.score + _CONTEXT_WEIGHT * polarity, 0.0), 1.0), 2
                    ),
                )


# Context keywords in English, German, French and Spanish that raise or lower a span's score.
_EMAIL_WORDS = "mail email contact write kontakt courriel correo"
_HOST_WORDS = "ip host server address client adresse serveur servidor dirección"
_CARD_WORDS = "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
_PHONE_WORDS = "phone tel telephone call mobile cell fax telefon handy téléphone portable teléfono móvil"
_BANK_WORDS = "iban bank account transfer konto banque compte banco cuenta"
_IDENTITY_WORDS = "ssn social security taxpayer"
_KEY_WORDS = "key access secret credentials login"
_VERSION_WORDS = "version release build section chapter versión"
_SERIAL_WORDS = "order invoice tracking serial isbn sku part bestellung commande pedido"

# The lookbehind in the first two patterns doesn't change what they match. It stops a failed match from being retried
# at every later character of the same run, which would take quadratic time.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        mask="<EMAIL>",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        confirm=bool,
        score=0.9,
        signs=_EMAIL_WORDS,
        binding=True,
    ),
    Recognizer(
        kind="ip",
        mask="<IP>",
        hint=r"[0-9]\.[0-9]+\.[0-9]",
        pattern=r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
        confirm=_is_ipv4,
        score=0.6,
        signs=_HOST_WORDS,
        doubts=_VERSION_WORDS,
        binding=True,
    ),
    Recognizer(
        kind="card",
        mask="<CARD>",
        hint="([0-9][ -]?){14}",
        pattern="[0-9](?:[ -]?[0-9]++)++",
        confirm=_is_card,
        score=0.7,
        signs=_CARD_WORDS,
        doubts=_SERIAL_WORDS,
        binding=True,
    ),
    Recognizer(
        kind="phone",
        mask="<PHONE>",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=_is_phone,
        score=0.7,
        signs=_PHONE_WORDS,
        binding=True,
    ),
    # Match card and phone numbers in standard formats even when they are adjacent to another number.
    Recognizer(
        kind="card_layout",
        mask="<CARD>",
        hint="([0-9][ -]?){14}",
        pattern=r"(?<![0-9]\.?)[2-6][0-9]{3}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
        confirm=passes_luhn,
        score=0.6,
        signs=_CARD_WORDS,
        doubts=_SERIAL_WORDS,
    ),
    Recognizer(
        kind="phone_layout",
        mask="<PHONE>",
        hint="[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?:(?:\+1 ?)?\([0-9]{3}\) ?|\+1[ .-]?[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        confirm=_is_phone,
        score=0.6,
        signs=_PHONE_WORDS,
        doubts=_SERIAL_WORDS,
    ),
    Recognizer(
        kind="national_phone",
        mask="<PHONE>",
        hint="([0-9][ ./-]?){10}",
        pattern=r"(?<![\w+.-])[0-9](?:[ ./-]?[0-9]++)++",
        confirm=_is_phone,
        score=0.3,
        signs=_PHONE_WORDS,
        doubts=_SERIAL_WORDS,
    ),
    Recognizer(
        kind="iban",
        mask="<IBAN>",
        hint="[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4})\b",
        confirm=passes_mod_97,
        score=0.8,
        signs=_BANK_WORDS,
    ),
    Recognizer(
        kind="ssn",
        mask="<SSN>",
        hint="[0-9]-[0-9]{2}-[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=_is_social_security_number,
        score=0.5,
        signs=_IDENTITY_WORDS,
        doubts=_SERIAL_WORDS,
    ),
    Recognizer(
        kind="ipv6",
        mask="<IP>",
        hint=":[0-9A-Fa-f]{0,4}:",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        confirm=_is_ipv6,
        score=0.6,
        signs=_HOST_WORDS,
    ),
    Recognizer(
        kind="access_key",
        mask="<SECRET>",
        hint="A[KS]IA|gh[opsu]_",
        pattern=r"\b(?:A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36})\b",
        confirm=bool,
        score=0.7,
        signs=_KEY_WORDS,
    ),
    Recognizer(
        kind="secret",
        mask="<SECRET>",
        hint="""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:]""",
        pattern=r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?\K[A-Za-z0-9+/_-]{8,}""",
        confirm=_has_high_entropy,
        score=0.6,
        signs=_KEY_WORDS,
    ),
)


def find_spans(
    text: str, recognizers: Sequence[Recognizer] = RECOGNIZERS, min_score: float = 0.5
) -> list[Span]:
    """Return the PII spans in a text, sorted by start offset with ties broken by recognizer order.

    Unless its recognizer is `binding`, a span must reach `min_score` and not be fully covered by earlier spans.
    """
    spans, covered = [], np.zeros(len(text), bool)
    for recognizer in recognizers:
        for span in recognizer.find(text):
            if recognizer.binding or (
                span.score >= min_score and not covered[span.start : span.end].all()
            ):
                spans.append(span)
                covered[span.start : span.end] = True
    return sorted(spans, key=lambda span: span.start)


def _redact(text: str, spans: Sequence[Span], masks: dict[str, str]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], masks[span.kind]]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def detect_pii(
    documents: DataFrame,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add pii_spans (see `find_spans`) and redacted_text. Overlapping spans are redacted with the first span's mask.

    Requires no shuffle and runs in time linear in the text length. Null text is treated as empty and has no spans.
    Rows are processed independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with the same names are overwritten; all others pass through unchanged, including nulls.
    """
    masks = {recognizer.kind: recognizer.mask for recognizer in recognizers}
    prefilter_pattern = "|".join(recognizer.hint for recognizer in recognizers)

    def detect_and_redact(texts: Ragged) -> Arrays:
        strings = texts.to_strings()
        is_candidate = pc.match_substring_regex(strings, prefilter_pattern)
        candidates = strings.filter(is_candidate)
        hint_hits = [
            pc.match_substring_regex(candidates, recognizer.hint).to_pylist()
            for recognizer in recognizers
        ]
        spans, redacted = [()] * len(texts), []
        for row, text, *hits in zip(
            pc.indices_nonzero(is_candidate).to_pylist(),
            candidates.to_pylist(),
            *hint_hits,
        ):
            spans[row] = find_spans(
                text,
                [recognizer for recognizer, hit in zip(recognizers, hits) if hit],
                min_score,
            )
            redacted.append(_redact(text, spans[row], masks))
        return spans, pc.replace_with_mask(
            strings, is_candidate, pa.array(redacted, pa.string())
        )

    return with_struct_fields(
        documents,
        apply_text_udf(detect_and_redact, _SCHEMA, text_or_empty(text_column)),
    )
