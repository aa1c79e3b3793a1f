"""Detect PII in text: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict regexes match the standard formats. A character-level tagger runs over each full text and
adds near misses: mistyped card numbers, phone numbers without a country code, or obfuscated
addresses such as ``name [at] host``. Its training labels are the regex matches in a sample of the
corpus, both in their original form and augmented with such format variants.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pulseloom.llm.checksums import passes_luhn
from pulseloom.llm.sampling import SampleLimit, sample_texts
from pulseloom.llm.span_tagger import LabelledText, SpanTagger, TrainingConfig
from pulseloom.llm.spans import SPANS_TYPE, Span, sort_spans
from pulseloom.llm.texts import map_texts

PII_KINDS = ("email", "ip", "card", "phone")
_EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT_COUNTS = {"card": range(14, 20), "phone": range(10, 16)}
# Whatever its format, a predicted span must contain the minimal pattern for its kind.
_REQUIRED_PATTERNS = {
    "email": re.compile(r"\w ?(@|[\[(]at[\])]) ?\w"),
    "ip": re.compile(r"(\d{1,3}\W{1,3}){3}\d"),
    "card": re.compile(r"(\d\W?){13}"),
    "phone": re.compile(r"(\d\W{0,2}){10}"),
}
_CONTEXT_CHARS = 60


def find_pattern_spans(text: str, check_cards: bool = True) -> list[Span]:
    """Return the leftmost regex matches, non-overlapping within a kind, that pass validation."""
    number_spans = (
        (kind, *match.span())
        for kind, pattern in _NUMBER_PATTERNS.items()
        for match in pattern.finditer(text)
        if _is_plausible(kind, match[0], check_cards)
    )
    has_digits = any(digit in text for digit in string.digits)
    return [*_find_email_spans(text), *(number_spans if has_digits else ())]


def train_pii_tagger(
    documents: DataFrame,
    limit: SampleLimit = SampleLimit(1000, 1_500_000),
    config: TrainingConfig = TrainingConfig(),
) -> SpanTagger | None:
    """Train a tagger on the corpus, or return ``None`` if the samples contain no PII.

    Draws two samples, each capped by ``limit``: one from texts with a digit or an ``@`` and one
    from all texts. For manually labelled spans, use :meth:`SpanTagger.train` instead.
    """
    may_contain_pii = col("text").rlike("[0-9@]")
    texts = sample_texts(documents.where(may_contain_pii), limit)
    texts += sample_texts(documents, limit)
    examples = build_training_examples(texts)
    return (
        SpanTagger.train(examples, PII_KINDS, config)
        if any(s for _, s in examples)
        else None
    )


def build_training_examples(texts: Sequence[str]) -> list[LabelledText]:
    """Label each text with its regex spans, and add each span's format variants in context."""
    examples = []
    for text in texts:
        spans = find_pattern_spans(text, check_cards=False)
        examples.append((text, spans))
        for kind, start, end in spans:
            # Truncate the context at any neighbouring span, which would otherwise be unlabelled.
            prefix = re.split("[0-9@]", text[max(0, start - _CONTEXT_CHARS) : start])[
                -1
            ]
            suffix = re.split("[0-9@+]", text[end : end + _CONTEXT_CHARS])[0]
            examples += [
                (
                    prefix + variant + suffix,
                    [(kind, len(prefix), len(prefix) + len(variant))],
                )
                for variant in _generate_format_variants(kind, text[start:end])
            ]
    return examples


def find_pii(documents: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """Add or replace a ``spans`` column with the PII found in each row's full ``text``.

    Includes every span from :func:`find_pattern_spans`, plus the ``tagger`` spans that overlap none
    of them. Null and empty texts have no spans. Rows are processed independently, so duplicate rows
    get identical results and empty input gives empty output.
    """
    scan = partial(_scan_texts, tagger)
    return documents.withColumn(
        "spans", map_texts(col("text"), scan, SPANS_TYPE, 1 << 21)
    )


def _scan_texts(tagger: SpanTagger | None, texts: list[str]) -> list[list[tuple]]:
    kinds = PII_KINDS + (tagger.kinds if tagger else ())
    results = []
    for text, predicted_spans in zip(
        texts, tagger.spans(texts) if tagger else [()] * len(texts)
    ):
        pattern_spans, is_covered = find_pattern_spans(text), bytearray(len(text))
        for _, start, end in pattern_spans:
            is_covered[start:end] = b"\1" * (end - start)
        model_spans = (
            (kind, start, end)
            for kind, start, end in predicted_spans
            if not any(is_covered[start:end])
            and _matches_required_pattern(kind, text[start:end])
        )
        results.append(sort_spans(kinds, pattern=pattern_spans, model=model_spans))
    return results


def _matches_required_pattern(kind: str, span_text: str) -> bool:
    return kind not in _REQUIRED_PATTERNS or bool(
        _REQUIRED_PATTERNS[kind].search(span_text)
    )


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield e-mail spans. Searching outwards from the ``@`` stays linear on long letter runs."""
    search_pos = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_pos + len(
            text[search_pos : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        search_pos = domain.end() if start < domain.start() else domain.start() + 1


def _is_plausible(kind: str, span_text: str, check_cards: bool) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") or "0" for octet in span_text.split("."))
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = re.sub("[^0-9]", "", span_text)
    needs_luhn_check = kind == "card" and check_cards
    return len(digits) in _DIGIT_COUNTS[kind] and (
        not needs_luhn_check or passes_luhn(digits)
    )


def _generate_format_variants(kind: str, span_text: str) -> list[str]:
    digits = re.sub("[^0-9]", "", span_text)
    if kind == "email":
        without_digits = re.sub(r"\.?[0-9]+", "", span_text)
        return [span_text.replace("@", "(at)"), without_digits.replace("@", " [at] ")]
    if kind == "card":
        return [separator.join(re.findall(".{1,4}", digits)) for separator in " -"]
    if kind == "phone":
        area = digits[-10:-7]
        exchange = digits[-7:-4]
        line = digits[-4:]
        return [f"({area}) {exchange}-{line}", f"{area}-{exchange}-{line}"]
    return []
