"""Detect credentials in text with a keyword prefilter, anchored regexes and checksum validation.

A single Aho-Corasick automaton scans each text. A rule's regex is tried only where one of its
keywords starts, and a match is kept only if the rule's validator accepts it.

The automaton scans a folded copy of the text: lowercased, with every hexadecimal digit replaced by
``0``. This makes keywords case-insensitive and lets a bare hex string match a keyword too. Folding
can only add candidates, and the regexes run on the original text.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pulseloom.llm import checksums
from pulseloom.llm.spans import SPANS_TYPE, sort_spans
from pulseloom.llm.texts import map_texts

_FOLD_TABLE = (
    bytes(range(256))
    .lower()
    .translate(bytes.maketrans(string.hexdigits.encode(), b"0" * 22))
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Attributes:
        keywords: prefilter prefixes. After folding, every valid match must start with one of them.
        accepts: the validator. A rejected match is dropped, and the search resumes after it.
        found_by: the detection method reported for spans of this kind.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match], bool] = bool
    found_by: str = "pattern"


def _make_checksum_rule(
    kind: str, prefixes: str, body: str, validator: Callable[[str], bool]
) -> SecretRule:
    keywords = tuple(prefixes.split())
    pattern = f"(?<![A-Za-z0-9])(?:{'|'.join(keywords)}){body}(?![A-Za-z0-9])"
    return SecretRule(
        kind, keywords, pattern, lambda match: validator(match[0]), "checksum"
    )


RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[1]) >= 12,
    ),
    SecretRule("access", ("AKIA",), "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    SecretRule("hex", ("0" * 16,), "[0-9a-f]+", lambda match: len(match[0]) >= 16),
    _make_checksum_rule(
        "github", "ghp_ gho_ ghu_ ghs_ ghr_", "[A-Za-z0-9]{36}", checksums.passes_crc32
    ),
    _make_checksum_rule("npm", "npm_", "[A-Za-z0-9]{36}", checksums.passes_crc32),
    _make_checksum_rule(
        "wallet",
        "xprv yprv zprv",
        f"[{checksums.BASE58}]{{107}}",
        checksums.passes_base58check,
    ),
    _make_checksum_rule(
        "age",
        "AGE-SECRET-KEY-1",
        f"[{checksums.BECH32.upper()}]{{58}}",
        checksums.passes_bech32,
    ),
    SecretRule(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]{0,16}PRIVATE KEY)-----[A-Za-z0-9+/=\s]{32,}+-----END \1-----",
        found_by="armour",
    ),
)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add or replace a ``spans`` column with the secrets found in each row's full ``text``.

    Spans are leftmost matches that do not overlap within a kind, sorted by start offset and then by
    the order of ``rules``. Null and empty texts have no spans. Rows are processed independently, so
    duplicate rows get identical results and empty input gives empty output.
    """
    scan = partial(_scan_texts, tuple(rules))
    return documents.withColumn("spans", map_texts(col("text"), scan, SPANS_TYPE))


def _fold_text(text: str) -> str:
    return text.encode("ascii", "replace").translate(_FOLD_TABLE).decode()


def _build_keyword_automaton(rules: Sequence[SecretRule]) -> ahocorasick.Automaton:
    """Build an automaton mapping each folded keyword to its length and its rules' indices."""
    rule_ids_by_keyword = defaultdict(set)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            rule_ids_by_keyword[_fold_text(keyword)].add(rule_id)
    automaton = ahocorasick.Automaton()
    for keyword, rule_ids in rule_ids_by_keyword.items():
        automaton.add_word(keyword, (len(keyword), rule_ids))
    automaton.make_automaton()
    return automaton


def _scan_texts(rules: Sequence[SecretRule], texts: list[str]) -> list[list[tuple]]:
    automaton = _build_keyword_automaton(rules)
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    kinds = [rule.kind for rule in rules]

    def scan(text: str) -> list[tuple]:
        spans_by_method = defaultdict(list)
        search_pos = [0] * len(rules)
        for end_index, (length, rule_ids) in automaton.iter(_fold_text(text)):
            start = end_index + 1 - length
            for rule_id in rule_ids:
                if start >= search_pos[rule_id] and (
                    match := patterns[rule_id].match(text, start)
                ):
                    rule, search_pos[rule_id] = rules[rule_id], match.end()
                    if rule.accepts(match):
                        spans_by_method[rule.found_by].append(
                            (rule.kind, *match.span())
                        )
        return sort_spans(kinds, **spans_by_method)

    return [scan(text) for text in texts]
