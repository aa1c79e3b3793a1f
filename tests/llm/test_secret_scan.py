"""Tests for secret scanning: prefilter recall and checksum validation. All credentials are fake."""

import hashlib
import random
import re
import zlib

from pyspark.sql.functions import col, lit

from pulseloom.llm import checksums
from pulseloom.llm.secret_scan import find_secrets
from pulseloom.llm.spans import redact_spans
from tests.llm.corpus import documents, make_edge_case_rows, extract_document_rows

KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = [
    (
        "assign",
        rf"""(?i)({KEYWORD_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
TEXT_FRAGMENTS = [
    *"password PassWd secret TOKEN api_key apikey ſecret AKIA akia é😀 deadbeef 0123456 F".split(),
    *["=", " : ", '"', " ", "\n", "ABCDEFG", "token=", "abcdefghijk"],
]


def plain_spans(text):
    spans = [
        (kind, *match.span(), "pattern")
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_number(number, alphabet, width=0):
    encoded = ""
    while number or len(encoded) < width:
        number, remainder = divmod(number, len(alphabet))
        encoded = alphabet[remainder] + encoded
    return encoded


def test_prefiltered_scan_matches_full_regex_scan(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (0, "f" * 300_000),
        (0, "token " * 50_000),
    ]
    results = extract_document_rows(find_secrets(documents(spark, rows)), ["spans"])
    assert len(results) == len(rows)
    assert {span.kind for row in results for span in row[-1]} == {
        "assign",
        "access",
        "hex",
    }
    for _, text, _, _, spans in results:
        assert list(map(tuple, spans)) == plain_spans(text)


def test_tokens_are_detected_only_with_valid_checksum(spark):
    payload = "MadeUpOnlyToTestThisScannerXyz"
    body = payload + encode_number(zlib.crc32(payload.encode()), checksums.BASE62, 6)
    key = bytes.fromhex("0488ade4") + bytes(9) + b"made up for the test".ljust(65, b"!")
    checksum = hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    tokens = [
        f"ghp_{body}",
        f"npm_{body}",
        encode_number(int.from_bytes(key + checksum), checksums.BASE58),
    ]
    corrupted_tokens = " ".join(
        token[:20] + ("x" if token[20] != "x" else "y") + token[21:] for token in tokens
    )
    pem_key = (
        f"-----BEGIN EC PRIVATE KEY-----\n{'MadeUp' * 8}\n-----END EC PRIVATE KEY-----"
    )
    texts = [
        f"é {' '.join(tokens)} {pem_key}.",
        corrupted_tokens,
        f"token={'0123456789abcdef' * 2};",
        None,
    ]
    scanned_df = find_secrets(documents(spark, enumerate(texts))).orderBy("doc_id")
    redacted = [
        row[0]
        for row in scanned_df.select(redact_spans(col("text"), col("spans"))).collect()
    ]
    assert redacted == [
        "é <github> <npm> <wallet> <pem>.",
        corrupted_tokens,
        "<assign>;",
        None,
    ]


def test_checksums_match_published_test_vectors():
    assert checksums.passes_bech32("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert checksums.passes_bech32("A12UEL5L") and not checksums.passes_bech32(
        "A12UEL5X"
    )
    assert checksums.passes_luhn("79927398713") and not checksums.passes_luhn(
        "79927398710"
    )


def test_empty_input_with_existing_spans_column(spark):
    scanned_df = find_secrets(documents(spark, []).withColumn("spans", lit(0)))
    assert extract_document_rows(scanned_df, ["spans"]) == []
