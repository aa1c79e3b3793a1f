"""Pseudonymisation of patient and encounter identifiers using keyed hashes."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, first, lit, sha2, unhex, when

# HMAC (RFC 2104): the block size of SHA-256, and the inner and outer padding bytes.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


class Pseudonymiser:
    """Computes HMAC-SHA-256 tokens using Spark's built-in hash function.

    Hospital identifiers are short, so an unkeyed hash could be reversed by brute force.
    """

    def __init__(self, spark: SparkSession, secret: str) -> None:
        if not secret:
            raise ValueError("the secret for pseudonyms must not be empty")
        key = secret.encode()
        if len(key) > _BLOCK_BYTES:
            key = hashlib.sha256(key).digest()
        padded_key = key.ljust(_BLOCK_BYTES, b"\0")
        pads = tuple(
            bytes(byte ^ pad for byte in padded_key) for pad in (_INNER_PAD, _OUTER_PAD)
        )
        # Use a scalar subquery because a literal would leak the key into plans and event logs.
        key_df = spark.createDataFrame(
            [(pads,)], "pads struct<inside: binary, outside: binary>"
        )
        self._pads = key_df.agg(first("pads")).scalar()

    def token(self, identifier: Column, kind: str) -> Column:
        """Return the token for an identifier, or null if the identifier is null or empty.

        ``kind`` provides domain separation: equal identifiers of different kinds get different
        tokens.
        """
        message = concat(lit(f"{kind}:"), identifier).cast("binary")
        inner_hash = unhex(sha2(concat(self._pads["inside"], message), 256))
        return when(
            identifier != "", sha2(concat(self._pads["outside"], inner_hash), 256)
        )
