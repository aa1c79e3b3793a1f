"""Tokens in the research copy. The secrets here are made up for the tests."""

import hmac

import pytest
from pyspark.sql.functions import lit

from pulseloom.functions.pseudonyms import Pseudonymiser
from pulseloom.plans.exports import SECRET_VARIABLE, pseudonymous_export
from pulseloom.sources.namespaces import SourceError
from tests.brute_force.model import get_fields
from tests.support import assert_rows_equal, get_query_plan

SECRET = "made-up secret"


def token(secret, id_type, identifier):
    message = f"{id_type}:{identifier}".encode()
    return hmac.digest(secret.encode(), message, "sha256").hex() if identifier else None


@pytest.mark.parametrize("secret", [SECRET, SECRET * 10])
def test_export_replaces_identifiers_with_hmac_tokens(spark, awkward, secret):
    expected = [
        (
            frame.message_id,
            token(secret, "csn", frame.visit.csn),
            token(secret, "mrn", frame.visit.mrn),
            *get_fields(frame, "source_system unit sampling_rate observed_at samples"),
        )
        for frame in awkward.matched
    ]
    assert_rows_equal(pseudonymous_export(spark, awkward.folder, secret), expected)


def test_secret_does_not_leak_into_the_query_plan(spark):
    tokens_df = spark.range(1).select(
        Pseudonymiser(spark, SECRET).token(lit("7"), "csn")
    )
    tokens_df.collect()
    padded_key = bytes(byte ^ 0x36 for byte in SECRET.encode()).hex()
    for mode in ("extended", "formatted"):
        plan = get_query_plan(tokens_df, mode).lower()
        assert SECRET not in plan
        assert padded_key not in plan


def test_rejects_empty_or_missing_secret(spark, empty, monkeypatch):
    monkeypatch.delenv(SECRET_VARIABLE, raising=False)
    with pytest.raises(ValueError, match="must not be empty"):
        Pseudonymiser(spark, "")
    with pytest.raises(SourceError, match="need a secret"):
        pseudonymous_export(spark, empty.folder)
