"""SimHash fingerprints and near-duplicate groups match a brute-force reference implementation."""

import random
import re
from collections import Counter

import pytest
import xxhash

from pulseloom.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    extract_document_rows,
    generate_text,
    compute_component_ids,
    insert_words,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(first, second):
    return ((first ^ second) % 2**64).bit_count()


@pytest.fixture(scope="module")
def corpus():
    texts = [
        insert_words(generate_text(n % 4, 900), [f"edit{n}"] * (n % 5), n)
        for n in range(60)
    ]
    texts += [
        texts[0].upper(),
        texts[1].replace(" ", "\n\t"),
        "two words",
        "TWO  words",
    ]
    rows = [
        (n, text, None, None) for n, text in enumerate(texts)
    ] + make_edge_case_rows()
    return rows, [fingerprint(row[1]) for row in rows]


def test_groups_match_all_pairs_comparison(spark, corpus, either_scale):
    rows, fingerprints = corpus
    ids = [row[0] for row in rows]
    component_ids = compute_component_ids(
        ids, lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 2
    )
    assert len(set(component_ids)) < len(set(fingerprints)) - 5
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(zip(ids, fingerprints, component_ids))


def test_keeps_exactly_one_row_per_group(spark, corpus):
    rows, fingerprints = zip(
        *sorted(zip(*corpus), key=lambda pair: (pair[0][0] is None, pair[0][0] or 0))
    )
    indices = list(range(len(rows)))
    first_indices = compute_component_ids(
        indices, lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 2
    )
    deduplicated = extract_document_rows(drop_near_duplicates(documents(spark, rows)))
    assert Counter(deduplicated) == Counter(rows[index] for index in set(first_indices))


@pytest.mark.parametrize(
    ("max_distance", "segments", "bucket_limit"),
    [(2, 2, 64), (2, 2, 2), (2, 3, 4), (3, 2, 12), (1, 1, 1), (0, 2, 1), (5, 4, 1000)],
)
def test_connected_components_match_all_pairs_comparison(
    spark, max_distance, segments, bucket_limit
):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    for _ in range(150):
        flipped_bits = rng.sample(
            [0, 1, 2, 15, 16, 30, 31, 32, 33, 47, 62, 63], rng.randint(1, 5)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = [to_signed_int64(value) for value in fingerprints]
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edge_rows = link_fingerprints(
        df, SimHashConfig(3, max_distance, segments, bucket_limit)
    ).collect()
    assert all(distance(*edge) <= max_distance for edge in edge_rows)
    edges = {frozenset(edge) for edge in edge_rows} | {
        frozenset([value]) for value in fingerprints
    }
    assert compute_component_ids(
        fingerprints, lambda a, b: {fingerprints[a], fingerprints[b]} in edges
    ) == (
        compute_component_ids(
            fingerprints,
            lambda a, b: distance(fingerprints[a], fingerprints[b]) <= max_distance,
        )
    )


def test_empty_input(spark):
    assert extract_document_rows(drop_near_duplicates(documents(spark, []))) == []
