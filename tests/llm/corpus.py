"""Small test corpora. All words, people, numbers and credentials in them are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka lo mi ta ne su ri po".split(),
    "bb": "schu ber ung keit zü ach pf ein".split(),
    "cc": "eau ré qui ment ois çe pa lè".split(),
}
TOXIC_WORDS = ("dunce", "nitwit", "blockhead", "numbskull")
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' temporary columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *"row key size range draw bucket hash document items fingerprint text_hash component".split(),
    *"epochs threshold chance fold tag phrases node digest _salt a.b".split(),
    "two words",
)


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate random text in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def insert_words(text: str, extra_words: Iterable[str], seed: int = 0) -> str:
    """Insert ``extra_words`` into ``text`` at random positions."""
    rng, words = random.Random(seed), text.split()
    for word in extra_words:
        words.insert(rng.randint(0, len(words)), word)
    return " ".join(words)


def generate_toxic_text(seed: int, num_words: int) -> str:
    return insert_words(
        generate_text(seed, num_words), random.Random(seed).sample(TOXIC_WORDS, 3), seed
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate rows and ids."""
    return [
        (9001, None, "aa", "web"),
        (9002, "", "aa", "web"),
        (9003, " \t\r\n", None, None),
        (9004, "1234 ... !!!", "bb", "web"),
        (9005, "😀 É ß İ\x00x   𝒳", "cc", "ü"),
        (9006, generate_text(9006, 70_000), "aa", "books"),
        (9007, "ha " * 5000, "aa", "books"),
        (9008, "x" * 100_000, None, "books"),
        (9009, generate_text(9009, 40), "aa", "web"),
        (9009, generate_text(9009, 40), "aa", "web"),
        (9010, generate_text(9010, 40), "aa", "web"),
        (9010, generate_text(9011, 40), "aa", None),
        (None, generate_text(9012, 40), "aa", "web"),
        (None, None, None, None),
        (-(2**63), "word", "aa", "web"),
    ]


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents, padding short rows with nulls."""
    return pa.Table.from_pylist(
        [dict(zip_longest(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame of documents with all :data:`CONFLICTING_COLUMNS` added."""
    df = spark.createDataFrame(make_document_table(rows)).repartition(num_partitions)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def extract_document_rows(
    result_df: DataFrame, added_columns: Iterable[str] = ()
) -> list[tuple]:
    """Collect the document and added columns, asserting that the conflicting columns are unchanged."""
    assert result_df.columns == [
        *DOCUMENT_SCHEMA.names,
        *CONFLICTING_COLUMNS,
        *added_columns,
    ]
    rows = [tuple(row) for row in result_df.collect()]
    passthrough = slice(
        len(DOCUMENT_SCHEMA), len(DOCUMENT_SCHEMA) + len(CONFLICTING_COLUMNS)
    )
    assert all(row[passthrough] == CONFLICTING_COLUMNS for row in rows)
    return [row[: passthrough.start] + row[passthrough.stop :] for row in rows]


def compute_component_ids(ids: list[int | None], has_edge) -> list[int | None]:
    """Return the minimum id in each row's connected component, with edges given by ``has_edge(i, j)``."""
    components: list[set[int]] = []
    for row in range(len(ids)):
        adjacent = [
            component
            for component in components
            if any(has_edge(row, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{row}.union(*adjacent)]
    component_ids = {}
    for component in components:
        non_null_ids = [ids[row] for row in component if ids[row] is not None]
        component_ids.update(dict.fromkeys(component, min(non_null_ids, default=None)))
    return [component_ids[row] for row in range(len(ids))]
