"""Small test corpora. All texts, names and numbers are synthetic."""

from collections.abc import Hashable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_dataframe

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
LONG_TEXT = " ".join(f"word{i % 977}" for i in range(40_000))
# Covers nulls in every column, empty, blank and very long texts, a duplicate row, and two IDs with the same text.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n", "en", None),
    (4, "the same few words stand here", "en", "web"),
    (4, "the same few words stand here", "en", "web"),
    (5, "the same few words stand here", None, "books"),
    (None, "a row without an id", "en", "web"),
    (6, LONG_TEXT, "en", "books"),
]
# Column names that the operators also use, included to catch name collisions.
COLLIDING_COLUMNS = (
    "salt row key leaf item shard fingerprint bucket node words matches spans score length offset ids pieces "
    "n_tokens tokens epoch stream weight grade toxic language prefix_tokens kept_id drawn_id doc input_0"
).split()


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build documents, padding short rows with nulls and adding colliding columns that operators must tolerate."""
    docs = make_dataframe(
        spark, DOCUMENT_SCHEMA, [(*row, *[None] * (4 - len(row))) for row in rows]
    )
    return docs.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra")))


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def generate_text(
    rng: Random, n_words: int, syllables: str = "ka to mi ra ne su lo vi de pa"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}
