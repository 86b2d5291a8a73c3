"""Near-duplicate detection with SimHash fingerprints of word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roostcast.llm.hamming import find_hamming_edges
from roostcast.llm.joins import filter_by_doc_ids
from roostcast.llm.texts import map_texts
from roostcast.operators.components import components
from roostcast.operators.lookup import salted_lookup_join
from roostcast.sources.folders import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def compute_fingerprints(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and a signed 64-bit SimHash ``fingerprint`` for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, counting duplicates. A text with fewer than ``shingle_size`` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """

    def hash_texts(texts: pa.Array) -> list[np.ndarray]:
        fingerprints = b"".join(
            _compute_simhash(text, shingle_size)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return [np.frombuffer(fingerprints, np.int64)]

    return map_texts(docs, hash_texts, "fingerprint long")


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Identical fingerprints share
    a node, so exact duplicates add no cost. There is one output row per input row. Null ids are ignored when
    choosing ``component_id``, which is null only if every id in the component is null.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_size), "simhashes")
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")),
        "simhash-nodes",
    )
    components_df = materialize(
        components(find_hamming_edges(nodes_df, max_distance)).toDF(
            "fingerprint", "component"
        ),
        "linked",
    )
    min_ids_df = (
        components_df.join(nodes_df, "fingerprint")
        .groupBy("component")
        .agg(F.min("least_id").alias("component_id"))
    )
    lookup_df = nodes_df.join(
        salted_lookup_join(components_df, min_ids_df, ["component"], "fingerprint"),
        "fingerprint",
        "left",
    ).selectExpr("fingerprint", "coalesce(component_id, least_id) AS component_id")
    return salted_lookup_join(
        fingerprints_df, lookup_df, ["fingerprint"], "doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    return filter_by_doc_ids(
        docs,
        find_near_duplicates(docs, shingle_size, max_distance).filter(
            "doc_id <=> component_id"
        ),
    )


def _compute_simhash(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_size, len(words)))),
        strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
