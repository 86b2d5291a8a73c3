"""Join helpers that limit how much text is shuffled, and tiling for oversized buckets."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostcast.llm.texts import doc_id, text_or_empty

SIEVE_BITS_PER_ID = 16
MAX_SIEVE_BYTES = 32 << 20


def tiles(members: DataFrame, part: Column, partners: Column) -> DataFrame:
    """Replicate each row of a split bucket once per partner part, adding a ``tile`` id for that pair of parts."""
    return members.select(
        "*", part.alias("part"), F.explode(partners).alias("partner")
    ).select(
        *members.columns,
        F.expr(
            "shiftleft(bigint(least(part, partner)), 32) + greatest(part, partner) AS tile"
        ),
    )


def join_texts(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Join ``text`` to ``doc_ids`` on ``doc_id``, filtering out most unmatched texts before the shuffle.

    The scan is prefiltered with a single-hash Bloom filter of the ids, capped at ``MAX_SIEVE_BYTES``. False
    positives increase as it saturates, but never change the result. ``doc_ids`` is scanned three times.
    """
    num_words = min(doc_ids.count() * SIEVE_BITS_PER_ID // 64 + 1, MAX_SIEVE_BYTES // 8)
    bit = f"pmod(xxhash64(doc_id), {64 * num_words})"
    bitmap_words = doc_ids.groupBy(F.expr(f"{bit} div 64 AS word")).agg(
        F.expr(f"bit_or(shiftleft(1L, int({bit} % 64)))")
    )
    indices, values = bitmap_words.toArrow().columns
    bitmap = np.zeros(num_words, "<i8")
    bitmap[indices.to_numpy()] = values.to_numpy()
    bloom_filter = docs.sparkSession.createDataFrame(
        [(bitmap.tobytes(),)], "bitmap binary"
    ).scalar()
    byte = F.conv(
        F.hex(F.substring(bloom_filter, F.expr(f"int({bit} div 8) + 1"), F.lit(1))),
        16,
        10,
    ).cast("int")
    candidates = docs.select(doc_id(), text_or_empty()).filter(
        F.bit_get(byte, F.expr(f"int({bit} % 8)")) == 1
    )
    return candidates.join(doc_ids, "doc_id")


def filter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``doc_ids``, with all their columns.

    Rows with the same id, including null, are kept or dropped together. The result is deduplicated by id and text.
    """
    # An explicit null-safe join key lets the join and the deduplication share a single shuffle of the texts.
    join_key = F.expr("coalesce(bigint(doc_id), 0) AS id"), F.expr(
        "doc_id IS NULL AS no_id"
    )
    keyed_docs = docs.select(
        F.struct("*").alias("doc"), *join_key, F.xxhash64("text").alias("checksum")
    )
    matched_docs = keyed_docs.join(doc_ids.select(*join_key), ["id", "no_id"], "semi")
    return matched_docs.dropDuplicates(["id", "no_id", "checksum"]).select("doc.*")
