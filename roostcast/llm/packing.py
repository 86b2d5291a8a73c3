"""Pack documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap of g tokens. Each piece is placed to minimize the sum of
N(g)^2. This keeps a few sequences open at many different gap sizes, so later pieces are likely to fit exactly.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.llm.texts import broadcast, map_texts
from roostcast.llm.tokenizer import WordTokenizer
from roostcast.sources.folders import materialize

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
PIECES_PER_SHARD = 16_384
TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into pieces of ``capacity`` tokens. The last may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, the token ids as little-endian uint32 bytes.
    Null or empty texts produce only the EOS token. Duplicate rows are encoded separately and null ids are preserved.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    tokenizer_bc = broadcast(docs.sparkSession, WordTokenizer(tokenizer_path))

    def encode(texts: pa.Array) -> list[pa.Array]:
        encoded_docs = (
            np.append(ids.values, eos_id).astype(TOKEN_ID_DTYPE)
            for ids in tokenizer_bc.value.ids(texts)
        )
        pieces = [
            [ids[i : i + capacity].tobytes() for i in range(0, len(ids), capacity)]
            for ids in encoded_docs
        ]
        return [pa.array(pieces, pa.list_(pa.binary()))]

    tokenized_df = map_texts(docs, encode, "pieces array<binary>")
    return tokenized_df.selectExpr(
        "doc_id", "posexplode(pieces) AS (piece, ids)"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) div {TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece. ``length`` must be between 1 and ``capacity``.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard``, each packed longest first.
    Only lengths are sent to the packing tasks. Other columns are preserved and existing assignments are replaced.
    """
    items = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("item"))
    indexed_df = materialize(
        items.withColumn("row", F.monotonically_increasing_id()), "pieces"
    )
    num_shards = max(1, -(-indexed_df.count() // pieces_per_shard))

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("row", "ascending")])
        sequence_ids, offsets = pack_by_sum_of_squares(
            shard["length"].to_pylist(), capacity
        )
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": sequence_ids * num_shards + key[0].as_py(),
                "offset": offsets,
            }
        )

    lengths = indexed_df.selectExpr(
        "row", "item.length", f"pmod(xxhash64(row), {num_shards}) AS shard"
    )
    assignments = lengths.groupBy("shard").applyInArrow(
        pack_shard, "row long, sequence_id long, offset long"
    )
    return indexed_df.join(assignments, "row").select("item.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per ``sequence_id``, with ``doc_ids`` in offset order."""
    parts = packed_df.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return parts.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
    )


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack lengths in input order and return their sequence ids and offsets. Ties are broken by smallest gap."""
    gap_counts = np.zeros(capacity + 1, np.int32)
    sequences_by_gap = defaultdict(list)
    assignments = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths):
        if not 0 < (length or 0) <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {capacity}"
            )
        gaps = np.append(np.flatnonzero(gap_counts[length:]) + length, capacity)
        # Full and unopened sequences are not counted, so they do not affect the sum of squares.
        cost_increase = 2 * gap_counts[gaps - length] + (gaps > length)
        cost_decrease = 2 * gap_counts[gaps] - (gaps < capacity)
        gap = int(gaps[np.argmin(cost_increase - cost_decrease)])
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
        assignments[:, i] = sequence_id, capacity - gap
    return assignments[0], assignments[1]
