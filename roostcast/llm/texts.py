"""Helpers for running vectorised functions on size-bounded slices of texts, and array utilities shared by operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
WHITE_SPACE = r"\x20\x09-\x0D"

# Must be odd so that its powers are invertible modulo 2^64.
_BASE = 0x9E3779B97F4A7C15


def text_or_empty(text: Column | None = None) -> Column:
    """Replace invalid UTF-8 and convert nulls to empty strings in a column, by default the ``text`` column."""
    text_col = F.col("text") if text is None else text
    return F.coalesce(F.make_valid_utf8(text_col.cast("string")), F.lit("")).alias(
        "text"
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model together with its code. Each Python worker deserialises it once and caches it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_batches(
    rows: DataFrame, func: Callable[[Iterable], Iterator], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on wide rows, setting the session's Arrow batch byte limit if it is not already set."""
    if rows.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)

    def compute_and_release(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(compute_and_release, schema)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus those in ``result_ddl``. ``func`` maps texts to one array per new column."""
    keep_cols = [doc_id() if name == "doc_id" else F.col(name) for name in keep]
    schema = StructType(
        [*rows.select(*keep_cols).schema, *StructType.fromDDL(result_ddl)]
    )

    def compute_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            *passthrough, texts = batch.columns
            yield pa.record_batch([*passthrough, *func(texts)], names=schema.names)

    input_df = rows.select(*keep_cols, text_or_empty()).toDF(
        *(f"input_{i}" for i in range(len(keep) + 1))
    )
    return map_batches(input_df, compute_slices, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column one slice at a time."""

    @F.arrow_udf(result_type)
    def compute_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            ]
        )

    return lambda text: compute_slices(text_or_empty(text))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``SLICE_BYTES`` of text plus one row. The text column must be last."""
    for batch in filter(len, batches):
        starts = lengths_to_offsets(pc.binary_length(batch.columns[-1]).to_numpy())[:-1]
        split_points = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. ``codes`` index into ``distinct``, and the words of text i start at ``offsets[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(non_empty)[list_offsets(word_lists)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().to_numpy())


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer rows of each segment. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=np.int64
    )
    return sums


def shingle_bounds(
    offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end word indices of each ``size``-word shingle, and each text's shingle offsets.

    A text with fewer than ``size`` words forms a single shingle, and a text with no words has none.
    """
    word_counts = np.diff(offsets)
    shingle_offsets = lengths_to_offsets(
        np.maximum(word_counts - size + 1, word_counts > 0)
    )
    text_idx = offsets_to_segment_ids(shingle_offsets)
    starts = np.arange(len(text_idx)) - shingle_offsets[text_idx] + offsets[text_idx]
    return starts, np.minimum(starts + size, offsets[text_idx + 1]), shingle_offsets


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one code point array with a newline before each string and after the last, and those newlines' offsets."""
    joined = pc.binary_join(
        to_list_array(strings.cast(pa.string()), np.array([0, len(strings)])), "\n"
    )[0].as_py()
    padded = f"\n{joined}\n" if len(strings) else "\n"
    return np.frombuffer(padded.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy() + 1
    )


def map_code_points(
    code_points: np.ndarray, value: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Apply ``value`` to all code points, calling it once per distinct code point."""
    lookup = np.zeros(code_points.max() + 1, dtype)
    lookup[code_points] = 1
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [value(chr(code_point)) for code_point in distinct]
    return lookup[code_points]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span of an array in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), _BASE, np.uint64))
        self._undo = np.cumprod(
            np.full(len(values), pow(_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers * (values + np.uint64(1)), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._undo[starts])
