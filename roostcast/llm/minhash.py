"""MinHash signatures of word shingles, with LSH banding for near-duplicate detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from roostcast.llm.texts import (
    SpanHasher,
    to_list_array,
    map_texts,
    offsets_to_segment_ids,
    mix64,
    shingle_bounds,
    split_words,
    make_text_udf,
)

SHINGLES_PER_BLOCK = 1 << 15
SIGNATURE_DTYPE = np.dtype(">u4")


@dataclass(frozen=True)
class MinHash:
    """Computes text signatures: the minimum shingle hash under each of ``bands * rows`` permutations.

    Words are split on ASCII whitespace and lowercased. A text with too few words forms a single shingle. Texts
    without words, including nulls, get a signature with all bits set. With the defaults, two texts with a
    Jaccard similarity of 0.8 share a band with probability 0.9996.
    """

    shingle_words: int = 5
    bands: int = 20
    rows: int = 5
    seed: int = 1

    def fingerprint(self, text: Column) -> Column:
        """Return the text's signature as binary, with 4 big-endian bytes per permutation."""
        return make_text_udf(self.signature_bytes, "binary")(text)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of permutations on which two signatures agree."""
        starts = range(
            1,
            self.bands * self.rows * SIGNATURE_DTYPE.itemsize,
            SIGNATURE_DTYPE.itemsize,
        )
        width = SIGNATURE_DTYPE.itemsize
        matches = F.array(
            *(
                left.substr(start, width) == right.substr(start, width)
                for start in starts
            )
        )
        return F.size(F.array_remove(matches, False)) / len(starts)

    def band_keys(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, a ``digest`` of its shingle set, and ``buckets``, one LSH key per band."""

        def compute_keys(texts: pa.Array) -> list[pa.Array]:
            shingles, offsets = self.shingle_sets(texts)
            values = self._signatures(shingles, offsets).ravel()
            starts = np.arange(0, len(values), self.rows)
            keys = (
                SpanHasher(values)(starts, starts + self.rows).view(np.int64)
                ^ starts // self.rows % self.bands
            )
            digests = [
                xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ]
            return [
                pa.array(digests, pa.binary()),
                to_list_array(keys, np.arange(len(texts) + 1) * self.bands),
            ]

        return map_texts(docs, compute_keys, "digest binary, buckets array<long>")

    def signature_bytes(self, texts: pa.Array) -> pa.Array:
        signatures = self._signatures(*self.shingle_sets(texts)).astype(SIGNATURE_DTYPE)
        return pa.array([signature.tobytes() for signature in signatures], pa.binary())

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 32-bit shingle hashes in ascending order, along with per-text offsets."""
        words = split_words(texts)
        lowercase_words = (
            pc.utf8_lower(words.distinct)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(map(xxh3_64_intdigest, lowercase_words), np.uint64)
        starts, ends, offsets = shingle_bounds(words.offsets, self.shingle_words)
        shingles = SpanHasher(hashes[words.codes])(starts, ends) >> 32
        packed_keys = np.sort(
            offsets_to_segment_ids(offsets) << 32 | shingles.view(np.int64)
        )
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        return packed_keys.astype(np.uint32), np.searchsorted(
            packed_keys, np.arange(len(offsets)) << 32
        )

    def _signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute signatures in cache-sized blocks, permuting with strongly universal multiply-add-shift hashes."""
        num_perm = self.bands * self.rows
        coeffs = mix64(
            np.arange(1, 2 * num_perm + 1, dtype=np.uint64) + np.uint64(self.seed << 32)
        )
        min_hashes = np.full((num_perm, len(offsets) - 1), ~np.uint64(0))
        text_ids = offsets_to_segment_ids(offsets)
        for start in range(0, len(shingles), SHINGLES_PER_BLOCK):
            block = shingles[start : start + SHINGLES_PER_BLOCK].astype(np.uint64)
            block_text_ids, starts = np.unique(
                text_ids[start : start + SHINGLES_PER_BLOCK], return_index=True
            )
            block_minima = [
                np.minimum.reduceat(block * a + b, starts)
                for a, b in coeffs.reshape(-1, 2)
            ]
            min_hashes[:, block_text_ids] = np.minimum(
                min_hashes[:, block_text_ids], block_minima
            )
        return (min_hashes.T >> 32).astype(np.uint32)
