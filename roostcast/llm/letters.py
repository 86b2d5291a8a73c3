"""Case-insensitive hashed features for runs of letters within words."""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from roostcast.llm.texts import (
    SpanHasher,
    to_code_points,
    lengths_to_offsets,
    offsets_to_segment_ids,
    map_code_points,
    find_true_runs,
)


class LetterRuns:
    """Runs of letters and combining marks in an array of words. Features are returned as (word indices, hashes)."""

    def __init__(self, words: pa.Array):
        code_points, boundaries = to_code_points(words)
        normalized = map_code_points(code_points, _normalize_letter)
        self._starts, self._ends = find_true_runs(normalized > 0)
        self._word = np.searchsorted(boundaries, self._starts) - 1
        self._hash = SpanHasher(normalized)

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the n-grams of each run, padded with a boundary marker at both ends. Unigrams are not padded."""
        padding = int(order > 1)
        offsets = lengths_to_offsets(
            np.maximum(self._ends - self._starts + 2 * padding - order + 1, 0)
        )
        run_ids = offsets_to_segment_ids(offsets)
        starts = (
            np.arange(len(run_ids)) - offsets[run_ids] + self._starts[run_ids] - padding
        )
        return self._word[run_ids], self._hash(starts, starts + order)

    def stems(self, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Hash each full run and its prefixes of the given lengths, in word order."""
        sizes = np.column_stack(
            [self._ends - self._starts + 1, np.tile(lengths, (len(self._starts), 1))]
        )
        is_valid = sizes < sizes[:, :1]
        is_valid[:, 0] = True
        run_ids = np.nonzero(is_valid)[0]
        return self._word[run_ids], self._hash(
            self._starts[run_ids], self._starts[run_ids] + sizes[is_valid]
        )


def _normalize_letter(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )
