"""Byte-pair encoding (BPE) of every prefix of a pre-tokenized piece, using dynamic programming.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, meaning that
encoding the pair's text alone yields the same two tokens. Of the tokens that are suffixes of a prefix, exactly
one is therefore compatible with the last token of the preceding prefix, and the token count is that prefix's
count plus one. Each prefix is solved twice, as word-internal (``INNER``) and as word-final (``CLOSING``),
because the vocabulary has separate end-of-word tokens.
"""

import math
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

import numpy as np

INNER, CLOSING = 0, 1
CACHE_BITS = 21


class Window(NamedTuple):
    """The trailing DP entries of a piece that later tokens can depend on, and its token count if it ends here."""

    tail: int = 0
    lasts: tuple[int, ...] = (-1,)
    counts: tuple[int, ...] = (0,)
    closing_count: int = 0


class BpeTables:
    """Lookup tables for a byte-level BPE model. A *tail* is the longest input suffix that is a prefix of a token."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._rank = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._made = {
            vocab[left + right]: (rank, vocab[left], vocab[right])
            for rank, (left, right) in enumerate(merges)
        }
        decoder = {
            vocab[symbol + word_suffix * form]: (bytes([byte]), form)
            for byte, symbol in enumerate(_byte_symbols())
            for form in (INNER, CLOSING)
        }
        for token, (rank, left, right) in self._made.items():
            if (
                left in decoder
                and right in decoder
                and self._stay_apart(left, right, rank)
            ):
                decoder[token] = decoder[left][0] + decoder[right][0], decoder[right][1]
        encoder = {decoded: token for token, decoded in decoder.items()}

        def find_longest_suffix(text: bytes, form: int) -> int:
            while text and (text, form) not in encoder:
                text = text[1:]
            return encoder.get((text, form), -1)

        self._tails = sorted(
            {text[:end] for text, _ in encoder for end in range(len(text) + 1)}
        )
        self._tail_number = {tail: index for index, tail in enumerate(self._tails)}
        self._longest = np.array(
            [
                [find_longest_suffix(tail, form) for tail in self._tails]
                for form in (INNER, CLOSING)
            ]
        )
        self._shorter, self.length = np.zeros((2, max(decoder) + 1), np.int64)
        for token, (text, form) in decoder.items():
            self._shorter[token], self.length[token] = find_longest_suffix(
                text[1:], form
            ), len(text)
        self._next_tails, self._all_stay_apart = _PairCache(
            self._next_tail
        ), _PairCache(self._stay_apart)

    def fill(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the last token and token count (inner and closing) at each byte, vectorized across pieces."""
        last_tokens, counts = np.zeros((2, 2, len(data)), np.int32)
        pos = starts
        tails = np.zeros(len(starts), np.int64)
        prefix_len = 1
        while len(pos):
            tails = self._next_tails(tails, data[pos])
            for form in (INNER, CLOSING):
                pending, token = pos, self._longest[form][tails]
                while len(pending):
                    last_tokens[form][pending], size = token, self.length[token]
                    incompatible = (size < prefix_len) & (
                        self._all_stay_apart(last_tokens[INNER][pending - size], token)
                        == 0
                    )
                    pending = pending[incompatible]
                    token = self._shorter[token[incompatible]]
                size = self.length[last_tokens[form][pos]]
                counts[form][pos] = (
                    np.where(size < prefix_len, counts[INNER][pos - size], 0) + 1
                )
            has_next = pos + 1 < ends
            pos = pos[has_next] + 1
            ends = ends[has_next]
            tails = tails[has_next]
            prefix_len = prefix_len + 1
        return last_tokens, counts

    def extend(self, window: Window, byte: int) -> Window:
        """Advance a single piece by one byte using the same recurrence as ``fill``. ``window`` is not modified."""
        tail = self._next_tail(window.tail, byte)
        matches = []
        for token in self._longest[:, tail].tolist():
            while not self._stay_apart(window.lasts[-self.length.item(token)], token):
                token = self._shorter.item(token)
            matches.append((token, window.counts[-self.length.item(token)] + 1))
        (last_token, count), (_, closing_count), lookback = *matches, len(
            self._tails[tail]
        )
        return Window(
            tail,
            (*window.lasts[-lookback:], last_token),
            (*window.counts[-lookback:], count),
            closing_count,
        )

    def _next_tail(self, tail: int, byte: int) -> int:
        text = self._tails[tail] + bytes([byte])
        while text not in self._tail_number:
            text = text[1:]
        return self._tail_number[text]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no earlier merge crosses the tokens' boundary, by undoing their merges in reverse order."""
        while self._rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._made.get(left, (-1, 0, 0))
            right_rank, right_prefix, _ = self._made.get(right, (-1, 0, 0))
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


class _PairCache:
    """Applies a function of two small integers elementwise to arrays, memoizing results in a fixed-size cache."""

    def __init__(self, function: Callable[[int, int], int]):
        self._function = function
        self._keys = np.full(1 << CACHE_BITS, -1)
        self._values = np.zeros(1 << CACHE_BITS, np.int32)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        slots = self._slots(keys)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = np.array(
                [self._function(*divmod(key, 1 << 32)) for key in new_keys.tolist()]
            )
            values[misses] = computed[inverse]
            target_slots, first_indices = np.unique(
                self._slots(new_keys), return_index=True
            )
            self._keys[target_slots], self._values[target_slots] = (
                new_keys[first_indices],
                computed[first_indices],
            )
        return values

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 64 - CACHE_BITS
        ).view(np.int64)


def _byte_symbols() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, the rest to code points from U+0100."""
    needs_remap = [byte == 32 or not chr(byte).isprintable() for byte in range(256)]
    return [
        chr(255 + offset if needs_remap[byte] else byte)
        for byte, offset in enumerate(accumulate(needs_remap))
    ]
