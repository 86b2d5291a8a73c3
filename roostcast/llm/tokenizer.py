"""A BPE tokenizer with end-of-word suffixes that computes token ids and prefix counts for batches of texts.

This kind of tokenizer discards whitespace, so words can be tokenized independently and each distinct word is
processed only once. Character normalisation and classification are delegated to the ``tokenizers`` library.
"""

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roostcast.llm.bpe import CLOSING, INNER, BpeTables, Window
from roostcast.llm.texts import (
    to_list_array,
    to_code_points,
    list_offsets,
    map_code_points,
    segment_sums,
    split_words,
)

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Pre-tokenizer regex that splits text into pieces: contractions, runs of letters, single digits and runs of symbols.
PIECE_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
SPACE, DIGIT, LETTER, SIGN, EXPANDS = range(5)
LONG_PIECE_LENGTH = 128
# Code points below this value never combine with the preceding character.
FIRST_COMBINING_MARK = 0x300
MEMORY_BYTES = 6 << 20
INT_LIST_TYPE = pa.list_(pa.int32())


class _WordTables(NamedTuple):
    """Byte-indexed BPE tables for a batch of words, with the word, character and piece boundaries."""

    lasts: np.ndarray
    counts: np.ndarray
    word_offsets: np.ndarray
    character_offsets: np.ndarray
    opens_piece: np.ndarray
    piece_starts: np.ndarray
    piece_ends: np.ndarray


class WordTokenizer:
    """BPE tokenizer loaded from ``path``, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file. Lookup tables are built lazily on first use, so broadcast the instance
    to build them only once per Python worker.
    """

    def __init__(self, path: str | None = None):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
        self._definition = path.read_text(encoding="utf-8")
        config = json.loads(self._definition)
        has_piece_pattern = json.dumps(PIECE_PATTERN) in json.dumps(
            config["pre_tokenizer"]
        )
        if not (has_piece_pattern and config["model"].get("end_of_word_suffix")):
            raise ValueError(f"{path} is not a BPE tokenizer with word ends")

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        words = split_words(texts)
        token_ids = self._remembered_ids(words.distinct).take(words.codes)
        return to_list_array(
            token_ids.flatten(), list_offsets(token_ids)[words.offsets]
        )

    def prefix_counts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token count of every code point prefix of each text, starting with the empty prefix."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        encoded = words.flatten().dictionary_encode()
        deltas = self._remembered_changes(encoded.dictionary).take(encoded.indices)
        offsets = list_offsets(deltas)[list_offsets(words)]
        totals = np.cumsum(deltas.flatten().to_numpy(), dtype=np.int32)
        return to_list_array(
            totals - np.repeat(totals[offsets[:-1]], np.diff(offsets)), offsets
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merges(self) -> BpeTables:
        return BpeTables(json.loads(self._definition)["model"])

    @cached_property
    def _specials(self) -> list[str]:
        return [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _characters(self) -> dict[str, list[tuple[str, int]]]:
        return {}

    @cached_property
    def _remembered_ids(self) -> "_WordMemory":
        return _WordMemory(
            lambda words: _interleave_by_mask(
                words, self._is_plain(words), self._plain_ids, self._other_ids
            )
        )

    @cached_property
    def _remembered_changes(self) -> "_WordMemory":
        def compute_fallback_deltas(words: pa.Array) -> pa.ListArray:
            return pa.array(
                [self._stepwise_changes(word) for word in words.to_pylist()],
                INT_LIST_TYPE,
            )

        return _WordMemory(
            lambda words: _interleave_by_mask(
                words,
                self._is_plain(words),
                self._plain_changes,
                compute_fallback_deltas,
            )
        )

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        """Flag words eligible for the fast path: pieces are short and no character affects how earlier ones parse."""
        code_points, breaks = to_code_points(words)
        kinds = map_code_points(code_points, self._kind, np.uint8)
        run_offsets = np.flatnonzero(np.diff(kinds, prepend=EXPANDS, append=EXPANDS))
        needs_fallback = kinds == EXPANDS
        needs_fallback[run_offsets[:-1][np.diff(run_offsets) > LONG_PIECE_LENGTH]] = (
            True
        )
        needs_lookbehind = pc.match_substring_regex(
            words, "|".join(map(re.escape, ["'", *self._specials]))
        )
        is_plain = (
            segment_sums(needs_fallback, breaks) == 0
        ) & ~needs_lookbehind.to_numpy(zero_copy_only=False)
        nfc_check_idx = np.flatnonzero(
            is_plain & (segment_sums(code_points >= FIRST_COMBINING_MARK, breaks) > 0)
        )
        is_plain[nfc_check_idx] = [
            unicodedata.is_normalized("NFC", word)
            for word in words.take(nfc_check_idx).to_pylist()
        ]
        return is_plain

    def _fill(self, words: pa.Array) -> _WordTables:
        code_points, breaks = to_code_points(words)
        kinds = map_code_points(code_points, self._kind, np.uint8)
        normalized = map_code_points(
            code_points, lambda character: ord(self._normalised(character)[0][0])
        )
        utf8_bytes = np.frombuffer(
            normalized.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        char_offsets = np.append(
            np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes)
        )
        opens_piece = (np.diff(kinds, prepend=EXPANDS) != 0) | (kinds == DIGIT)
        bounds = char_offsets[np.append(opens_piece, True)]
        non_space = kinds[opens_piece] != SPACE
        starts = bounds[:-1][non_space]
        ends = bounds[1:][non_space]
        return _WordTables(
            *self._merges.fill(utf8_bytes, starts, ends),
            breaks,
            char_offsets,
            opens_piece,
            starts,
            ends,
        )

    def _plain_changes(self, words: pa.Array) -> pa.ListArray:
        """Return the token count deltas for each word's leading space and then each of its characters."""
        tables = self._fill(words)
        counts = tables.counts[CLOSING][tables.character_offsets[1:] - 1]
        return to_list_array(
            counts - np.where(tables.opens_piece, 0, np.roll(counts, 1)),
            tables.word_offsets,
        )

    def _plain_ids(self, words: pa.Array) -> pa.ListArray:
        """Recover token ids by backtracking through the last-token table from the end of each piece."""
        tables = self._fill(words)
        token_by_end = np.full(tables.character_offsets[-1], -1, np.int32)
        pos = tables.piece_ends - 1
        starts = tables.piece_starts
        form = CLOSING
        while len(pos):
            token_by_end[pos] = tables.lasts[form][pos]
            pos = pos - self._merges.length[token_by_end[pos]]
            pos, starts, form = pos[pos >= starts], starts[pos >= starts], INNER
        ends = np.flatnonzero(token_by_end >= 0)
        return to_list_array(
            token_by_end[ends],
            np.searchsorted(ends, tables.character_offsets[tables.word_offsets]),
        )

    def _other_ids(self, words: pa.Array) -> pa.ListArray:
        encode = self._library.encode
        return pa.array(
            [encode(word, add_special_tokens=False).ids for word in words.to_pylist()],
            INT_LIST_TYPE,
        )

    def _stepwise_changes(self, word: str) -> list[int]:
        """Compute the same deltas as ``_plain_changes`` for an arbitrary word, one character at a time."""
        initial_state = Window(), SPACE, ""
        state = saved_state = initial_state
        deltas, cluster, prev_total = [0], "", 0
        for character in word:
            # A combining mark can alter the preceding characters, so reprocess its cluster from the start.
            if _starts_cluster(cluster, character):
                saved_state, cluster, prev_total = state, "", 0
            cluster += character
            *state, total = self._read(cluster, *saved_state)
            deltas.append(total - prev_total)
            prev_total = total
            for special_token in self._specials:
                if word.endswith(special_token, 0, len(deltas) - 1):
                    deltas[-1] += 1 - sum(deltas[-len(special_token) :])
                    state = initial_state
                    saved_state = initial_state
                    cluster = ""
                    prev_total = 0
        return deltas

    def _read(
        self, cluster: str, window: Window, kind: int, pending: str
    ) -> tuple[Window, int, str, int]:
        """Consume a cluster and return the updated state followed by the token count delta.

        ``kind`` is the current piece's character class and ``pending`` is an incomplete contraction.
        """
        delta = 0
        for character, char_kind in self._normalised(cluster):
            opens_piece = char_kind != kind or char_kind in (SPACE, DIGIT)
            fragment = character * (char_kind != SPACE)
            if pending + character in CONTRACTIONS:
                # Each pending character was already counted as a separate piece, and therefore as one token.
                opens_piece = True
                char_kind = SPACE
                fragment = pending + character
                delta = delta - len(pending)
            pending = (
                pending + character
                if pending == "'" and char_kind == LETTER
                else "'" * (opens_piece and character == "'")
            )
            window = Window() if opens_piece else window
            kind = char_kind
            delta -= window.closing_count
            for byte in fragment.encode():
                window = self._merges.extend(window, byte)
            delta += window.closing_count
        return window, kind, pending, delta

    def _kind(self, character: str) -> int:
        normalized = self._normalised(character)
        return normalized[0][1] if len(normalized) == 1 else EXPANDS

    def _normalised(self, cluster: str) -> list[tuple[str, int]]:
        """Return each normalised character with its class, inferred from how the pre-tokenizer splits it."""
        if (normalized := self._characters.get(cluster)) is None:
            pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
            normalized = []
            for character in self._library.normalizer.normalize_str(cluster):
                run_kind = LETTER if len(pre_tokenize("a" + character)) == 1 else SIGN
                normalized.append(
                    (
                        character,
                        (SPACE, run_kind, DIGIT)[len(pre_tokenize(character * 2))],
                    )
                )
            if len(cluster) == 1:
                self._characters[cluster] = normalized
        return normalized


class _WordMemory:
    """Cache of the integer lists that ``compute`` returns for each word, limited to roughly ``MEMORY_BYTES``."""

    def __init__(self, compute: Callable[[pa.Array], pa.ListArray]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = pa.array([], INT_LIST_TYPE)

    def __call__(self, distinct_words: pa.Array) -> pa.ListArray:
        distinct_words = distinct_words.cast(pa.string())
        input_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        return _interleave_by_mask(
            distinct_words,
            cache_idx >= 0,
            lambda _: self._values.take(cache_idx[cache_idx >= 0]),
            self._learn,
        )

    def _learn(self, words: pa.Array) -> pa.ListArray:
        values = self._compute(words)
        # Frequent words tend to appear early, so skipping inserts once the cache is full costs few hits.
        if self._words.nbytes + self._values.nbytes < MEMORY_BYTES:
            self._words, self._values = pa.concat_arrays(
                [self._words, words]
            ), pa.concat_arrays([self._values, values])
        return values


def _interleave_by_mask(
    words: pa.Array, mask: np.ndarray, if_true: Callable, if_false: Callable
) -> pa.ListArray:
    combined = pa.concat_arrays(
        [if_true(words.filter(mask)), if_false(words.filter(~mask))]
    )
    return combined.take(
        np.where(mask, mask.cumsum(), mask.sum() + (~mask).cumsum()) - 1
    )


def _starts_cluster(cluster: str, character: str) -> bool:
    if ord(character) < FIRST_COMBINING_MARK:
        return True
    if unicodedata.combining(unicodedata.normalize("NFD", character)[0]):
        return False
    normalized_separately = unicodedata.normalize(
        "NFC", cluster
    ) + unicodedata.normalize("NFC", character)
    return unicodedata.normalize("NFC", cluster + character) == normalized_separately
