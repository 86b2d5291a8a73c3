"""Build the skip-chain CRF graph for PII detection: candidate tokens, their features, and their edges.

Chain edges connect adjacent tokens. Skip edges connect identical or similar tokens within a text. Each token
links only to the mention with the best context, so the edge count stays linear however often a word repeats.
Features are shapes, separators and cue words, never the tokens themselves, so a model generalises to unseen names.
"""

from collections.abc import Sequence
from enum import IntEnum
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roostcast.llm.crf import Graph
from roostcast.llm.texts import (
    SpanHasher,
    to_code_points,
    lengths_to_offsets,
    map_code_points,
    find_true_runs,
    mix64,
)

Shape = IntEnum(
    "Shape",
    "LOWER CAPITAL INITIAL UPPER SHORT_NUMBER LONG_NUMBER MIXED LONG_MIXED",
    start=0,
)
Gap = IntEnum("Gap", "OTHER SPACE DOT DASH STOP COLON AT", start=0)
Cue = IntEnum(
    "Cue", "NONE TITLE GREETING NAME SECRET ACCOUNT PHONE LINK COMMON", start=0
)
Place = IntEnum("Place", "FREE IN_PATTERN IN_MAILBOX", start=0)
Edge = IntEnum(
    "Edge", "WORDS ODD_WORDS NUMBERS SPACED JOINED SAME SIMILAR REPEAT", start=0
)
WORD_SHAPES = (Shape.LOWER, Shape.CAPITAL, Shape.UPPER)
NAME_SHAPES = (Shape.CAPITAL, Shape.INITIAL, Shape.UPPER)
NUMBER_SHAPES = (Shape.SHORT_NUMBER, Shape.LONG_NUMBER)

# Words that signal PII, linking words allowed between a cue and its value, and capitalised words that are not names.
CUE_WORDS = {
    Cue.TITLE: "mr mrs ms miss dr prof herr frau monsieur madame mme mlle señor señora sra",
    Cue.GREETING: "dear hello lieber liebe bonjour estimado estimada",
    Cue.NAME: "name author signed contact patient customer",
    Cue.SECRET: "password passwd pwd passphrase secret token key apikey passwort contraseña",
    Cue.ACCOUNT: "account iban ssn passport konto compte cuenta",
    Cue.PHONE: "phone telephone mobile fax call telefon téléphone teléfono",
    Cue.LINK: "is ist est number no nr",
    Cue.COMMON: "the this that it we you he she they and in on all sir madam team world there please",
}
STEM_LENGTH = 5
LONG_TOKEN_LENGTH = 12
# The attributes crossed in each feature slot. The length of each attribute is its cardinality.
FEATURE_SLOTS = (
    (Shape, Place),
    (Shape, Cue),
    (Shape, Cue, Gap),
    (Shape, Cue, range(2)),
    (Shape, Edge),
)
SLOT_SIZES = [tuple(map(len, slot)) for slot in FEATURE_SLOTS]
SLOT_OFFSETS = lengths_to_offsets(np.array([prod(sizes) for sizes in SLOT_SIZES]))
NUM_FEATURES = int(SLOT_OFFSETS[-1])


class Tokens(NamedTuple):
    """Alphanumeric tokens in columnar form, with one array per attribute.

    ``word`` and ``stem`` are hashes. ``cue`` is the token's own cue type and ``announced`` is the preceding cue.
    ``linked`` is true if a linking word such as "is" separates the token from that cue. ``follows`` is true if
    the token can belong to the same span as the previous token.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    stem: np.ndarray
    shape: np.ndarray
    gap: np.ndarray
    place: np.ndarray
    cue: np.ndarray
    announced: np.ndarray
    linked: np.ndarray
    follows: np.ndarray


def build_skip_chain_graph(
    texts: pa.Array, known_spans: Sequence[Sequence[tuple]]
) -> tuple[Graph, Tokens]:
    """Return the graph and its nodes for a batch of texts, given each text's (kind, start, end) ``known_spans``."""
    nodes = _extract_candidate_tokens(texts, known_spans)
    has_context = _has_context(nodes)
    skip_target, skip_kind = _build_skip_edges(nodes, has_context)
    chain_kind = _classify_chain_edges(
        nodes, has_context | np.isin(skip_kind, [Edge.SAME, Edge.SIMILAR])
    )
    chain_idx = np.flatnonzero(nodes.follows)
    skip_idx = np.flatnonzero(skip_target >= 0)
    slots = (
        [nodes.place],
        [nodes.cue],
        [nodes.announced, nodes.gap],
        [nodes.announced, nodes.linked],
        [skip_kind],
    )
    features = [
        np.ravel_multi_index([nodes.shape, *slot], sizes)
        for slot, sizes in zip(slots, SLOT_SIZES, strict=True)
    ]
    graph = Graph(
        np.array(features) + SLOT_OFFSETS[:-1, None],
        np.append(chain_idx - 1, skip_target[skip_idx]),
        np.append(chain_idx, skip_idx),
        np.append(chain_kind[chain_idx], skip_kind[skip_idx]),
        np.append(
            np.ones(len(chain_idx)),
            1 / np.bincount(skip_target[skip_idx])[skip_target[skip_idx]],
        ).astype(np.float32),
    )
    return graph, nodes


def find_covering_spans(
    spans: Sequence[Sequence[tuple]], text_idx: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the index of a span covering each position, or -1 if none does. Spans are indexed across all texts."""
    bounds = [
        ((row << 32) + start, (row << 32) + end)
        for row, row_spans in enumerate(spans)
        for _, start, end in row_spans
    ]
    span_ids = np.full(len(text_idx), -1)
    for span_id, (lo, hi) in enumerate(
        np.searchsorted((text_idx << 32) + positions, np.reshape(bounds, (-1, 2)))
    ):
        span_ids[lo:hi] = span_id
    return span_ids


def _extract_candidate_tokens(
    texts: pa.Array, known_spans: Sequence[Sequence[tuple]]
) -> Tokens:
    """Return candidate PII tokens. Lowercase words qualify only after a cue or in a ``first.last`` email address."""
    code_points, breaks = to_code_points(texts)
    normalized = map_code_points(code_points, _normalize_character)
    abs_start, abs_end = find_true_runs(normalized > 0)
    text_idx = np.searchsorted(breaks, abs_start) - 1
    start = abs_start - breaks[text_idx] - 1
    end = abs_end - breaks[text_idx] - 1
    hasher = SpanHasher(normalized)
    shape = _classify_shapes(code_points, abs_start, abs_end)
    word_hash = hasher(abs_start, abs_end)
    stem_hash = np.where(
        np.isin(shape, WORD_SHAPES),
        hasher(abs_start, np.minimum(abs_start + STEM_LENGTH, abs_end)),
        word_hash,
    )
    gap = np.where(
        np.diff(text_idx, prepend=-1) == 0,
        _classify_gaps(code_points, abs_start, abs_end),
        Gap.OTHER,
    )
    membership = _classify_pattern_membership(
        find_covering_spans(known_spans, text_idx, start) >= 0, shape, gap
    )
    cue = _classify_cues(word_hash, shape)
    prev_cue, linked = _propagate_cues(cue, gap)

    is_node = (
        (shape != Shape.LOWER)
        | (prev_cue != Cue.NONE)
        | (membership == Place.IN_MAILBOX)
    )
    is_adjacent = np.isin(gap, [Gap.SPACE, Gap.DOT, Gap.DASH]) | (gap == Gap.STOP) & (
        _lag(shape) == Shape.INITIAL
    )
    is_repeat = (word_hash == _lag(word_hash)) & ~np.isin(shape, NUMBER_SHAPES)
    follows = is_adjacent & _lag(is_node) & ~is_repeat
    tokens = Tokens(
        text_idx,
        start,
        end,
        word_hash,
        stem_hash,
        shape,
        gap,
        membership,
        cue,
        prev_cue,
        linked,
        follows,
    )
    return Tokens(*(column[is_node] for column in tokens))


def _normalize_character(character: str) -> int:
    return ord(character.lower()[0]) if character.isalnum() else 0


def _lag(values: np.ndarray) -> np.ndarray:
    """Return the previous token's value for each token, or zero for the first."""
    return np.append(np.zeros(1, values.dtype), values)[:-1]


def _classify_shapes(
    code_points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    digit_idx = np.flatnonzero(map_code_points(code_points, str.isdigit, bool))
    num_digits = np.searchsorted(digit_idx, end) - np.searchsorted(digit_idx, start)
    length = end - start
    is_upper = map_code_points(code_points, str.isupper, bool)
    rules = {
        Shape.SHORT_NUMBER: (num_digits == length) & (length < 6),
        Shape.LONG_NUMBER: num_digits == length,
        Shape.LONG_MIXED: (num_digits > 0) & (length >= LONG_TOKEN_LENGTH),
        Shape.MIXED: num_digits > 0,
        Shape.INITIAL: is_upper[start] & (length == 1),
        Shape.UPPER: is_upper[start] & is_upper[end - 1],
        Shape.CAPITAL: is_upper[start],
    }
    return np.select(list(rules.values()), list(rules), Shape.LOWER)


def _classify_gaps(
    code_points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Classify the separator between each token and the previous one."""
    prev_end = _lag(end)
    width = start - prev_end
    first = code_points[prev_end]
    second = code_points[prev_end + 1]
    is_assignment = np.isin(first, [*b":="]) | (first == ord(" ")) & np.isin(
        second, [*b":="]
    )
    rules = {
        Gap.COLON: (is_assignment | (first == ord('"')) & (second == ord(":")))
        & (width <= 4),
        Gap.SPACE: (width == 1) & (first == ord(" "))
        | (width == 2) & (first == ord(")")) & (second == ord(" ")),
        Gap.DOT: (width == 1) & np.isin(first, [*b"._"]),
        Gap.DASH: (width == 1) & (first == ord("-")),
        Gap.AT: (width == 1) & (first == ord("@")),
        Gap.STOP: (width == 2) & (first == ord(".")) & (second == ord(" ")),
    }
    return np.select(list(rules.values()), list(rules), Gap.OTHER)


def _classify_cues(word_hash: np.ndarray, shape: np.ndarray) -> np.ndarray:
    code_points, breaks = to_code_points(pa.array(CUE_WORDS.values()))
    start, end = find_true_runs(map_code_points(code_points, _normalize_character) > 0)
    cue_hashes = SpanHasher(code_points)(start, end)
    kinds = np.array(list(CUE_WORDS))[np.searchsorted(breaks, start) - 1]
    order = np.argsort(cue_hashes)
    candidate_idx = order[
        np.searchsorted(cue_hashes[order], word_hash) % len(cue_hashes)
    ]
    cue = np.where(
        cue_hashes[candidate_idx] == word_hash, kinds[candidate_idx], Cue.NONE
    )
    return np.where((cue == Cue.TITLE) & (shape == Shape.LOWER), Cue.NONE, cue)


def _classify_pattern_membership(
    in_pattern: np.ndarray, shape: np.ndarray, gap: np.ndarray
) -> np.ndarray:
    """Classify each token as unmatched, inside a pattern match, or inside a ``first.last`` email local part."""
    is_word = in_pattern & np.isin(shape, [Shape.LOWER, Shape.CAPITAL])
    is_last_name = (
        is_word & _lag(is_word) & (gap == Gap.DOT) & (np.roll(gap, -1) == Gap.AT)
    )
    return np.where(
        is_last_name | np.roll(is_last_name, -1),
        Place.IN_MAILBOX,
        in_pattern * Place.IN_PATTERN,
    )


def _propagate_cues(cue: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Propagate each cue to the next token, passing through up to two linking words."""
    prev_cue = np.where(gap != Gap.OTHER, _lag(cue), Cue.NONE)
    linked = prev_cue == Cue.LINK
    for _ in range(2):
        prev_cue = np.where(linked, _lag(prev_cue), prev_cue)
    prev_cue[prev_cue >= Cue.LINK] = Cue.NONE
    return prev_cue, linked & (prev_cue != Cue.NONE)


def _has_context(nodes: Tokens) -> np.ndarray:
    """Flag the preferred skip-edge targets: cued tokens, the rest of their phrase, and names in email addresses."""
    is_assignment = nodes.linked | (nodes.gap == Gap.COLON)
    same_sentence = (nodes.gap != Gap.STOP) | (nodes.announced == Cue.TITLE)
    is_cued = (nodes.announced != Cue.NONE) & (
        is_assignment | same_sentence & (nodes.shape != Shape.LOWER)
    )
    phrase_id = np.cumsum(~nodes.follows)
    return (phrase_id == np.maximum.accumulate(phrase_id * is_cued)) | (
        nodes.place == Place.IN_MAILBOX
    )


def _classify_chain_edges(nodes: Tokens, has_context: np.ndarray) -> np.ndarray:
    """Classify the edge from each node to the previous one. ``has_context`` includes context from skip edges."""
    is_name = np.isin(nodes.shape, NAME_SHAPES)
    rules = {
        Edge.WORDS: is_name & _lag(is_name) & has_context & _lag(has_context),
        Edge.ODD_WORDS: is_name & _lag(is_name),
        Edge.NUMBERS: np.isin(nodes.shape, NUMBER_SHAPES)
        & ~_lag(np.isin(nodes.shape, WORD_SHAPES)),
        Edge.SPACED: nodes.gap == Gap.SPACE,
    }
    return np.select(list(rules.values()), list(rules), Edge.JOINED)


def _build_skip_edges(
    nodes: Tokens, has_context: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's skip-edge target (-1 if it has none) and the edge kind."""
    node_idx = np.arange(len(nodes.text))
    length = nodes.end - nodes.start
    eligible = (
        (length > 2) & (nodes.cue == Cue.NONE) & (nodes.place != Place.IN_PATTERN)
    )

    def find_best_mention(key: np.ndarray) -> np.ndarray:
        order = np.append(
            np.flatnonzero(eligible & has_context),
            np.flatnonzero(eligible & ~has_context),
        )
        group_key = key[order] ^ mix64(nodes.text[order].astype(np.uint64))
        _, first_idx, group_idx = np.unique(
            group_key, return_index=True, return_inverse=True
        )
        best_idx = node_idx.copy()
        best_idx[order] = order[first_idx][group_idx]
        return best_idx

    word_match = find_best_mention(nodes.word)
    stem_match = find_best_mention(nodes.stem)
    cases = [
        (word_match != node_idx) & has_context[word_match],
        ~has_context
        & has_context[stem_match]
        & (abs(length - length[stem_match]) <= 2),
        word_match != node_idx,
    ]
    return np.select(cases, [word_match, stem_match, word_match], -1), np.select(
        cases, [Edge.SAME, Edge.SIMILAR, Edge.REPEAT], 0
    )
