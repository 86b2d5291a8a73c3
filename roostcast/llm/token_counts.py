"""Exact token counts for every prefix of a text, and column functions that query them.

The counts are computed by dynamic programming over prefixes (see ``bpe``). Once they are stored alongside the
text, totals, truncation and budget checks are array lookups in the JVM and need no further tokenization.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostcast.llm.texts import broadcast, map_texts
from roostcast.llm.tokenizer import WordTokenizer


def prefix_counts(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``prefix_tokens``, whose entry i is the token count of the first i code points.

    Each entry matches tokenizing that prefix on its own, without adding special tokens. A null or empty text
    yields ``[0]``; duplicate rows and null ids are preserved. Runtime is linear in the text length, except
    within a run of combining marks.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    tokenizer_bc = broadcast(docs.sparkSession, WordTokenizer(tokenizer_path))
    return map_texts(
        docs,
        lambda texts: [tokenizer_bc.value.prefix_counts(texts)],
        "prefix_tokens array<int>",
        keep,
    )


def total_tokens(prefix_tokens: Column) -> Column:
    return F.element_at(prefix_tokens, -1).cast("long")


def tokens_in_prefix(prefix_tokens: Column, prefix_length: Column | int) -> Column:
    """Return the token count of the first ``prefix_length`` code points, or of the whole text if it is shorter."""
    end = F.greatest(F.lit(0), F.least(F.lit(prefix_length), F.size(prefix_tokens) - 1))
    return F.get(prefix_tokens, end.cast("int")).cast("long")


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix within the token budget, or null for a negative budget.

    Counts are not monotonic, since completing a word can lower them, so this finds the last prefix that fits
    instead of stopping at the first one over budget.
    """
    reverse_position = F.array_position(
        F.reverse(F.transform(prefix_tokens, lambda count: count <= budget)), True
    )
    offset_from_end = F.when(total_tokens(prefix_tokens) <= budget, 1).when(
        F.lit(budget) >= 0, reverse_position
    )
    return (F.size(prefix_tokens) - offset_from_end).cast("long")


def truncate_to_token_budget(
    text: Column, prefix_tokens: Column, budget: Column | int
) -> Column:
    """Return the longest prefix of the text that has at most ``budget`` tokens."""
    return F.substring(
        text, F.lit(1), longest_prefix_within(prefix_tokens, budget).cast("int")
    )
