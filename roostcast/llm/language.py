"""Language identification using one bit-sliced Bloom filter of character n-grams per language.

Each table slot stores one bit per language. ANDing the slots an n-gram hashes to gives a bitmask of all
languages that contain it, so the number of lookups does not depend on the number of languages.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roostcast.llm.letters import LetterRuns
from roostcast.llm.texts import (
    broadcast,
    map_batches,
    map_texts,
    lengths_to_offsets,
    segment_sums,
    slice_batches,
    split_words,
    make_text_udf,
    text_or_empty,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_ORDERS = (1, 2, 3, 4, 5)
NUM_HASHES = 3


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Per-language Bloom filters. ``table`` has one row of bytes per slot; bit i maps to ``languages[i]``."""

    languages: tuple[str, ...]
    table: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words = split_words(texts)
        counts = segment_sums(
            self._counts(words.distinct).take(words.codes, axis=0), words.offsets
        )
        hit_rates = counts[:, 1:] / np.maximum(counts[:, :1], 1)
        # Correct for false positives: each filter also matches this fraction of n-grams absent from its language.
        fp_rates = self.false_positive_rates
        scores = np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scores = np.column_stack(
            [np.where(has_letter[:, None], scores, -1), np.zeros(len(texts))]
        )
        return pa.array([*self.languages, UNDETERMINED]).take(
            scores.argmax(axis=1)
        ), scores.max(axis=1)

    def _counts(self, words: pa.Array) -> np.ndarray:
        """Return one row per word: its total n-gram count, followed by the hit count for each language."""
        runs = LetterRuns(words)
        counts = np.zeros((1 + len(self.languages), len(words)), np.int32)
        for word_indices, hashes in map(runs.ngrams, NGRAM_ORDERS):
            low, high = hashes.astype(np.uint32), (hashes >> 32).astype(np.uint32)
            probes = (
                self.table.take(low + n * high & len(self.table) - 1, axis=0)
                for n in range(NUM_HASHES)
            )
            masks = reduce(np.bitwise_and, probes)
            ngrams_per_word = np.bincount(word_indices, minlength=len(words))
            offsets = lengths_to_offsets(ngrams_per_word)
            counts[0] += ngrams_per_word
            for bit in range(len(self.languages)):
                counts[1 + bit] += np.diff(
                    lengths_to_offsets(_has_bit(masks, bit))[offsets]
                )
        return counts.T.copy()


def fit_filters(
    labelled_df: DataFrame,
    docs_per_language: int = 5000,
    slot_bits: int = 22,
    min_relative_rate: float = 0.25,
) -> LanguageBloomFilters:
    """Fit the filters on ``text`` and ``lang``, ignoring rows where either is null or the text is empty.

    Languages with more than ``docs_per_language`` documents are downsampled to about that many by text hash,
    and the sample is deduplicated. An n-gram is added to a language's filter only if its rate in that language
    is at least ``min_relative_rate`` times its highest rate in any language. This stops quotations and
    mislabelled documents from saturating the filters.
    """
    labelled_df = labelled_df.select(
        F.col("lang").cast("string"), text_or_empty()
    ).filter("lang IS NOT NULL AND text != ''")
    doc_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The filters hold at most {MAX_LANGUAGES} languages")
    languages = tuple(language for language, _ in doc_counts)
    table = np.zeros((1 << slot_bits, -(-len(languages) // 8)), np.uint8)
    if languages:
        lang_index = (
            F.array_position(F.lit(list(languages)), F.col("lang")).cast("int") - 1
        )
        bucket = F.pmod(
            F.xxhash64("text"),
            F.get(F.lit([count for _, count in doc_counts]), lang_index),
        )
        sample = (
            labelled_df.filter(bucket < docs_per_language)
            .select(lang_index.alias("language"), "text")
            .distinct()
        )
        slot, byte, bits = (
            _compute_filter_bytes(
                _select_typical_ngrams(sample, min_relative_rate), len(table)
            )
            .toArrow()
            .columns
        )
        table[slot.to_numpy(), byte.to_numpy()] = bits.to_numpy()
    fill_ratios = np.array(
        [_has_bit(table, bit).mean() for bit in range(len(languages))]
    )
    return LanguageBloomFilters(languages, table, fill_ratios**NUM_HASHES)


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Predict the language of each row, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the fraction of the text's n-grams found in that language, corrected for false positives.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if no language was fitted.
    Ties are broken by most training documents, then by language name. Duplicate rows and null ids are preserved.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    filters_bc = broadcast(docs.sparkSession, filters)
    return map_texts(
        docs,
        lambda texts: filters_bc.value.predict(texts),
        "lang_pred string, score double",
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageBloomFilters,
    languages: Sequence[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Keep rows in one of ``languages`` (default: all fitted languages). Preserves all columns; no shuffle."""
    filters_bc = broadcast(docs.sparkSession, filters)
    accepted = pa.array(
        sorted(
            set(filters.languages if languages is None else languages) - {UNDETERMINED}
        ),
        pa.string(),
    )

    def is_accepted(texts: pa.Array) -> pa.Array:
        language, score = filters_bc.value.predict(texts)
        return pc.and_(pc.is_in(language, accepted), pa.array(score >= min_score))

    return docs.filter(make_text_udf(is_accepted, "boolean")(F.col("text")))


def _has_bit(masks: np.ndarray, bit: int) -> np.ndarray:
    return (masks[:, bit // 8] & 1 << bit % 8) > 0


def _select_typical_ngrams(sample: DataFrame, min_relative_rate: float) -> DataFrame:
    partial_counts = map_batches(
        sample, _count_ngrams, "language int, gram long, uses double"
    )
    counts = partial_counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))
    totals = counts.groupBy("language").agg(F.sum("uses").alias("total"))
    rates = counts.join(F.broadcast(totals), "language").withColumn(
        "rate", F.expr("uses / total")
    )
    max_rate = F.max("rate").over(Window.partitionBy("gram"))
    return rates.withColumn(
        "typical", F.col("rate") >= min_relative_rate * max_rate
    ).filter("typical")


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for language in batch["language"].unique():
            words = split_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            counts = np.bincount(words.codes)
            for word_indices, hashes in map(
                LetterRuns(words.distinct).ngrams, NGRAM_ORDERS
            ):
                distinct, codes = np.unique(hashes.view(np.int64), return_inverse=True)
                columns = [
                    pa.repeat(language, len(distinct)),
                    distinct,
                    np.bincount(codes, counts[word_indices]).astype(float),
                ]
                yield pa.record_batch(columns, names=["language", "gram", "uses"])


def _compute_filter_bytes(ngrams: DataFrame, num_slots: int) -> DataFrame:
    """Return one row per non-zero byte of the filter table, so the row count is bounded by the table size."""
    probes = ", ".join(
        f"((gram & 4294967295) + {n} * shiftrightunsigned(gram, 32)) % {num_slots}"
        for n in range(NUM_HASHES)
    )
    bits = ngrams.selectExpr(
        f"explode(array({probes})) AS slot",
        "language div 8 AS byte",
        "language % 8 AS bit",
    )
    return bits.groupBy("slot", "byte").agg(F.expr("bit_or(shiftleft(1, bit))"))
