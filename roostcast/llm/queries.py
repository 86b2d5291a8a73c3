"""Queries that run the operators with production settings on a directory's ``documents`` and ``labels`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roostcast.llm import (
    exact_dedup,
    language,
    licenses,
    mixing,
    packing,
    pii,
    simhash,
    token_counts,
    toxicity,
)
from roostcast.llm.pii_patterns import KINDS
from roostcast.llm.texts import text_or_empty
from roostcast.sources.inputs import table_path

TOKEN_LIMIT = 2048
HOLDOUT_PREDICATE = "coalesce(crc32(CAST(doc_id AS string)) % 3 = 1, false)"
# Phrases reported at every occurrence, regardless of which licence notice contains them.
BASE_PHRASES = (
    licenses.LicenseTemplate("cc-by", "[cc by]"),
    licenses.LicenseTemplate("gpl", "[general public license]"),
    licenses.LicenseTemplate("reserved", "[all rights reserved]"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the pattern matches, and all spans as kind:start:end."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_df = pii.detect_pii(read_documents(spark, data_dir))
    return pii_df.selectExpr(
        "*", "filter(spans, span -> span.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the ids out of training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    filters = language.fit_filters(docs.filter(f"NOT {HOLDOUT_PREDICATE}"))
    return language.identify_languages(docs, filters).selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces_df = packing.tokenize_into_pieces(read_documents(spark, data_dir))
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and the number of code points that fit the token limit."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", F.octet_length(text_or_empty()).alias("n_bytes")
    )
    prefix_tokens = F.col("prefix_tokens")
    return token_counts.prefix_counts(docs, keep=["doc_id", "n_bytes"]).select(
        "doc_id",
        F.col("n_bytes").cast("long"),
        token_counts.total_tokens(prefix_tokens).alias("n_tokens"),
        (token_counts.total_tokens(prefix_tokens) > TOKEN_LIMIT).alias("over_limit"),
        token_counts.longest_prefix_within(prefix_tokens, TOKEN_LIMIT).alias(
            "chars_within_limit"
        ),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, best match score and base phrase positions."""
    matches_df = licenses.scan_licenses(
        read_documents(spark, data_dir), BASE_PHRASES + licenses.TEMPLATES
    )
    return matches_df.selectExpr(
        "*", f"filter(matches, hit -> hit.template < {len(BASE_PHRASES)}) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0d) AS score",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate component."""
    components_df = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training schedule the same size as the corpus, downweighting large sources in favour of small ones."""
    return mixing.sample_mixture(read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


EXACT_COPIES_SQL = r"""
SELECT doc_id, first(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare FROM documents)
WINDOW best_first AS (PARTITION BY bare ORDER BY length(coalesce(text, '')) DESC, doc_id)
"""


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity from 0 (clean) to 2 (severe), training on the flags in ``labels``."""
    docs = read_documents(spark, data_dir)
    return toxicity.grade(
        docs,
        toxicity.fit_from_flags(
            docs, spark.read.parquet(table_path(data_dir, "labels"))
        ),
    )
