"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. The first stage drops null and empty texts, and the second drops duplicate rows.
Long texts are not truncated, extra columns pass through regardless of name, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roostcast.llm import exact_dedup, language, mixing, packing, simhash
from roostcast.llm.queries import read_documents
from roostcast.sources.folders import materialize

# Cap at one epoch so that upsampling does not reintroduce duplicates after deduplication.
MIXTURE = mixing.MixtureConfig(budget_share=0.8, max_epochs=1.0)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents and drop documents that match none of them.

    Null or empty texts and texts without letters are dropped. Rows with a null ``lang`` are excluded from
    fitting but are still filtered.
    """
    return language.filter_by_language(docs, language.fit_filters(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Keep the longest, breaking ties by smallest id.

    Null, empty and blank texts form one group, and identical rows are reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Texts without words, including nulls, form one cluster, and identical rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to 80% of the tokens, removing mostly from the largest sources.

    Null is treated as a separate source, a null or empty text counts as one token, and duplicate rows are kept
    or dropped together.
    """
    return mixing.resample_documents(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ids and sequence position, for ``packing.assemble_sequences``.

    A null or empty text yields only the end token, long texts are split into pieces, and duplicate rows are
    each packed.
    """
    return packing.pack_pieces(
        packing.tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
