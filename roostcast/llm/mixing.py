"""Temperature-based source mixing, using only DataFrame functions.

A source's weight is its share of all tokens raised to an exponent, then normalized: 1 keeps the original
proportions and 0 weights all sources equally. The exponent is found by bisection. Each source then fills its
token budget from shuffled blocks of its documents, with a new permutation for each epoch.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostcast.llm.texts import WHITE_SPACE, doc_id, text_or_empty
from roostcast.operators.lookup import salted_lookup_join
from roostcast.operators.running import SUM, with_running_totals
from roostcast.sources.folders import materialize

BISECTION_PASSES = 4
HALVINGS_PER_PASS = 6
# A single task processes one row per block of a source. Past this limit, the block size grows instead of the count.
MAX_BLOCKS = 1 << 18


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``budget_share`` of the corpus's tokens under entropy and repetition constraints.

    Uses the largest exponent whose weights reach ``target_entropy``, a fraction of the entropy of uniform weights.
    If any source would then exceed ``max_epochs``, uses the smallest exponent that stays within that limit.
    Each source's documents are hashed into blocks of about ``docs_per_block``, each sorted by a single task.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget_share: float = 1.0
    docs_per_block: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("The target entropy is a share from 0 to 1")
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError(
                "The budget must be positive and within the repetition limit"
            )


def word_count() -> Column:
    """Return the default token count: the number of words plus one end-of-sequence token."""
    return F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+")) + 1


def sample_mixture(
    docs: DataFrame, config: MixtureConfig | None = None, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document copy, with its source's ``weight`` and ``budget`` and the ``exponent``.

    Each row has ``doc_id``, ``source``, ``n_tokens``, ``epoch`` and ``start``, its token offset within the source's
    sample. Sorting by ``progress`` (0 to 1) interleaves the sources by weight. A copy is included if its
    midpoint falls within the budget, so each source ends within half a document of its budget.

    A null source is treated as a separate source. Null ``tokens`` and values below 1 count as 1. Duplicate rows
    and null ids are treated as ordinary documents; rows that tie in a permutation keep their input order.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    config = config or MixtureConfig()
    n_tokens = F.greatest(word_count() if tokens is None else tokens, F.lit(1)).cast(
        "long"
    )
    doc_sizes = docs.select(
        doc_id(), F.col("source").cast("string"), n_tokens.alias("n_tokens")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("row", F.monotonically_increasing_id()), "sizes"
    )
    doc_sizes = doc_sizes.withColumn(
        "stream", F.expr("coalesce(concat('+', source), '')")
    )
    num_blocks = F.least(
        F.ceil(F.count("*") / config.docs_per_block), F.lit(MAX_BLOCKS)
    ).alias("blocks")
    sources = materialize(
        doc_sizes.groupBy("stream").agg(F.sum("n_tokens").alias("tokens"), num_blocks),
        "sources",
    )
    joined_df = salted_lookup_join(
        doc_sizes,
        compute_source_budgets(sources, config).filter("budget > 0"),
        ["stream"],
        "row",
        "inner",
    )

    seed = f"{config.seed}L"
    copies = joined_df.selectExpr(
        "*", "explode(sequence(0, int((budget - 1) div tokens))) AS epoch"
    ).selectExpr(
        "*",
        f"xxhash64({seed}, stream, epoch, pmod(xxhash64({seed}, doc_id), blocks)) AS block_turn",
        f"xxhash64({seed}, epoch, doc_id) AS turn",
    )
    order_cols = ["block_turn", "turn", "row"]
    running_totals = with_running_totals(
        copies, ["stream", "epoch"], order_cols, {"n_tokens": SUM}, chunk_width=1
    )
    candidates = running_totals.withColumn(
        "start", F.expr("epoch * tokens + running_n_tokens - n_tokens")
    )
    return candidates.filter("2 * start + n_tokens <= 2 * budget").selectExpr(
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "start",
        "(start + n_tokens / 2) / budget AS progress",
        "weight",
        "budget",
        "exponent",
    )


def resample_documents(
    docs: DataFrame, config: MixtureConfig | None = None
) -> DataFrame:
    """Return each document, with all columns, once per sampled epoch. Rows with the same id are sampled together."""
    sampled_ids = (
        sample_mixture(docs, config)
        .select(F.col("doc_id").alias("drawn_id"), "epoch")
        .distinct()
    )
    doc_structs = docs.select(F.struct("*").alias("doc"))
    return doc_structs.join(sampled_ids, F.expr("doc.doc_id <=> drawn_id")).select(
        "doc.*"
    )


def compute_source_budgets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``budget`` columns to a DataFrame of ``tokens`` totals per source."""
    exponent = find_exponent(sources, config)
    total_tokens, normalizer = sources.agg(
        F.sum("tokens"), F.sum(F.pow("tokens", exponent))
    ).first()
    weight = F.pow("tokens", exponent) / F.lit(normalizer)
    target_tokens = F.round(weight * config.budget_share * F.lit(total_tokens))
    budget = F.least(target_tokens, F.floor(F.col("tokens") * config.max_epochs)).cast(
        "long"
    )
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def find_exponent(sources: DataFrame, config: MixtureConfig) -> float:
    """Find the exponent by bisection, evaluating the midpoints of several steps in each pass over the sources.

    Entropy and repetition both decrease as the exponent increases, so an exponent is too low if and only if
    its entropy is above the target or its repetition exceeds the limit.
    """
    num_sources, total_tokens, min_tokens = sources.agg(
        F.count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    if num_sources < 2:
        return 1.0
    entropy = (
        F.ln("scale") - F.col("exponent") * F.col("moment") / F.col("scale")
    ) / math.log(num_sources)
    epochs = (
        F.pow(F.lit(min_tokens), F.col("exponent") - 1)
        * (config.budget_share * total_tokens)
        / F.col("scale")
    )
    too_low = (entropy >= config.target_entropy) | (epochs > config.max_epochs)
    low, width, grid_size = 0.0, 1.0, 1 << HALVINGS_PER_PASS
    for _ in range(BISECTION_PASSES):
        width /= grid_size
        candidates = sources.select(
            "tokens",
            F.explode(F.lit([low + n * width for n in range(grid_size)])).alias(
                "exponent"
            ),
        )
        sums = candidates.groupBy("exponent").agg(
            F.expr("sum(pow(tokens, exponent)) AS scale"),
            F.expr("sum(pow(tokens, exponent) * ln(tokens)) AS moment"),
        )
        low = (
            sums.filter(too_low)
            .agg(F.coalesce(F.max("exponent"), F.lit(low)))
            .first()[0]
        )
    return low + width
