import math
import re
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roostcast.llm.mixing import (
    MixtureConfig,
    find_exponent,
    sample_mixture,
    resample_documents,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.tables import make_dataframe

TOKEN_COUNTS = np.array([90_000, 9_000, 900, 100])


def weights(exponent: float) -> np.ndarray:
    return TOKEN_COUNTS**exponent / (TOKEN_COUNTS**exponent).sum()


@pytest.fixture(scope="module")
def sources(spark):
    return make_dataframe(
        spark, "tokens BIGINT", [(tokens,) for tokens in TOKEN_COUNTS.tolist()]
    )


@pytest.fixture(scope="module")
def uneven(spark):
    rng = Random(1)
    source_names = ["hot"] * 700 + ["mild"] * 200 + [None] * 60 + [""] * 40
    return make_documents(
        spark,
        [
            (n, "w " * rng.randint(0, 30), None, source)
            for n, source in enumerate(source_names)
        ],
    )


@pytest.fixture(scope="module")
def drawn(uneven) -> pd.DataFrame:
    sampled_df = sample_mixture(uneven, MixtureConfig(docs_per_block=16))
    return (
        sampled_df.toPandas()
        .fillna({"source": "none"})
        .sort_values(["source", "start"])
    )


def test_exponent_meets_target_entropy(sources):
    source_weights = weights(
        find_exponent(sources, MixtureConfig(target_entropy=0.8, max_epochs=1000))
    )
    assert -(source_weights * np.log(source_weights)).sum() / math.log(
        len(TOKEN_COUNTS)
    ) == pytest.approx(0.8, abs=1e-6)


def test_max_epochs_takes_precedence_over_target_entropy(sources):
    epochs = (
        weights(find_exponent(sources, MixtureConfig(max_epochs=3)))
        * TOKEN_COUNTS.sum()
        / TOKEN_COUNTS
    )
    assert 2.9999 < epochs.max() <= 3


def test_exponent_is_one_when_target_entropy_is_already_met(sources):
    assert find_exponent(sources, MixtureConfig(target_entropy=0.1)) == 1


def test_each_source_fills_its_budget_epoch_by_epoch(drawn):
    doc_counts = {"hot": 700, "mild": 200, "none": 60, "": 40}
    for source, group in drawn.groupby("source"):
        assert abs(group.n_tokens.sum() - group.budget.iloc[0]) <= 16
        assert group.start.tolist() == [0, *group.n_tokens.cumsum()[:-1]]
        assert not group.duplicated(["doc_id", "epoch"]).any()
        assert set(group.groupby("epoch").size()[:-1]) <= {doc_counts[source]}
    assert drawn.groupby("source").weight.first().sum() == pytest.approx(1)
    assert drawn.progress.between(0, 1).all()
    assert (drawn.source == "hot").sum() < 700
    first_epoch, second_epoch = (
        drawn.doc_id[(drawn.source == "") & (drawn.epoch == epoch)].tolist()
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_sampling_uses_native_operators_and_is_independent_of_partitioning(
    uneven, drawn
):
    sampled_df = sample_mixture(
        uneven.repartition(5), MixtureConfig(docs_per_block=16)
    ).select("doc_id", "epoch", "start")
    assert_same_rows(sampled_df, drawn[sampled_df.columns].itertuples(index=False))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        sampled_df._jdf.queryExecution().simpleString(),
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_two_epochs_without_reweighting_return_each_row_twice(spark, rows):
    resampled_df = resample_documents(
        make_documents(spark, rows), MixtureConfig(target_entropy=0, budget_share=2)
    )
    assert_same_rows(resampled_df, make_documents(spark, rows * 2))


def test_custom_token_counts_are_clamped_to_at_least_one(spark):
    sampled_df = sample_mixture(
        make_documents(spark, [(n,) for n in (None, -3, 7)]), tokens=F.col("doc_id")
    )
    assert_same_rows(
        sampled_df.select("doc_id", "n_tokens"), [(None, 1), (-3, 1), (7, 7)]
    )


def test_source_with_budget_below_one_token_returns_no_rows(spark):
    assert (
        sample_mixture(
            make_documents(spark, [(1, "")]), MixtureConfig(budget_share=0.3)
        ).collect()
        == []
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="repetition limit"):
        MixtureConfig(budget_share=2, max_epochs=1)
