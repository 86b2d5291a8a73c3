import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark import TaskContext

from roostcast.llm import exact_dedup
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.tables import make_dataframe


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups[re.sub("[ \t-\r]", "", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            rank == 0,
            sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("fan_in", [2, 3, 16])
def test_matches_brute_force_at_any_tree_depth(spark, fan_in):
    rng = Random(1)
    rows = [
        (n - 300, "".join(rng.choices("aAé \n\v\xa0", k=rng.randint(0, 6))))
        for n in range(1200)
    ]
    rows += [(1000 + n, "hot copy") for n in range(600)] + EDGE_CASE_ROWS
    assert_same_rows(
        exact_dedup.find_exact_duplicates(
            make_documents(spark, rows).repartition(7), fan_in
        ),
        reference_exact_dedup(rows),
    )


def test_equal_digests_merge_only_if_checksums_match(spark):
    # The digest collision is simulated, since no real one is known.
    keys = [bytes(32) + bytes([checksum]) * 16 for checksum in (0, 1, 0)]
    rows = [(key, 5, 9 - n, n, n) for n, key in enumerate(keys)]
    entries_df = make_dataframe(
        spark, "key BINARY, n_chars INT, doc_id BIGINT, row BIGINT, leaf INT", rows
    )
    assert_same_rows(
        exact_dedup.tree_merge_duplicates(entries_df, 2), [(keys[0], 7, 2, 2)]
    )


def test_keeps_one_row_per_group_despite_task_failures(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    docs = make_documents(spark, EDGE_CASE_ROWS).coalesce(2)
    deduped_df = exact_dedup.drop_exact_duplicates(
        docs.mapInArrow(fail_on_first_attempt, docs.schema)
    )
    assert_same_rows(
        deduped_df, make_documents(spark, [EDGE_CASE_ROWS[i] for i in (2, 3, 6, 7)])
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(make_documents(spark, [])).count() == 0
