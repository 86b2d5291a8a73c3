"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from random import Random

import corpus_pipeline
from roostcast.sources.folders import materialize
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(1)
    base_text = generate_text(rng, 3000)
    rows = [
        *EDGE_CASE_ROWS,
        (7, "12345", "en", "web"),
        (8, base_text, "xx", "web"),
        (9, base_text + " kato", "xx", "web"),
    ]
    rows += [
        (100 + n, generate_text(rng, 600), "xx", "web" if n < 250 else None)
        for n in range(300)
    ]
    docs, ids_by_stage = make_documents(spark, rows), []
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, ""), name)
        ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_rows(docs.select("doc_id").orderBy("doc_id"))
            ]
        )

    clean_ids = list(range(100, 400))
    assert ids_by_stage[0] == [None, 4, 4, 5, 6, 8, 9, *clean_ids]
    assert ids_by_stage[1] == [None, 4, 6, 8, 9, *clean_ids]
    assert ids_by_stage[2] == [None, 4, 6, 8, *clean_ids]
    assert len(set(ids_by_stage[3])) == len(ids_by_stage[3])
    assert len(set(range(100, 350)) & set(ids_by_stage[3])) < 200 and set(
        range(350, 400)
    ) <= set(ids_by_stage[3])
    assert set(ids_by_stage[4]) == set(ids_by_stage[3])


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
