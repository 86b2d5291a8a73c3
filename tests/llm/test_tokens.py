"""Test prefix token counts and token IDs against the tokenizer library. The fuzzed texts are synthetic."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roostcast.llm import token_counts
from roostcast.llm.tokenizer import WordTokenizer
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_numbered_documents

COMBINING_CHARS = [
    chr(code_point)
    for code_point in (0x301, 0x323, 0x338, 0x344, 0xB47, 0xB3E, 0x1100, 0x1161, 0x11A8)
]
TEXT_FRAGMENTS = [
    *"aestrlv''  \n\t1².!>İΣßé😀中\0\x1c\x85\xa0",
    *COMBINING_CHARS,
    "the",
    "ing",
    "</w>",
    "<|",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> WordTokenizer:
    return WordTokenizer()


@settings(max_examples=400, deadline=None, database=None)
@given(
    text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=12)
)
@example(text="We'll see: they're UNBELIEVABLY well-fed hens, aren't they?")
@example(text="ab" * 100)
def test_prefix_counts_and_ids_match_reference_tokenizer(tokenizer, encode, text):
    texts = pa.array([text, "", text])
    counts = [len(encode(text[:end])) for end in range(len(text) + 1)]
    assert tokenizer.prefix_counts(texts).to_pylist() == [counts, [0], counts]
    assert tokenizer.ids(texts).to_pylist() == [encode(text), [], encode(text)]


@pytest.mark.parametrize("unit", ["a", f"e{COMBINING_CHARS[0]}", "<|endoftext|>"])
def test_counts_tokens_in_very_long_word(tokenizer, encode, unit):
    text = unit * (30_000 // len(unit))
    assert tokenizer.prefix_counts(pa.array([text]))[0][-1].as_py() == len(encode(text))


def test_token_budget_truncation_and_prefix_count_lookup(spark, encode):
    text = "Unbelievable weathervanes 🐔 turn"
    prefix_tokens = F.col("prefix_tokens")
    budget = F.col("budget")
    prefix_counts = token_counts.prefix_counts(
        make_numbered_documents(spark, [text]), keep=["text"]
    )
    actual = prefix_counts.withColumn(
        "budget", F.explode(F.lit(list(range(40))))
    ).select(
        token_counts.truncate_to_token_budget(F.col("text"), prefix_tokens, budget),
        token_counts.tokens_in_prefix(prefix_tokens, budget),
    )
    prefixes = [text[:end] for end in range(len(text) + 1)]
    longest_prefixes = [
        [prefix for prefix in prefixes if len(encode(prefix)) <= limit][-1]
        for limit in range(40)
    ]
    assert collect_rows(actual) == [
        (longest_prefixes[limit], len(encode(text[:limit]))) for limit in range(40)
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_total_tokens_for_edge_case_rows(spark, encode, rows):
    prefix_counts = token_counts.prefix_counts(make_documents(spark, rows))
    totals = prefix_counts.select(
        "doc_id", token_counts.total_tokens(F.col("prefix_tokens"))
    )
    assert_same_rows(
        totals, [(doc_id, len(encode(text or ""))) for doc_id, text, *_ in rows]
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
