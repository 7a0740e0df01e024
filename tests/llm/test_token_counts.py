import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from arqueo.llm import token_counts
from arqueo.llm.queries import TOKENIZER_FILE, document_tokens
from arqueo.llm.tables import DOCUMENTS
from arqueo.llm.token_counts import count_tokens
from tests.llm.corpus import (
    edge_case_texts,
    sort_rows,
    generate_text,
    table,
    collect_tuples,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\r\n",
    "\t",
    "\x00",
    "a",
    "the",
    "<s>",
    "</s>",
    "<unk>",
    "😀",
    "é",
    "12",
    ");",
]


@pytest.fixture(scope="module")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def processor(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def cache(processor):
    return token_counts._TokenCountCache(processor.serialized_model_proto(), 20)


def expected_token_counts(processor, rows):
    return sort_rows(
        (doc_id, len((text or "").encode()), len(processor.encode(text or "")))
        for doc_id, text in rows
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_pre_token_counts_sum_to_full_text_token_count(processor, cache, texts):
    pre_tokens = token_counts._PreTokens([text.encode() for text in texts])
    counts = token_counts._count_tokens_per_text(
        pre_tokens, np.zeros(4, token_counts._SLOT_DTYPE), cache
    )
    assert counts.tolist() == [len(processor.encode(text)) for text in texts]


@pytest.mark.parametrize("table_bits", [3, 16])
def test_counts_are_independent_of_lookup_table_size(
    spark, model_path, processor, table_bits
):
    similar_pre_tokens = (
        "a a\x00 a\x00\x00 fifteen_letters fifteen_letters😀 fifteen_lettersZ  a   a "
        * 3
    )
    rows = [
        (doc_id, generate_text(doc_id, 80) + similar_pre_tokens + fragment)
        for doc_id, fragment in enumerate(TEXT_FRAGMENTS)
    ] + edge_case_texts()
    counts_df = count_tokens(
        table(spark, rows), model_path, table_bits, cache_entries=50
    )
    assert collect_tuples(counts_df) == expected_token_counts(processor, rows)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_frequent_pre_tokens_bypass_cache(spark, processor):
    model_proto = processor.serialized_model_proto()
    lookup_table = token_counts._build_pre_token_table(
        table(spark, [(1, "often seen often seen once")]), model_proto, 12, 10
    )
    token_cache = token_counts._TokenCountCache(model_proto, 10)
    token_counts._count_tokens_per_text(
        token_counts._PreTokens([b"seen often once"]), lookup_table, token_cache
    )
    assert list(token_cache._known) == [b" once"]


def test_empty_input(spark, model_path):
    assert count_tokens(table(spark, []), model_path).count() == 0


def test_query_matches_reference_tokenizer(spark, data_dir, processor):
    expected = expected_token_counts(
        processor, DOCUMENTS.scan(spark, data_dir).select("doc_id", "text").collect()
    )
    assert collect_tuples(document_tokens(spark, data_dir)) == [
        (*row, row[2] > 4096) for row in expected
    ]
