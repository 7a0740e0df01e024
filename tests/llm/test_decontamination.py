import numpy as np
import pyarrow as pa
import pytest

from arqueo.llm import decontamination
from arqueo.llm.decontamination import drop_contaminated, find_contamination
from arqueo.llm.duckdb_sql import BENCHMARK_OVERLAP_SQL
from arqueo.llm.queries import benchmark_overlap
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    alphanumeric_words,
    edge_case_texts,
    sort_rows,
    generate_text,
    table,
    collect_tuples,
)

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text(1, 30).split()
ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:17]).upper()),
    (9, "Repeated, row!"),
    (3, "a " * 25),
    (3, "a " * 25),
    (4, "école"),
    (5, " ... "),
    (6, None),
    (None, "without an"),
]
DOCUMENTS = edge_case_texts() + [
    (1, f"Before: {', '.join(QUESTION[4:20])}.\nAfter"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:12])),
    (4, "A " * 5000),
    (5, " ".join([*QUESTION[:10], "gap", *QUESTION[20:]])),
    (6, "école"),
    (7, "école ÉCOLE"),
]


def brute_force_contamination(text):
    words = alphanumeric_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, alphanumeric_words(item_text)) for item_id, item_text in ITEMS
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + ngram_size]) in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        [word for i, word in enumerate(words) if i not in hit_positions],
    )


@pytest.mark.parametrize("broadcast_text_bytes", [1 << 20, 150])
def test_contamination_matches_brute_force_with_single_or_multiple_broadcasts(
    spark, broadcast_text_bytes
):
    result_df = find_contamination(
        table(spark, DOCUMENTS),
        table(spark, ITEMS, ITEM_SCHEMA),
        10,
        broadcast_text_bytes,
    )
    rows = result_df.collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, row.item_ids, alphanumeric_words(row.text))
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in DOCUMENTS
    )
    by_id = {row.doc_id: row for row in rows}
    assert by_id[1].text == "Before: .\nAfter" and by_id[9001].text is None
    assert list(map(tuple, by_id[5].spans)) == [(0, 10), (11, 10)]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination.TokenizedTexts,
        "hashes",
        lambda tokenized: np.zeros(len(tokenized.starts), np.uint64),
    )
    index = decontamination._build_benchmark_index(
        pa.table({"item_id": ["1", "2"], "text": [b"a b c", b"b c d"]}), 2
    )
    empty_spans = pa.array(
        [[], []], pa.list_(pa.struct({"first_word": pa.int64(), "n_words": pa.int64()}))
    )
    assert decontamination._scan_chunk([b"x c d", b"c b"], empty_spans, *index).field(
        "item_ids"
    ).to_pylist() == [["2"], []]


def test_filter_drops_only_contaminated_rows(spark):
    documents_df = table(spark, DOCUMENTS)
    filtered_df = drop_contaminated(documents_df, table(spark, ITEMS, ITEM_SCHEMA))
    assert filtered_df.columns == documents_df.columns
    assert collect_tuples(filtered_df, "doc_id", "text") == sort_rows(
        row for row in DOCUMENTS if not brute_force_contamination(row[1])[1]
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(table(spark, []), table(spark, ITEMS, ITEM_SCHEMA)).count()
        == 0
    )
    assert drop_contaminated(
        table(spark, DOCUMENTS), table(spark, [], ITEM_SCHEMA)
    ).count() == len(DOCUMENTS)


def test_benchmark_overlap_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        benchmark_overlap(spark, data_dir), BENCHMARK_OVERLAP_SQL, data_dir
    )
