import random

import pytest

from arqueo.llm.duckdb_sql import DEDUPLICATED_LINES_SQL
from arqueo.llm.line_dedup import LineIndex, dedup_lines, drop_repeated_lines
from arqueo.llm.queries import deduplicated_lines
from tests.compare import assert_matches_sql
from tests.faults import inject_task_failures
from tests.llm.corpus import (
    ascii_lower,
    edge_case_texts,
    sort_rows,
    table,
    collect_tuples,
)


def dedup_lines_sequentially(rows):
    """Compute the expected line deduplication result by processing rows in input order."""
    first_doc_ids, results = {}, []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [ascii_lower(line).strip(" \t\n\v\f\r") for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def make_docs_with_shared_lines(count):
    rng = random.Random(1)
    line_pool = [f"shared line {i}" for i in range(40)]
    line_pool += [
        "Shared LINE 1\r",
        " \tshared line 2 ",
        "too short",
        "ten chars.",
        "😀" * 9,
        "É" * 10,
        "é" * 10,
        "",
    ]
    return [
        (doc_id, "\n".join(["in every document", *rng.choices(line_pool, k=4)]))
        for doc_id in range(count)
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_duplicate_line_is_kept_only_in_lowest_doc_id(spark, batches):
    rows = (
        make_docs_with_shared_lines(60)
        + edge_case_texts()
        + [(None, "in every document\nown"), (70, "shared line 3\n" * 20_000)]
    )
    expected = dedup_lines_sequentially(
        sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    )
    assert collect_tuples(
        dedup_lines(table(spark, rows[::-1]), batches=batches)
    ) == sort_rows(expected)


def test_drop_repeated_lines_preserves_rows_and_columns(spark, no_broadcasts):
    documents = table(
        spark,
        [(2, "a common line\nmine"), (1, "a common line\na common line"), (3, None)],
    )
    deduped_df = drop_repeated_lines(documents, batches=2)
    assert deduped_df.columns == documents.columns
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (1, "a common line\na common line"),
        (2, "mine"),
        (3, None),
    ]


def test_index_compacts_runs_and_handles_restarts_and_replayed_batches(spark, tmp_path):
    rows = make_docs_with_shared_lines(25)[::-1]
    expected = dedup_lines_sequentially(
        [row for start in range(0, 25, 5) for row in sorted(rows[start : start + 5])]
    )

    def dedup_and_check_batch(batch):
        index = LineIndex(spark, str(tmp_path / "it's an index"), fan_in=2, buckets=3)
        result_df = index.dedup(
            10 * batch, table(spark, rows[5 * batch : 5 * batch + 5])
        )
        assert collect_tuples(result_df) == sort_rows(
            expected[5 * batch : 5 * batch + 5]
        )
        return index

    *_, index = map(dedup_and_check_batch, [0, 1, 2, 3, 4, 2])
    assert [run[:3] for run in index.runs()] == [(0, 30, 2), (40, 40, 0)]
    assert not [
        catalog_table
        for catalog_table in spark.catalog.listTables()
        if catalog_table.name.startswith("line_run")
    ]
    with pytest.raises(ValueError, match="out of order"):
        index.dedup(15, table(spark, rows))


def test_stored_runs_are_sort_merge_joined_without_extra_shuffles(
    spark, tmp_path, monkeypatch
):
    index = LineIndex(spark, str(tmp_path), fan_in=4)
    plans = []
    original_write = LineIndex._write

    def record_plan_and_write(self, run, hashes):
        plans.append(hashes._jdf.queryExecution().executedPlan().toString())
        original_write(self, run, hashes)

    monkeypatch.setattr(LineIndex, "_write", record_plan_and_write)
    for batch in range(3):
        index.add(
            batch,
            spark.range(batch, 9).selectExpr("id AS high", "id AS low", "id AS owner"),
        )
    assert plans[2].count("SortMergeJoin") == 2 and plans[2].count("Exchange") == plans[
        0
    ].count("Exchange")


def test_task_failures_do_not_affect_result(spark):
    rows = make_docs_with_shared_lines(20)
    assert collect_tuples(
        dedup_lines(inject_task_failures(table(spark, rows, clashing=False)), batches=2)
    ) == sort_rows(dedup_lines_sequentially(rows))


def test_empty_input(spark):
    assert dedup_lines(table(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        deduplicated_lines(spark, data_dir), DEDUPLICATED_LINES_SQL, data_dir
    )
