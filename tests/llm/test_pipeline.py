import pytest

from arqueo.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from arqueo.sources.files import Folder
from arqueo.sources.scratch import stage
from corpus_pipeline import STAGES, run
from tests.llm.corpus import edge_case_texts, generate_text, table

QUESTION = generate_text(500, 14)
FOOTER = "A line that two documents share"


def write_tables(spark, output_dir, document_rows):
    rows_by_table = {
        DOCUMENTS: document_rows,
        BENCHMARK: [(1, QUESTION)],
        LABELS: [(1, 1, 0), (2, None, None)],
    }
    for table_def, rows in rows_by_table.items():
        table(spark, rows, table_def.ddl, clashing=False).write.parquet(
            f"{output_dir}/{table_def.name}.parquet"
        )
    return str(output_dir)


def test_each_stage_applies_its_transform_and_preserves_clean_documents(
    spark, tmp_path
):
    texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(10)}
    texts |= {
        20: "12345",
        21: None,
        30: f"{generate_text(30, 50)}\n{FOOTER}",
        31: f"{FOOTER}\n{generate_text(31, 50)}",
    }
    texts |= {
        40: texts[4].replace(" ", "  "),
        50: f"{generate_text(50, 50)} {QUESTION.upper()}",
    }
    rows = [
        (doc_id, text, "aa", "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    input_dir = write_tables(spark, tmp_path, [])
    documents = table(spark, rows + rows[:1], DOCUMENTS.ddl)
    dropped_ids_by_stage = {}
    for stage_name, stage_fn in STAGES:
        documents = stage(stage_fn(spark, documents, input_dir))
        assert documents.columns == DOCUMENTS.schema.names + ["copy"] * (
            stage_name == "mixing"
        )
        output_rows = documents.collect()
        dropped_ids_by_stage[stage_name] = sorted(
            set(texts) - {row.doc_id for row in output_rows}
        )
        texts = {row.doc_id: row.text for row in output_rows}
    assert list(dropped_ids_by_stage.values()) == [[20, 21], [], [40], [50], []]
    assert (
        len(output_rows) == len(texts)
        and FOOTER in texts[30]
        and texts[31] == generate_text(31, 50)
    )
    assert all(row.n_chars == len(row.text) for row in output_rows)


@pytest.mark.parametrize(("number", "kept"), list(enumerate([8, 12, 8, 12, 8])))
def test_each_stage_handles_edge_case_rows(spark, tmp_path, number, kept):
    rows = [
        (doc_id, text, doc_id and "aa", None, None)
        for doc_id, text in edge_case_texts()
    ]
    result_df = STAGES[number][1](
        spark, table(spark, rows, DOCUMENTS.ddl), write_tables(spark, tmp_path, [])
    )
    assert len(result_df.collect()) == kept


def test_run_leaves_only_stage_outputs_in_checkpoint_dir(spark, data_dir):
    checkpoint_dir = Folder(spark, spark.conf.get("spark.checkpoint.dir"))
    initial_entries = checkpoint_dir.names()
    result_df = run(spark, data_dir)
    assert len(set(checkpoint_dir.names()) - set(initial_entries)) == len(STAGES)
    assert 0.8 < result_df.count() / DOCUMENTS.scan(spark, data_dir).count() < 1


def test_empty_input(spark, tmp_path):
    assert run(spark, write_tables(spark, tmp_path, [])).count() == 0
