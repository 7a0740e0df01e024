from zlib import crc32

import numpy as np
import pytest

from arqueo.llm import language_id
from arqueo.llm.frames import sample_per_label
from arqueo.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from arqueo.llm.queries import document_languages, train_language_model
from arqueo.llm.tables import DOCUMENTS
from tests.llm.corpus import edge_case_texts, generate_text, table, collect_tuples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": "ba de ki lo mu na",
    "bb": "ab ed ik ol um an",
    "cc": "жа ди ко ле му ня",
}


def said(language, seed, num_words=40):
    return generate_text(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, said(language, doc_id), language)
        for doc_id, language in enumerate(list(SYLLABLES) * 30)
    ]
    rows += [
        rows[0],
        (100, None, "dd"),
        (101, "123", "dd"),
        (102, "unlabelled", None),
        (None, "nameless", "ee"),
    ]
    return fit_language_model(table(spark, rows, LABELLED_SCHEMA), landmarks=24)


def test_predicts_trained_language_or_undetermined_for_every_row(spark, model):
    rows = [
        (1, said("aa", 501).upper()),
        (2, said("bb", 502, 8)),
        (3, said("cc", 503)),
        (4, "12 + 3 = 15 😀"),
    ]
    rows.append((5, f"{said('aa', 504, 3000)} {said('bb', 505, 9000)}"))
    predictions = identify_languages(
        table(spark, rows + edge_case_texts()), model
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert model.languages == tuple(SYLLABLES) and len(predictions) == len(
        rows + edge_case_texts()
    )
    assert [by_id[doc_id].lang_pred for doc_id in (1, 2, 3, 5)] == [
        "aa",
        "bb",
        "cc",
        "bb",
    ]
    assert {by_id[doc_id][1:] for doc_id in (4, 9001, 9002, 9003)} == {("und", 0.0)}
    assert all(0 <= row.score <= 1 for row in predictions) and by_id[1].score > 0.9


def test_kernel_measures_normalized_ngram_overlap():
    texts = language_id._normalize_chunk([b"The cat sat", b"the hat, the hat"])
    ngram_sets = [
        {
            text[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) - n + 1)
        }
        for text in texts
    ]
    [(_, scales, presence)] = language_id._presence_batches(texts)
    kernel = language_id._project_texts(texts, (presence * scales).T)
    expected = len(ngram_sets[0] & ngram_sets[1]) / np.sqrt(
        len(ngram_sets[0]) * len(ngram_sets[1])
    )
    assert kernel == pytest.approx(np.array([[1, expected], [expected, 1]]), abs=1e-5)


def test_filter_drops_unknown_scripts_and_fills_null_language(spark, model):
    rows = [
        (1, said("aa", 1), None),
        (2, said("bb", 2), "given"),
        (3, "漢字の文章です" * 9, "ja"),
        (4, None, "aa"),
    ]
    documents_df = table(spark, rows, LABELLED_SCHEMA)
    filtered_df = filter_by_language_score(documents_df, model, lowest_score=0.6)
    assert filtered_df.columns == documents_df.columns and collect_tuples(
        filtered_df, "doc_id", "lang"
    ) == [(1, "aa"), (2, "given")]


def test_filter_keeps_all_texts_with_letters_in_unlabelled_corpus(spark):
    rows = [
        (1, said("aa", 1), None),
        (2, said("cc", 2), None),
        (3, "12 + 3", None),
        (4, None, None),
    ]
    documents_df = table(spark, rows, LABELLED_SCHEMA)
    filtered_df = filter_by_language_score(
        documents_df, fit_language_model(documents_df)
    )
    assert filtered_df.columns == documents_df.columns and collect_tuples(
        filtered_df, "doc_id", "lang"
    ) == [(1, None), (2, None)]


def test_training_excludes_held_out_documents(spark):
    rows = [
        (
            doc_id,
            said("aa", doc_id),
            "secret" if crc32(b"%d" % doc_id) % 4 == 2 else "aa",
        )
        for doc_id in range(20)
    ]
    assert train_language_model(table(spark, rows, LABELLED_SCHEMA)).languages == (
        "aa",
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id < 4, 'rare', 'common') AS label"
    )
    first_sample, second_sample = (
        collect_tuples(sample_per_label(df.drop("label"), df.repartition(n), 10))
        for n in (1, 5)
    )
    assert (
        first_sample == second_sample
        and sorted(label for _, label, _ in first_sample)
        == ["common"] * 10 + ["rare"] * 4
    )


def test_handles_empty_inputs(spark, model):
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert collect_tuples(
        identify_languages(table(spark, [(1, "text")]), empty_model)
    ) == [(1, "und", 0.0)]
    assert identify_languages(table(spark, []), model).count() == 0


def test_held_out_accuracy(spark, data_dir):
    rows = (
        document_languages(spark, data_dir)
        .join(DOCUMENTS.scan(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
