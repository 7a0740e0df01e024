import random
import textwrap

import pytest

from arqueo.llm.license_scan import scan_licenses
from arqueo.llm.license_templates import PHRASES, LicenseTemplate
from arqueo.llm.queries import document_licenses
from arqueo.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    alphanumeric_words,
    edge_case_texts,
    sort_rows,
    table,
    collect_tuples,
)


def find_phrase_matches(text):
    words = alphanumeric_words(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_candidate_filters_preserve_all_matching_blocks(spark, no_python, containment):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(24)]

    def make_random_text(max_words):
        return " ".join(
            rng.choices(vocabulary, range(1, 25), k=rng.randint(1, max_words))
        )

    templates = [
        LicenseTemplate(f"t{i}", "all", make_random_text(14)) for i in range(20)
    ]
    rows = [(doc_id, [make_random_text(30) for _ in range(3)]) for doc_id in range(80)]
    expected = [
        (doc_id, block_index, template_index, score)
        for doc_id, blocks in rows
        for block_index, text in enumerate(blocks)
        for template_index, template_words in enumerate(
            set(template.text.split()) for template in templates
        )
        if (score := len(template_words & set(text.split())) / len(template_words))
        >= containment
    ]
    documents_df = table(
        spark, [(doc_id, ".\n".join(blocks)) for doc_id, blocks in rows]
    )
    matches_df = scan_licenses(documents_df, templates, {}, containment).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert expected and collect_tuples(
        matches_df, "doc_id", "block", "template", "containment"
    ) == sort_rows(expected)


def test_detects_license_notices_and_phrases(spark):
    reworded_notice = "Permission is granted, free of charge, to anyone obtaining a copy of this software and associated "
    reworded_notice += (
        "documentation files, to deal in the Software without restriction"
    )
    cases = [
        (textwrap.fill(reworded_notice, 40), ["mit"]),
        (
            "Licensed under CC BY-NC 4.0.\nAll rights reserved.",
            ["all-rights-reserved", "cc-by", "cc-by-nc"],
        ),
        ("See the GNU Lesser General Public License", ["lgpl"]),
        (
            "GNU general.\n\npublic_license cc cc by by MIT-LICENSE",
            ["cc-by", "gpl", "mit"],
        ),
        ("All is well.\nHer rights were reserved. Submit licenses, émit license", []),
    ]
    rows = [
        (doc_id, text) for doc_id, (text, _) in enumerate(cases)
    ] + edge_case_texts()
    results = scan_licenses(table(spark, rows)).collect()
    assert sort_rows(
        (row.doc_id, row.n_words, list(map(tuple, row.places))) for row in results
    ) == sort_rows(
        (doc_id, len(alphanumeric_words(text)), find_phrase_matches(text))
        for doc_id, text in rows
    )
    by_id = {row.doc_id: row for row in results}
    assert [by_id[doc_id].labels for doc_id in range(len(cases))] == [
        labels for _, labels in cases
    ]
    assert 0.8 <= by_id[0].score < 1 and all(
        (row.score > 0) == bool(row.labels) for row in results
    )


def test_handles_empty_inputs(spark):
    assert scan_licenses(table(spark, [])).count() == 0
    assert collect_tuples(
        scan_licenses(table(spark, [(1, "MIT License")]), [], {}), "n_words", "labels"
    ) == [(2, [])]


def test_document_licenses_matches_brute_force(spark, data_dir):
    texts = dict(DOCUMENTS.scan(spark, data_dir).select("doc_id", "text").collect())
    for row in document_licenses(spark, data_dir).collect():
        text = texts.pop(row.doc_id)
        matches = find_phrase_matches(text)
        starts = [start for start, _ in matches] or [None]
        labels = sorted({label for _, label in matches})
        assert row[1:6] == (
            len(alphanumeric_words(text)),
            len(matches),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
        assert "all-rights-reserved" in row.labels or "All rights reserved." not in text
    assert not texts
