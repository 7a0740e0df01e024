from collections import Counter

import numpy as np
import pytest

from arqueo.llm.domain_classifier import fit_domain_model
from arqueo.llm.mixing import MixtureTargets, resample_documents, plan_mixture
from arqueo.llm.queries import TRAINING_MIX, training_mix_plan
from tests.llm.corpus import (
    edge_case_texts,
    sort_rows,
    generate_text,
    whitespace_words,
    table,
)

SOURCED = "doc_id bigint, text string, source string"
LABELS = "doc_id bigint, domain string"
DOMAIN_KEYWORDS = {
    "law": "court statute appeal",
    "news": "minister reported today",
    "code": "return import class",
}
DOMAINS = ["news"] * 6 + ["law"] * 3 + ["code"]


def get_domain(doc_id):
    return DOMAINS[doc_id % len(DOMAINS)]


@pytest.fixture(scope="module")
def rows():
    sources = ["hot", "hot", "hot", "b", "c", "d", None]
    rows = [
        (
            i,
            f"{generate_text(i, 20 + i % 50)} {DOMAIN_KEYWORDS[get_domain(i)]}",
            sources[i % len(sources)],
        )
        for i in range(1500)
    ]
    rows += [(2000 + i, f"{generate_text(i, 40)} court return", "b") for i in range(30)]
    return rows + [
        (doc_id, text and text[:3000], "c") for doc_id, text in edge_case_texts()
    ]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return table(spark, rows, SOURCED)


@pytest.fixture(scope="module")
def model(spark, documents):
    labels = [(doc_id, get_domain(doc_id)) for doc_id in range(700)] + [
        (0, "news"),
        (None, "x"),
        (5, None),
        (-1, "y"),
    ]
    return fit_domain_model(
        documents, table(spark, labels, LABELS), examples_per_domain=100
    )


def expected_share(plan, weight_fn):
    return sum(row.rate * row.n_tokens * weight_fn(row) for row in plan) / sum(
        row.n_tokens for row in plan
    )


def test_expected_token_shares_match_targets(rows, documents, model, no_python):
    targets = MixtureTargets(
        {"law": 0.55, "code": 0.4, "unknown": 0.05},
        {None: 0.1},
        largest_source=0.3,
        size=0.8,
    )
    plan = plan_mixture(documents, model, targets).collect()
    assert sort_rows(row[:3] for row in plan) == sort_rows(
        (doc_id, source, len(whitespace_words(text))) for doc_id, text, source in rows
    )
    assert expected_share(plan, lambda row: 1) == pytest.approx(0.8, abs=2e-3)
    for domain, share in {"law": 0.55, "code": 0.4, "news": 0.05}.items():
        assert expected_share(
            plan, lambda row: row.posteriors[domain]
        ) == pytest.approx(0.8 * share, abs=2e-3)
    for source, share in {"hot": 0.3, None: 0.1}.items():
        assert expected_share(plan, lambda row: row.source == source) == pytest.approx(
            0.8 * share, abs=2e-3
        )
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in plan)
    assert all(row.rate == 0 for row in plan if not row.n_tokens)
    assert sum(row.n_copies for row in plan) == pytest.approx(
        sum(row.rate for row in plan), rel=0.05
    )
    held_out = [row for row in plan if row.doc_id in range(700, 1500)]
    assert np.mean([row.posteriors[get_domain(row.doc_id)] for row in held_out]) > 0.97


def test_infeasible_target_uses_max_sampling_rate(documents, model):
    plan = plan_mixture(
        documents, model, MixtureTargets({"code": 0.9}, highest_rate=2)
    ).collect()
    assert {row.rate for row in plan if row.posteriors["code"] > 0.9} == {2.0}


def test_resampling_matches_planned_copy_counts(
    documents, model, no_broadcasts, no_python
):
    targets = MixtureTargets({"code": 0.3, "news": 0.2})
    resampled_df = resample_documents(documents, model, targets)
    plan = plan_mixture(documents, model, targets).collect()
    assert resampled_df.columns == documents.columns
    expected = Counter(
        (row.doc_id, copy_index) for row in plan for copy_index in range(row.n_copies)
    )
    assert (
        Counter(map(tuple, resampled_df.select("doc_id", "copy").collect())) == expected
    )


def test_unlabeled_single_source_samples_each_nonempty_document_once(spark, no_python):
    documents = table(
        spark,
        [(1, generate_text(1, 60_000), "only"), (2, "b", "only"), (3, None, "only")],
        SOURCED,
    )
    empty_model = fit_domain_model(documents, table(spark, [], LABELS))
    assert sorted(
        row.doc_id
        for row in resample_documents(documents, empty_model, TRAINING_MIX).collect()
    ) == [1, 2]


def test_empty_input(spark, model):
    assert plan_mixture(table(spark, [], SOURCED), model, TRAINING_MIX).count() == 0


def test_query_approximates_training_mix_targets(spark, data_dir, no_python):
    plan = training_mix_plan(spark, data_dir).collect()
    for domain, share in TRAINING_MIX.domains.items():
        assert expected_share(plan, lambda row: row[f"p_{domain}"]) == pytest.approx(
            share, abs=0.02
        )
