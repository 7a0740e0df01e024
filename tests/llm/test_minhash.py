import pytest
from pyspark.sql.functions import col

from arqueo.llm import minhash
from arqueo.llm.minhash import (
    MinHash,
    cluster_near_duplicates,
    estimate_jaccard,
    signature_to_hex,
)
from tests.llm.corpus import (
    edge_case_texts,
    sort_rows,
    generate_text,
    perturb_text,
    brute_force_component_ids,
    whitespace_words,
    table,
    collect_tuples,
)


def get_shingles(text):
    words = whitespace_words(text)
    return frozenset(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def test_minhash_estimate_approximates_exact_jaccard(spark):
    text, hasher = generate_text(1, 400), MinHash()
    pairs = [
        (text, perturb_text(text, 1, num_edits)) for num_edits in (0, 4, 20, 60, 400)
    ]
    pairs += [
        (text, text.upper().replace(" ", "\n ")),
        (None, " "),
        ("a b", "a b"),
        ("a b", "b a"),
        ("a", "a\x00"),
    ]
    pairs += [(text, other) for _, other in edge_case_texts()]
    left = hasher.signature("a")
    right = hasher.signature("b")
    columns = (
        estimate_jaccard(left, right),
        hasher.jaccard(col("a"), col("b")),
        left,
        signature_to_hex(left),
    )
    rows = (
        table(spark, pairs, "a string, b string").select("a", "b", *columns).collect()
    )
    for a, b, estimate, exact, signature, signature_hex in rows:
        assert exact == jaccard(get_shingles(a), get_shingles(b))
        assert estimate == (
            exact if exact in (0, 1) else pytest.approx(exact, abs=0.15)
        )
        assert (
            signature_hex == "".join(f"{value & 0xFFFFFFFF:08x}" for value in signature)
            and len(signature) == 120
        )
    assert len({row[-1] for row in rows if row.a == text}) == 1


def test_clusters_match_brute_force(spark, no_broadcasts):
    original = generate_text(1, 200)
    shared_prefix = generate_text(2, 100)
    edit_chain = [generate_text(3, 200)]
    for i in range(12):
        edit_chain.append(perturb_text(edit_chain[-1], 1000 + i, 3))
    texts = (
        [perturb_text(original, i, 2 + i % 3) for i in range(60)]
        + edit_chain
        + [original.upper()] * 2
    )
    texts += [
        f"{shared_prefix} {generate_text(100 + i, 3 * i)}" for i in range(3, 40)
    ] + [generate_text(4, 30)] * 50
    texts += [
        generate_text(5, 44),
        generate_text(5, 54),
        generate_text(6, 43),
        generate_text(6, 54),
    ]
    rows = list(enumerate(texts)) + edge_case_texts()
    shingle_sets = [get_shingles(text) for _, text in rows]
    expected = brute_force_component_ids(
        rows, shingle_sets, lambda left, right: jaccard(left, right) >= 0.8
    )
    assert collect_tuples(cluster_near_duplicates(table(spark, rows))) == sort_rows(
        zip((doc_id for doc_id, _ in rows), expected)
    )


def test_large_buckets_avoid_all_pairs_verification(spark, monkeypatch):
    verified_pair_counts = []
    original_link = minhash._PairVerifier.link

    def count_pairs_and_link(self, pairs):
        verified_pair_counts.append(pairs.count())
        original_link(self, pairs)

    monkeypatch.setattr(minhash._PairVerifier, "link", count_pairs_and_link)
    texts = [perturb_text(generate_text(1, 200), i, 1) for i in range(300)]
    texts += [
        f"{generate_text(2, 100)} {generate_text(100 + i, 30)}" for i in range(300)
    ]
    assert (
        cluster_near_duplicates(table(spark, enumerate(texts)))
        .select("class_id")
        .distinct()
        .count()
        == 301
    )
    assert sum(verified_pair_counts) <= 2 * len(texts)


def test_empty_input(spark):
    assert cluster_near_duplicates(table(spark, [])).count() == 0
