import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from arqueo.llm import bk_trees
from arqueo.llm.bk_trees import Forest, find_hamming_edges
from arqueo.llm.frames import BROADCAST_BYTES_CONF
from arqueo.llm.queries import near_duplicate_groups
from arqueo.llm.simhash import drop_near_duplicates, find_simhash_groups
from arqueo.llm.tables import DOCUMENTS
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

MASK_64_BITS = (1 << 64) - 1


def compute_simhash(text):
    words = whitespace_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def within_hamming_distance(radius):
    return lambda left, right: ((left ^ right) & MASK_64_BITS).bit_count() <= radius


def make_clustered_fingerprints(count):
    """Generate fingerprints from random walks of 1-3 bit flips per step, plus a dense cluster in the top 12 bits."""
    rng, fingerprints = random.Random(3), [0]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.append(
            rng.choice(
                [
                    rng.choice(fingerprints) ^ flip_mask,
                    rng.getrandbits(64),
                    rng.getrandbits(12) << 52,
                ]
            )
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 2, 9])
def test_bk_tree_search_matches_brute_force(monkeypatch, radius):
    monkeypatch.setattr(bk_trees, "_VISITS_AT_ONCE", 100)
    fingerprints = np.append(make_clustered_fingerprints(400), -1)
    tree_ids = fingerprints % 3
    is_within_radius = within_hamming_distance(radius)
    actual = [
        pair
        for pairs in Forest.build(tree_ids, fingerprints).search(
            tree_ids, fingerprints, radius
        )
        for pair in zip(*pairs)
    ]
    indexed = list(enumerate(fingerprints.tolist()))
    assert sorted(actual) == [
        (i, j)
        for i, x in indexed
        for j, y in indexed
        if x % 3 == y % 3 and is_within_radius(x, y)
    ]


def test_sharding_large_buckets_preserves_connected_components(spark, no_broadcasts):
    fingerprints = make_clustered_fingerprints(500).tolist()
    rows = [(value,) for value in fingerprints]
    edges = set(
        collect_tuples(
            find_hamming_edges(
                table(spark, rows, "fingerprint bigint"), radius=2, shard_size=12
            )
        )
    )
    component_ids = brute_force_component_ids(
        rows,
        fingerprints,
        lambda left, right: (left, right) in edges or (right, left) in edges,
    )
    assert component_ids == brute_force_component_ids(
        rows, fingerprints, within_hamming_distance(2)
    )


@pytest.mark.parametrize(
    "allowed_bytes, is_broadcast", [(1 << 20, True), (1 << 10, False)]
)
def test_shards_are_broadcast_only_within_size_threshold(
    spark, no_broadcasts, allowed_bytes, is_broadcast
):
    spark.conf.set(BROADCAST_BYTES_CONF, allowed_bytes)
    edges_df = find_hamming_edges(
        table(
            spark,
            [(value,) for value in make_clustered_fingerprints(200).tolist()],
            "fingerprint bigint",
        ),
        radius=2,
    )
    assert (
        "BroadcastHashJoin" in edges_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_fingerprints_without_shared_bucket_have_no_edges(spark):
    assert find_hamming_edges(
        table(spark, [(0,), (-1,)], "fingerprint bigint"), radius=2
    ).isEmpty()


@pytest.fixture(scope="module")
def rows():
    original = generate_text(1, 600)
    near_duplicates = [(100 - i, perturb_text(original, i, i % 5)) for i in range(40)]
    return (
        near_duplicates
        + [(200 + i, "Two  WORDS") for i in range(40)]
        + edge_case_texts()
        + [(None, "two words")]
    )


def test_groups_match_brute_force(spark, rows):
    fingerprints = [compute_simhash(text) for _, text in rows]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        fingerprints,
        brute_force_component_ids(rows, fingerprints, within_hamming_distance(2)),
    )
    actual = find_simhash_groups(table(spark, rows)).collect()
    assert sort_rows(
        (doc_id, value & MASK_64_BITS, group_id) for doc_id, value, group_id in actual
    ) == sort_rows(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows, no_broadcasts):
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    representative_indices = brute_force_component_ids(
        list(enumerate(sorted_rows)),
        [compute_simhash(text) for _, text in sorted_rows],
        within_hamming_distance(2),
    )
    documents = table(spark, rows)
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert collect_tuples(deduped_df, "doc_id", "text") == sort_rows(
        sorted_rows[i] for i in set(representative_indices)
    )


def test_empty_input(spark):
    assert find_simhash_groups(table(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    rows = DOCUMENTS.scan(spark, data_dir).select("doc_id", "text").collect()
    fingerprints = [compute_simhash(row.text) for row in rows]
    group_ids = brute_force_component_ids(
        rows, fingerprints, within_hamming_distance(2)
    )
    expected = [
        (row.doc_id, f"{value:016x}", group_id)
        for row, value, group_id in zip(rows, fingerprints, group_ids)
    ]
    assert collect_tuples(near_duplicate_groups(spark, data_dir)) == sort_rows(expected)
