"""Test SimHash grouping against a Python reference hash and brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from rollbook.llm.jobs import read_table, simhash_groups
from rollbook.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
    simhash,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    split_lowercase_words,
    generate_text,
    with_clashing_columns,
)
from tests.support.results import collect_by_key, get_physical_plan, values

MASK_64_BITS = (1 << 64) - 1


def reference_simhash(text, shingle_size=4):
    words = split_lowercase_words(text)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    shingles = (" ".join(words[start : start + shingle_size]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(unsigned):
    return unsigned - (unsigned >> 63 << 64)


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def brute_force_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & MASK_64_BITS).bit_count() <= max_distance
    ]


def collect_near_duplicate_pairs(spark, fingerprints, max_distance, cell_size):
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    return values(
        find_near_duplicate_edges(fingerprints_df, max_distance, cell_size), "a", "b"
    )


@pytest.mark.parametrize("width", [1, 4])
@pytest.mark.usefixtures("small_batches")
def test_fingerprints_match_python_reference(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        "a b c d e",
        "to be " * 50,
        generate_text(1, 20_000),
    ]
    fingerprints_df = (
        documents(spark, texts).coalesce(1).withColumn("print", simhash("text", width))
    )
    expected = [to_signed_int64(reference_simhash(text, width)) for text in texts]
    assert collect_by_key(fingerprints_df, "doc_id", "print") == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(1, 1024), (3, 1024), (4, 1024), (4, 2)]
)
@pytest.mark.usefixtures("as_on_a_cluster")
def test_edges_produce_same_components_as_brute_force(spark, distance, cell_size):
    rng = random.Random(distance)
    fingerprints = {0, 1, -1, to_signed_int64(1 << 63)}
    for _ in range(250):
        base_fingerprint = rng.getrandbits(64)
        for bit_flips in (
            0,
            *rng.choices(range(1, distance + 3), k=rng.choice([1, 1, 6])),
        ):
            fingerprints.add(
                to_signed_int64(
                    base_fingerprint
                    ^ sum(1 << bit for bit in rng.sample(range(64), bit_flips))
                )
            )
    edges = collect_near_duplicate_pairs(spark, fingerprints, distance, cell_size)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_pairs(fingerprints, distance)
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    fingerprints = range(1024)
    edges = collect_near_duplicate_pairs(spark, fingerprints, 4, cell_size=300)
    assert set(reference_connected_components(fingerprints, edges).values()) == {0}
    assert len(edges) < len(brute_force_pairs(fingerprints, 4)) / 20


def test_job_matches_brute_force(spark, sample_dir):
    texts = collect_by_key(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    near_duplicate_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = reference_connected_components(fingerprints, near_duplicate_pairs)
    assert near_duplicate_pairs
    assert values(
        simhash_groups(spark, sample_dir), "doc_id", "fingerprint", "component_id"
    ) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(texts)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 3000) for seed in range(3))
    rows = [
        *[(7, text_a, "a"), (3, text_a + " more", "b"), (None, text_a.upper(), "c")],
        *[(5, text_b, None)] * 3,
        *[(None, text_c, "d"), (5, None, "e"), (9, " ", "f")],
    ]
    docs_df = with_clashing_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "fingerprint", "key", "row"
    )
    assert values(find_near_duplicate_groups(docs_df), "doc_id", "component_id") == [
        *[(None, None), (None, 3), (3, 3)],
        *[(5, 5)] * 4,
        *[(7, 3), (9, 5)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((cast\()?key#",
                get_physical_plan(deduplicated_df),
            )
        )
        == 2
    )
    assert values(deduplicated_df, "doc_id", "source") == [
        (None, "d"),
        (3, "b"),
        (5, None),
        (5, "e"),
    ]


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
