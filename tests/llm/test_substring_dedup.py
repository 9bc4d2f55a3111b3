"""Test substring deduplication against brute-force window counts. All texts are synthetic."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from rollbook.llm import sampled_suffixes
from rollbook.llm.jobs import read_table, repeat_removal
from rollbook.llm.sampled_suffixes import SamplingConfig
from rollbook.llm.substring_dedup import remove_duplicate_substrings
from rollbook.llm.suffix_index import LEVEL_GROWTH_FACTOR, SuffixIndex
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.results import to_multiset, collect_dicts, get_physical_plan

TEXT_SCHEMA = "id bigint, digest bigint, data binary"


def brute_force_dedup(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[start : start + min_length]
        for _, t in texts
        for start in range(len(t) - min_length + 1)
    )
    results = []
    for doc_id, text in texts:
        duplicate_mask = [False] * len(text)
        for start in range(len(text) - min_length + 1):
            if window_counts[text[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = [True] * min_length
        spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(text),
                "n_removed": sum(duplicate_mask),
                "spans": [{"start": span[0], "size": len(span)} for span in spans],
                "kept": bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            }
        )
    return results


def assert_matches_brute_force(docs_df, min_length, **options):
    expected = brute_force_dedup(docs_df.select("doc_id", "text").collect(), min_length)
    assert to_multiset(
        collect_dicts(remove_duplicate_substrings(docs_df, min_length, **options))
    ) == to_multiset(expected)
    return expected


def test_removes_only_duplicates_of_at_least_200_bytes(spark):
    at_threshold = generate_text(1, 80)[:200]
    below_threshold = generate_text(2, 80)[:199]
    texts = [
        f"A{at_threshold}B",
        f"C{at_threshold}",
        f"E{below_threshold}F",
        f"G{below_threshold}H",
        at_threshold[:120],
        at_threshold[120:],
    ]
    results = assert_matches_brute_force(documents(spark, texts), 200)
    assert [row["n_removed"] for row in results] == [200, 200, 0, 0, 0, 0]
    assert results[0]["kept"] == b"AB"


def test_edge_case_rows_match_brute_force(spark):
    repeated_text = generate_text(3, 90)
    shared_text = generate_text(4, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        repeated_text + "|" + repeated_text,
        "a" * 200,
        "b" * 201,
        "ab" * 5000,
        "é" * 150 + "è",
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    rows += [
        (None, generate_text(5, 90), None),
        (None, shared_text, None),
        (0, shared_text + "!", None),
    ]
    rows += [(50, generate_text(6, 90), None)] * 2 + [
        (51, generate_text(7, 60_000) + shared_text, None)
    ]
    docs_df = with_clashing_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "id", "data", "runs", "kept"
    )
    assert_matches_brute_force(docs_df, 200, batches=3)


def test_empty_input_produces_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, []), batches=2).count() == 0


@pytest.mark.parametrize(("length", "batches"), [(2, 1), (12, 5), (70, 2)])
def test_deduplicates_across_tasks_and_batches(
    spark, as_on_a_cluster, configure, length, batches
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "23"})
    rng = random.Random(length)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randint(0, 2 * length)))

    shared_text = generate_text(8, 40)
    texts = [
        generate_noise() + shared_text[rng.randint(0, 9) : rng.randint(9, 99)]
        for _ in range(90)
    ]
    assert_matches_brute_force(
        documents(spark, [text + generate_noise() for text in texts]),
        length,
        batches=batches,
    )


def test_covers_all_windows_when_text_exceeds_block_size(monkeypatch):
    monkeypatch.setattr(sampled_suffixes, "_BLOCK_WINDOWS", 1000)
    text = random.Random(0).randbytes(80_000)
    batch = pa.record_batch(
        {"id": [1, 2], "digest": [0, 0], "data": [b"x" * 199, text]}
    )
    suffix_rows = pa.Table.from_batches(
        SamplingConfig(200, 32).suffixes(batch)
    ).to_pylist()
    starts = [
        row["run"]["start"] + n
        for row in suffix_rows
        for n in range(row["run"]["windows"])
    ]
    assert sorted(starts) == list(range(len(text) - 199))
    for row in suffix_rows:
        assert text.startswith(row["head"], row["run"]["start"] + row["run"]["lead"])


def test_single_repeated_character_produces_few_suffix_rows():
    batch = pa.record_batch({"id": [1], "digest": [0], "data": [b"=" * 100_000]})
    assert sum(map(len, SamplingConfig(200, 32).suffixes(batch))) == 3


def test_index_compacts_similar_sized_levels_and_cleans_up_on_exit(spark):
    with SuffixIndex(spark, SamplingConfig(40, 20), buckets=3) as index:
        level_counts = []
        for doc_id in range(6):
            index.add(
                create_df(
                    spark,
                    [(doc_id, 0, generate_text(doc_id, 2000).encode())],
                    TEXT_SCHEMA,
                )
            )
            level_counts.append(len(index.levels))
        assert level_counts == [1, 1, 2, 1, 2, 2]
        large_level, small_level = index.levels
        assert large_level.size > LEVEL_GROWTH_FACTOR * small_level.size
        plan = get_physical_plan(large_level.heads().join(small_level.heads(), "head"))
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert large_level.folder.names() == [] and not spark.catalog.tableExists(
        large_level.table
    )


def test_job_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        {
            **{name: row[name] for name in ("doc_id", "n_bytes", "n_removed")},
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force_dedup(docs, 200)
    ]
    assert any(row["n_removed"] for row in expected)
    assert to_multiset(collect_dicts(repeat_removal(spark, sample_dir))) == to_multiset(
        expected
    )
