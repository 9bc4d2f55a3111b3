"""Tests for fair-queueing data mixing against a Python reference, including prefix fairness."""

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from rollbook.llm.jobs import plan_standard_mix
from rollbook.llm.mixing import plan_mix
from rollbook.llm.prefix_sums import with_prefix_sums
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    with_clashing_columns,
    split_words,
)
from tests.support.results import (
    collect_by_key,
    collect_dicts,
    get_physical_plan,
    values,
)

MAX_DOC_LENGTH = 30


def generate_skewed_rows():
    """Generate rows with skewed source sizes, so several sources hit their epoch limit in turn."""
    rng = random.Random(0)
    counts = {"B": 600, "a": 200, "b": 30, "é": 100, "😀": 5, "～": 150, None: 120}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (n, "w " * rng.randint(1, MAX_DOC_LENGTH), source)
        for n, source in enumerate(sources)
    ]


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([3, 1, 2])))
    targets = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_standard_mix(create_df(spark, generate_skewed_rows(), DOCUMENT_SCHEMA))


@pytest.mark.usefixtures("as_on_a_cluster", "small_batches")
def test_prefix_sums_accumulate_across_partitions_and_batches(spark):
    df = spark.range(300, numPartitions=5).withColumn("range", F.lit("clash"))
    result_df = with_prefix_sums(
        df, [F.desc("id")], total=F.col("id"), half=F.col("id") / 2
    )
    ids = range(299, -1, -1)
    expected = [
        (n, total, total / 2, "clash")
        for n, total in zip(ids, accumulate(ids, initial=0))
    ]
    assert values(result_df, "id", "total", "half", "range") == sorted(expected)


def test_source_targets_match_reference_and_are_met_within_tolerance(mix):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in generate_skewed_rows():
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    assert (
        1 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )

    report_rows = collect_dicts(mix.account())
    assert len(report_rows) == len(generate_skewed_rows())
    for row in report_rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_words[row["source"]] += row["taken"]
    assert dict(sampled_words) == pytest.approx(targets, abs=2 * MAX_DOC_LENGTH)
    assert 0 <= 1.5 * sizes.total() - sampled_words.total() < MAX_DOC_LENGTH


def test_every_stream_prefix_has_target_proportions(mix):
    targets = collect_by_key(mix.targets, "queue.source", "target")
    words_by_source, doc_counts = Counter(), Counter()
    stream = values(mix.schedule, "offset", "size", "queue.source", "key.doc_id")
    for offset, size, source, doc_id in stream:
        assert offset == words_by_source.total()
        fair_share = offset * targets[source] / sum(targets.values())
        assert words_by_source[source] == pytest.approx(
            fair_share, abs=3 * MAX_DOC_LENGTH
        )
        words_by_source[source] += size
        doc_counts[doc_id] += 1
    assert Counter(values(mix.documents(), "doc_id")) == doc_counts


@pytest.mark.usefixtures("as_on_a_cluster")
def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    docs_df = create_df(
        spark, reversed(generate_skewed_rows()), DOCUMENT_SCHEMA
    ).repartition(3)
    baseline, reordered, reseeded = (
        values(plan.schedule, "offset", "key.doc_id")
        for plan in (
            mix,
            plan_standard_mix(docs_df),
            plan_mix(docs_df, (3, 1, 2), 1.5, 2, seed=1),
        )
    )
    assert baseline == reordered != reseeded


@pytest.mark.usefixtures("as_on_a_cluster")
def test_document_join_shuffles_each_side_once(mix):
    assert get_physical_plan(mix.documents()).count("Exchange") == 2


def test_stream_preserves_schedule_order_in_balanced_partitions(mix):
    actual = collect_dicts(mix.stream(5).withColumn("part", F.spark_partition_id()))
    scheduled = values(mix.schedule, "offset", "key.doc_id")
    assert [row["doc_id"] for row in actual] == [doc_id for _, doc_id in scheduled]
    sizes = Counter(row["part"] for row in actual for _ in split_words(row["text"]))
    assert dict(sizes) == pytest.approx(
        dict.fromkeys(range(5), mix.budget / 5), abs=2 * MAX_DOC_LENGTH
    )


def test_weights_table_excludes_unlisted_sources(spark):
    weight_rows = [
        ("B", 1.0),
        ("B", 2.0),
        (None, 1.0),
        ("a", 0.0),
        ("b", None),
        ("absent", 9.0),
    ]
    weights_df = create_df(spark, weight_rows, "source string, weight double")
    report_df = plan_mix(
        create_df(spark, generate_skewed_rows(), DOCUMENT_SCHEMA),
        weights_df,
        budget_share=0.2,
    ).account()
    sampled_words = collect_by_key(
        report_df.groupBy("source").agg(F.sum("taken").alias("taken")),
        "source",
        "taken",
    )
    assert {source for source, words in sampled_words.items() if words} == {"B", None}
    assert sampled_words["B"] / sampled_words[None] == pytest.approx(3, rel=0.1)


def test_edge_case_rows_are_mixed_as_regular_documents(spark):
    rows = [(n, text, None) for n, text in enumerate([*EDGE_CASE_TEXTS, "w " * 50_000])]
    rows += [(None, "no id", "a")] * 2 + [(3, "same id", "a")]
    docs_df = with_clashing_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "size", "key", "offset", "row"
    )
    two_epochs_df = plan_mix(docs_df, [1], budget_share=5, max_epochs=2).documents()
    assert two_epochs_df.dtypes == docs_df.dtypes
    actual = values(two_epochs_df, "doc_id", "text", "source")
    assert Counter(actual) == Counter([row for row in rows if split_words(row[1])] * 2)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_corpus_produces_empty_mix(spark, texts):
    empty_mix = plan_standard_mix(documents(spark, texts))
    assert empty_mix.stream(2).isEmpty()
    report_df = empty_mix.account()
    assert values(report_df, "size", "source_size", "target", "taken") == [
        (0, 0, 0, 0)
    ] * len(texts)


def test_schedule_matches_reference_fair_queueing(mix):
    targets = collect_by_key(mix.targets, "queue.source", "target")
    draws_df = mix.sizes.selectExpr("*", "explode(array(0L, 1L)) AS epoch").selectExpr(
        "queue.source", "epoch", "xxhash64(key, epoch, 0) AS draw", "key.doc_id", "size"
    )
    words_by_source, queued = Counter(), []
    for source, epoch, _, doc_id, size in values(draws_df, *draws_df.columns):
        words_by_source[source] += size
        queued.append(
            (words_by_source[source] / targets[source], doc_id, size, source, epoch)
        )
    # A source's second epoch is eligible only if its target exceeds the size of one epoch.
    eligible = [
        row[:3]
        for row in queued
        if row[4] * words_by_source[row[3]] / 2 < targets[row[3]]
    ]

    expected, sampled_words, offset = [], Counter(), 0
    for _, doc_id, size in sorted(eligible, key=lambda row: row[0]):
        if offset + size <= mix.budget:
            expected.append((offset, doc_id))
            sampled_words[doc_id] += size
        offset += size
    assert values(mix.schedule, "offset", "key.doc_id") == expected
    assert (
        collect_by_key(mix.account().filter("taken > 0"), "doc_id", "taken")
        == sampled_words
    )
