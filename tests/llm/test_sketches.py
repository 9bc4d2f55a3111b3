"""Test bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from rollbook.llm.sketches import (
    estimate_containment,
    distinct_shingles,
    from_hex,
    merge,
    merge_sketches_by_key,
    estimate_jaccard,
    sketch,
    to_hex,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
    split_words,
)
from tests.support.results import collect_by_key, get_physical_plan, values

WORDS = split_words(generate_text(0, 30_000))


def make_passage(start, stop):
    return " ".join(WORDS[start:stop])


def get_shingles(text):
    words = split_words((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1) if words else 0)
    }


def compute_exact_metrics(text_a, text_b):
    a, b = get_shingles(text_a), get_shingles(text_b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def collect_sketch_estimates(spark, pairs, k):
    pairs_df = create_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    sketches_df = pairs_df.select(
        "n", sketch("a", k).alias("a"), sketch("b", k).alias("b")
    )
    estimate_columns = (
        estimate_jaccard("a", "b", k),
        estimate_containment("a", "b", k),
        distinct_shingles("a", k),
    )
    return [
        tuple(row[1:])
        for row in sorted(sketches_df.select("n", *estimate_columns).collect())
    ]


def test_estimates_are_exact_for_short_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        make_passage(0, 40),
        make_passage(20, 70),
        make_passage(0, 10).upper() * 3,
    ]
    pairs = [(text_a, text_b) for text_a in texts for text_b in texts]
    assert collect_sketch_estimates(spark, pairs, 128) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    pairs = [
        (make_passage(0, 9000), make_passage(start, 12_000))
        for start in range(0, 12_000, 1500)
    ]
    for pair, estimates in zip(
        pairs, collect_sketch_estimates(spark, pairs, 512), strict=True
    ):
        *similarities, cardinality = compute_exact_metrics(*pair)
        assert estimates[:2] == pytest.approx(similarities, abs=0.07)
        assert estimates[2] == pytest.approx(cardinality, rel=0.15)


def test_containment_is_null_without_comparable_hashes(spark):
    assert (
        collect_sketch_estimates(
            spark, [(make_passage(0, 5), make_passage(0, 30_000))], 4
        )[0][1]
        is None
    )


def test_merged_partial_sketches_equal_full_text_sketch(spark):
    partial_sketches = [
        sketch(F.lit(make_passage(start, start + 10_004)))
        for start in (0, 10_000, 20_000)
    ]
    full_sketch = sketch(F.lit(make_passage(0, 30_000)))
    merged_sketch = merge(
        merge(partial_sketches[2], F.lit(None)),
        merge(partial_sketches[0], partial_sketches[1]),
    )
    shingles_df = create_df(
        spark, [(WORDS[n : n + 5],) for n in range(29_996)], "shingle array<string>"
    )
    bottom_k_hashes = values(
        shingles_df.select(F.xxhash64("shingle").alias("hash")).distinct(), "hash"
    )[:128]
    assert tuple(spark.range(1).select(full_sketch, merged_sketch).first()) == (
        bottom_k_hashes,
        bottom_k_hashes,
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_merges_by_key_using_partial_group_limit(spark):
    rows = [
        (start, make_passage(start, start + 104), "hot")
        for start in range(0, 5000, 100)
    ] * 2
    rows += [(None, make_passage(0, 9), None), (1, None, "blank")]
    docs_df = with_clashing_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "hash", "group", "place"
    )
    merged_df = merge_sketches_by_key(
        docs_df.withColumn("sketch", sketch("text")), ["source"]
    )
    full_text_rows = [(0, make_passage(0, 5004), "hot"), *rows[-2:]]
    expected_df = create_df(spark, full_text_rows, DOCUMENT_SCHEMA).withColumn(
        "sketch", sketch("text")
    )
    assert collect_by_key(merged_df, "source", "sketch") == collect_by_key(
        expected_df, "source", "sketch"
    )
    assert "128, Partial" in get_physical_plan(merged_df)
    assert not uses_python_udf(merged_df)


def test_hex_serialization_round_trips(spark):
    sketches_df = documents(spark, [*EDGE_CASE_TEXTS, make_passage(0, 100)]).withColumn(
        "sketch", sketch("text")
    )
    hex_column = to_hex("sketch")
    for hashes, encoded, decoded in sketches_df.select(
        "sketch", hex_column, from_hex(hex_column)
    ).collect():
        assert encoded == "".join(f"{value % (1 << 64):016x}" for value in hashes)
        assert decoded == hashes


def test_empty_input_produces_no_groups(spark):
    sketches_df = documents(spark, []).withColumn("sketch", sketch("text"))
    assert merge_sketches_by_key(sketches_df, ["source"]).isEmpty()
