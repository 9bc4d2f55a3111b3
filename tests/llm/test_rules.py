"""Test quality rules against Python and SQL references. All low-quality texts are synthetic."""

import random
import re
from collections import Counter

import duckdb
import pytest

from rollbook.llm.jobs import read_table, rule_verdicts
from rollbook.llm.rules import (
    BASE_POLICY,
    RULES,
    Policy,
    ablate_rules,
    apply_policy,
    build_quality_metrics,
    filter_by_rules,
    rule_mask,
)
from rollbook.portable_sql import build_statement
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
from tests.support.results import to_multiset, collect_dicts, get_physical_plan, values

CLEAN_TEXT = generate_text(1, 200)
SHORT_LINES = [f"{generate_text(seed, 3)} item{seed}" for seed in range(40)]

# One failing example per rule.
FAILING_TEXTS_BY_RULE = {
    "too_few_words": generate_text(2, 19),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT[:400]}",
    "many_symbols": CLEAN_TEXT.replace(" ", "## "),
    "few_words_with_letters": " ".join(
        f"{word} {n}" for n, word in enumerate(split_words(CLEAN_TEXT))
    ),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "odd_word_length": CLEAN_TEXT.replace(" ", "overlongsuffix "),
    "duplicate_lines": "\nread more\n".join(SHORT_LINES),
    "narrow_vocabulary": " ".join(
        random.Random(3).choices(split_words(CLEAN_TEXT)[:12], k=200)
    ),
    "mostly_bullets": "\n".join(
        f" • {line}" for line in "\n".join(SHORT_LINES).split("\n")
    ),
    "cut_off_lines": "...\n".join(SHORT_LINES),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def create_rule_results_df(spark, *failed_rules):
    rows = [
        (doc_id, rule_mask(rule_names), 10)
        for doc_id, rule_names in enumerate(failed_rules)
    ]
    return create_df(spark, rows, "doc_id bigint, failures bigint, n_words bigint")


def test_metrics_match_python_reference(spark):
    rng = random.Random(4)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\n", "a "], k=size)) for size in range(6, 120)
    ]
    long_text = generate_text(5, 30_000) + f" {CLEAN_TEXT}" * 2
    boundary_texts = [
        "w " * 8,
        "w " * 9,
        "ab c d e f g h i a bc d e f g h i",
        long_text,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *FAILING_TEXTS_BY_RULE.values(),
        *repetitive_texts,
        *boundary_texts,
    ]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert values(
        build_quality_metrics(documents(spark, texts)), "doc_id", *metric_columns
    ) == [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)]


def test_each_rule_sets_its_own_bit(spark):
    metrics_df = build_quality_metrics(
        documents(spark, [*(FAILING_TEXTS_BY_RULE[name] for name in RULES), CLEAN_TEXT])
    )
    assert [mask for _, mask in values(metrics_df, "doc_id", "failures")] == [
        *(rule_mask([name]) for name in RULES),
        0,
    ]


def test_policies_apply_to_stored_failure_bitmask(spark):
    rule_results_df = create_rule_results_df(
        spark,
        [],
        ["too_few_words"],
        ["many_symbols"],
        ["duplicate_lines"],
        ["duplicate_lines", "cut_off_lines"],
    )
    assert values(
        apply_policy(rule_results_df, BASE_POLICY).filter("kept"), "doc_id"
    ) == [0, 2, 3, 4]
    current_policy_df = apply_policy(rule_results_df).filter("kept")
    assert values(current_policy_df, "doc_id", "policy_version") == [(0, 2), (3, 2)]


def test_ablation_reports_marginal_impact_of_each_rule(spark):
    length_rule = "too_few_words"
    symbol_rule = "many_symbols"
    line_rule = "duplicate_lines"
    bullet_rule = "mostly_bullets"
    policy = Policy(
        7,
        fatal=(length_rule, symbol_rule),
        warnings=(line_rule, bullet_rule),
        tolerated=1,
    )
    rule_results_df = create_rule_results_df(
        spark,
        [],
        [length_rule],
        [length_rule],
        [length_rule, symbol_rule],
        [line_rule],
        [line_rule, bullet_rule],
    )
    ablation_df = ablate_rules(rule_results_df, policy)
    assert ablation_df.count() == len(RULES)
    columns = "rule", "failed", "rescued", "rescued_words", "at_stake", "implies"
    assert values(ablation_df.filter("failed > 0"), *columns) == [
        (line_rule, 2, 1, 10, 1, []),
        (symbol_rule, 1, 0, 0, 0, [length_rule]),
        (bullet_rule, 1, 1, 10, 0, [line_rule]),
        (length_rule, 3, 2, 20, 0, []),
    ]


def test_filter_preserves_rows_and_computes_metrics_once_in_jvm(spark):
    rows = [
        (None, CLEAN_TEXT, None),
        *[(1, CLEAN_TEXT, "a")] * 2,
        (2, None, "a"),
        (3, CLEAN_TEXT.upper(), "a"),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "n_words", "failures", "row"
    )
    filtered_df = filter_by_rules(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert values(filtered_df, "doc_id", "failures") == [
        (None, "clash"),
        (1, "clash"),
        (1, "clash"),
    ]
    assert values(build_quality_metrics(docs_df), "n_words") == [0, 200, 200, 200, 200]
    assert not uses_python_udf(filtered_df)
    assert get_physical_plan(filtered_df).count("xxhash64") == 1


def test_empty_input_produces_empty_ablation(spark):
    assert ablate_rules(build_quality_metrics(documents(spark, []))).isEmpty()


@pytest.mark.parametrize("with_odd_texts", [False, True])
def test_job_matches_sql_reference(spark, sample_dir, output_dir, with_odd_texts):
    source_dir = output_dir if with_odd_texts else sample_dir
    if with_odd_texts:
        edge_case_df = documents(
            spark, [*EDGE_CASE_TEXTS, *FAILING_TEXTS_BY_RULE.values()]
        )
        edge_case_df.write.parquet(f"{source_dir}/documents.parquet")
    with duckdb.connect() as connection:
        connection.register(
            "documents", read_table(spark, source_dir, "documents").toArrow()
        )
        expected = (
            connection.sql(build_statement("rule_verdicts"))
            .to_arrow_table()
            .to_pylist()
        )
    assert to_multiset(collect_dicts(rule_verdicts(spark, source_dir))) == to_multiset(
        expected
    )
