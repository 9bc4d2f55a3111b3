"""Document quality rules, backed by a metrics table so policy changes need not rescan the texts.

The table holds each document's metrics and a bitmask of the rules it fails. Policies and
ablations are then bitwise operations on that narrow table. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import (
    WORD_CHARACTER,
    bind_once,
    coalesce_empty_string,
    with_struct_fields,
    words,
)

REPEAT_WINDOW = 8

# Failure condition of each rule. A rule's position is its bit index, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * word_chars",
    "few_words_with_letters": "100 * n_letter_words < 60 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "narrow_vocabulary": "n_distinct_words * n_distinct_words < 4 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails a `fatal` rule or more than `tolerated` of the `warnings`."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        warning_count = F.bit_count(failures.bitwiseAND(rule_mask(self.warnings)))
        return (failures.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            warning_count <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "few_words_with_letters",
        "mostly_capitals",
    ),
    warnings=(
        "odd_word_length",
        "duplicate_lines",
        "narrow_vocabulary",
        "mostly_bullets",
        "cut_off_lines",
    ),
    tolerated=1,
)


def build_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the metrics of the full `text` and the `failures` bitmask for each row.

    A null text is treated as empty and therefore fails `too_few_words`. Null ids and duplicate
    rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    metrics = with_struct_fields(
        docs.select("doc_id", "text"), _measure_text("text")
    ).drop("text")
    return with_failures(metrics)


def with_failures(metrics: DataFrame) -> DataFrame:
    """Compute the `failures` bitmask from stored metrics, e.g. after a threshold changes."""
    bit_exprs = (
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    return metrics.withColumn("failures", F.expr(" | ".join(bit_exprs)))


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the `kept` flag and the `policy_version` that produced it to `metrics`."""
    is_kept = policy.keeps(F.col("failures"))
    return metrics.withColumns(
        {"kept": is_kept, "policy_version": F.lit(policy.version)}
    )


def filter_by_rules(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the full rows of `docs` that pass `policy`, in a single pass without a shuffle."""
    packed = docs.select(F.struct("*").alias("row"))
    metrics = with_failures(with_struct_fields(packed, _measure_text("row.text")))
    return metrics.filter(policy.keeps(F.col("failures"))).select("row.*")


def ablate_rules(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Report the impact of each rule under `policy`. Empty input gives an empty result.

    `failed` counts the documents that fail the `rule`. `rescued` and `rescued_words` count the
    additional documents and words that would be kept without it, and `at_stake` the additional
    documents that would be dropped if it were fatal. `implies` lists the other rules that all of
    its failing documents also fail; the rule is redundant if one of those is fatal.
    """
    failure_patterns = metrics.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_names = F.lit(list(RULES))
    failures = F.col("failures")
    rule_bit = F.expr("shiftleft(1L, bit)")
    fails_rule = failures.bitwiseAND(rule_bit) != 0
    is_kept = policy.keeps(failures)
    other_failures = failures.bitwiseAND(F.bitwise_not(rule_bit))
    is_rescued = ~is_kept & policy.keeps(other_failures)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        failure_patterns.select("*", F.posexplode(rule_names).alias("bit", "rule"))
        .groupBy("bit", "rule")
        .agg(
            sum_if("documents", fails_rule).alias("failed"),
            sum_if("documents", is_rescued).alias("rescued"),
            sum_if("words", is_rescued).alias("rescued_words"),
            sum_if("documents", fails_rule & is_kept).alias("at_stake"),
            F.bit_and(F.when(fails_rule, other_failures)).alias("implies"),
        )
        .withColumn(
            "implies",
            F.filter(rule_names, lambda _, bit: F.getbit("implies", bit) == 1),
        )
    )


def _measure_text(text: Column | str) -> Column:
    text = coalesce_empty_string(text)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)
    )

    def build_metrics(tokens: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_letter_words": F.regexp_count(text, F.lit(rf"\p{{L}}{WORD_CHARACTER}*")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(F.filter(lines, _is_bullet)),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
        )

    return bind_once(
        words(text),
        lambda tokens: bind_once(
            non_blank_lines, lambda lines: build_metrics(tokens, lines)
        ),
    )


def _is_bullet(line: Column) -> Column:
    return F.left(F.ltrim(line), F.lit(2)).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated n-gram. N-grams are compared by 64-bit hash."""
    starts = F.sequence(F.lit(1), F.size(tokens) - (REPEAT_WINDOW - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(tokens, start, REPEAT_WINDOW))
    )

    def count_covered(ngram_hashes: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(ngram_hashes)) < F.size(ngram_hashes)
        return F.when(
            has_duplicates, bind_once(_duplicate_positions(ngram_hashes), _union_length)
        ).otherwise(0)

    return F.when(
        F.size(tokens) > REPEAT_WINDOW, bind_once(hashes, count_covered)
    ).otherwise(0)


def _duplicate_positions(hashes: Column) -> Column:
    """Return the ascending indices of duplicated values, found by comparing sorted neighbours."""
    indexed = F.transform(
        hashes, lambda value, i: F.struct(value.alias("value"), i.alias("at"))
    )

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_entries, i - 1)
            next_entry = F.get(sorted_entries, i + 1)
            return (entry["value"] == prev_entry["value"]) | (
                entry["value"] == next_entry["value"]
            )

        return F.filter(sorted_entries, is_duplicate)

    return F.sort_array(bind_once(F.sort_array(indexed), filter_duplicates)["at"])


def _union_length(starts: Column) -> Column:
    """Count the words in the union of the n-grams at `starts`, which must be ascending."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
