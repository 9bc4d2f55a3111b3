"""Detect likely duplicate students: same birth date and a name edit distance of at most 1."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.text import normalize_text
from rollbook.operators.joins import salted_join, lookup_join
from rollbook.sources.parquet import read_extract
from rollbook.storage.scratch import materialize

_NAME_KEY = ["birth_date", "first", "last"]
_OTHER_NAME_KEY = ["birth_date", "other_first", "other_last"]


def find_similar_names(names: DataFrame) -> DataFrame:
    """Return the distinct name pairs with the same birth date and an edit distance of exactly 1.

    Uses symmetric delete blocking: two such names become equal after deleting at most one
    character from each. Joining on these variants finds all pairs, and blocks stay small even if
    a third of all students share a birth date.
    """
    variants = (
        names.selectExpr(*_NAME_KEY, "concat(first, ' ', last) AS name")
        .selectExpr("*", "explode(sequence(1, length(name) + 1)) AS dropped")
        .selectExpr(*_NAME_KEY, "xxhash64(overlay(name, '', dropped, 1)) AS form")
    )
    return (
        variants.join(variants.toDF(*_OTHER_NAME_KEY, "form"), ["form", "birth_date"])
        .filter("first < other_first OR (first = other_first AND last < other_last)")
        .filter("levenshtein(first, other_first) + levenshtein(last, other_last) = 1")
        .select(*_NAME_KEY, "other_first", "other_last")
        .distinct()
    )


def find_likely_duplicates(students: DataFrame) -> DataFrame:
    """Return student pairs with the same birth date and a total name edit distance of at most 1.

    Comparisons run once per distinct name, not once per student. Only the final matches are
    expanded into student pairs, using a salted join to spread the work across tasks.
    """
    normalized = students.filter("birth_date IS NOT NULL").select(
        "usi",
        "birth_date",
        normalize_text("first_name").alias("first"),
        normalize_text("last_surname").alias("last"),
    )
    name_counts = normalized.groupBy(*_NAME_KEY).count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        *_NAME_KEY, "first AS other_first", "last AS other_last", "0 AS distance"
    )
    fuzzy_matches = find_similar_names(name_counts).selectExpr("*", "1 AS distance")
    candidates = materialize(
        lookup_join(normalized, exact_matches.unionByName(fuzzy_matches), _NAME_KEY),
        "suspects",
    )

    other_students = normalized.toDF("other_usi", *_OTHER_NAME_KEY)
    pairs = salted_join(candidates, other_students, _OTHER_NAME_KEY, spread_by=["usi"])
    return pairs.filter("distance = 1 OR usi < other_usi").selectExpr(
        "least(usi, other_usi) AS usi_a",
        "greatest(usi, other_usi) AS usi_b",
        "birth_date",
        "distance",
    )


def duplicate_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find students who were probably registered twice and would get two accounts."""
    return find_likely_duplicates(read_extract(spark, source_dir).people("student"))
