"""Suggest roster values for district-defined descriptor codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.ingest.seeds import MAPPING_KEY
from rollbook.learning.naive_bayes import compute_accuracy, cross_val_predict
from rollbook.operators.crosswalk import (
    MAPPED_DESCRIPTOR_TYPES,
    ROSTER_NAMESPACE,
    Crosswalk,
)
from rollbook.sources.parquet import read_extract
from rollbook.storage.tables import open_store


def build_descriptor_examples(crosswalk: Crosswalk) -> DataFrame:
    """Build one example per mappable descriptor, labelled with its minimum mapped value.

    Each namespace is a fold, so a district's own mappings are held out when predicting its codes.
    """
    codes = (
        crosswalk.descriptors.filter(~F.col("namespace").startswith(ROSTER_NAMESPACE))
        .withColumn("task", F.regexp_extract("namespace", r"/([^/]*)\z", 1))
        .filter(F.col("task").isin(*MAPPED_DESCRIPTOR_TYPES))
        .withColumn("mapped_namespace", F.concat(F.lit(ROSTER_NAMESPACE), "task"))
    )
    labels = crosswalk.mappings.groupBy(*MAPPING_KEY).agg(
        F.min("mapped_value").alias("label")
    )
    return codes.join(labels, MAPPING_KEY, "left").select(
        F.col("descriptor_id").alias("id"),
        "task",
        F.col("namespace").alias("fold"),
        "code_value",
        "label",
        F.concat(
            _extract_text_features("code_value"),
            _extract_text_features("short_description"),
        ).alias("features"),
    )


def build_mapping_payloads(predictions: DataFrame) -> DataFrame:
    """Convert the predictions for unmapped codes to the payload schema of the mapping seed."""
    return predictions.filter("label IS NULL AND predicted IS NOT NULL").selectExpr(
        "fold AS namespace",
        "code_value AS value",
        f"concat('{ROSTER_NAMESPACE}', task) AS mappedNamespace",
        "predicted AS mappedValue",
        "confidence",
    )


def suggest_mappings(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a roster value for every code, training on other namespaces' mappings.

    Also publishes the suggestions for unmapped codes as JSON Lines, for review before seeding,
    and the held-out accuracy on mapped codes.
    """
    store = open_store(spark, output_dir)
    examples = build_descriptor_examples(read_extract(spark, source_dir).crosswalk)
    predictions = store["suggestions/codes"].publish(cross_val_predict(examples)).read()
    store["suggestions/code_accuracy"].publish(compute_accuracy(predictions))
    store["suggestions/mappings"].publish_files(
        build_mapping_payloads(predictions).write.json
    )
    return predictions.selectExpr(
        "id AS descriptor_id",
        "task AS kind",
        "label AS known_value",
        "predicted AS suggested_value",
        "confidence",
    )


def _extract_text_features(column: str) -> Column:
    """Extract word and phrase features that are robust to common abbreviations.

    Each word yields two tokens: one without non-initial vowels and one cut to five letters. So
    'Short teaching day', 'SHORT_TEACHING_DAY' and 'Shrt tchng dy' all share features.
    """
    words = rf"regexp_extract_all(lower({column}), r'\p{{L}}+', 0)"
    vowelless_words = (
        rf"transform({words}, word -> regexp_replace(word, '(?<=.)[aeiou]', ''))"
    )
    stems = f"transform({words}, word -> concat(left(word, 5), '.'))"
    return F.expr(
        f"concat({vowelless_words}, {stems}, "
        f"array(array_join({vowelless_words}, ' '), array_join({stems}, ' ')))"
    )
