"""Predict staff roles from features of their work activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.learning.naive_bayes import compute_accuracy, cross_val_predict
from rollbook.operators.grouping import union_by_name
from rollbook.people.staff import get_staff_assignments
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract
from rollbook.sources.schemas import SECTION_KEY
from rollbook.storage.tables import open_store

# A missing feature group is informative too, so its absence is encoded as a feature.
_FEATURE_GROUPS = ("sections", "position", "schools", "office", "id_system")


def extract_staff_features(extract: Extract) -> DataFrame:
    """Return (usi, aspect, value) feature rows. Names and assignments are deliberately excluded."""
    teaching_df = extract.associations("staff")
    section_counts_df = (
        teaching_df.select("usi", *SECTION_KEY).distinct().groupBy("usi").count()
    )
    staff_schools_df = extract.records("staffSchool")
    school_counts_df = (
        staff_schools_df.select("usi", "org_id").distinct().groupBy("usi").count()
    )
    feature_sources = {
        "sections": (section_counts_df, "floor(log2(count))"),
        "position": (teaching_df, "position_descriptor_id"),
        "schools": (school_counts_df, "ceil(log2(count))"),
        "office": (extract.records("staffOffice"), "lower(trim(contact_title))"),
        "id_system": (extract.records("staffIdCode"), "descriptor_id"),
    }
    return union_by_name(
        df.selectExpr(
            "usi", f"'{group}' AS aspect", f"coalesce(string({expr}), '?') AS value"
        )
        for group, (df, expr) in feature_sources.items()
    )


def build_staff_examples(extract: Extract) -> DataFrame:
    """Build one example per staff member, labelled with their minimum assignment classification.

    Each staff member is a separate fold (leave-one-out), so no label leaks into its own prediction.
    """
    labels_df = (
        get_staff_assignments(extract)
        .groupBy("usi")
        .agg(F.min("classification").alias("label"))
    )
    features_df = (
        extract_staff_features(extract)
        .groupBy("usi")
        .agg(
            F.expr("collect_set(concat(aspect, '=', value)) AS traces"),
            F.collect_set("aspect").alias("aspects"),
        )
    )
    missing_groups = F.array_except(
        F.lit(list(_FEATURE_GROUPS)), F.coalesce("aspects", F.array())
    )
    return (
        extract.people("staff")
        .join(labels_df, "usi", "left")
        .join(features_df, "usi", "left")
        .withColumn(
            "features", F.concat(F.coalesce("traces", F.array()), missing_groups)
        )
        .selectExpr("usi AS id", "'role' AS task", "usi AS fold", "label", "features")
    )


def predict_staff_roles(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a role for every staff member and publish the accuracy on labelled staff."""
    store = open_store(spark, output_dir)
    examples_df = build_staff_examples(read_extract(spark, source_dir))
    predictions_df = (
        store["suggestions/roles"].publish(cross_val_predict(examples_df)).read()
    )
    store["suggestions/role_accuracy"].publish(compute_accuracy(predictions_df))
    return predictions_df.selectExpr(
        "id AS usi", "label AS known_role", "predicted AS predicted_role", "confidence"
    )
