"""The roster vocabulary and a default crosswalk, for stores that have neither yet."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from rollbook.entities.catalog import RACES
from rollbook.operators.crosswalk import ROSTER_NAMESPACE
from rollbook.sources.schemas import conform_to_schema

# Namespace prefix for a store's standard codes; the descriptor kind is appended to it.
CORE_NAMESPACE = "uri://core/"

# Allowed target values for code mappings, by descriptor kind.
VOCABULARY = {
    "Calendar": ("TRUE", "FALSE"),
    "Position": ("TRUE", "FALSE"),
    "Race": RACES,
    "Sex": ("male", "female", "unspecified", "other"),
    "StaffClass": (
        "aide",
        "counselor",
        "districtAdministrator",
        "principal",
        "proctor",
        "siteAdministrator",
        "systemAdministrator",
        "teacher",
    ),
    "Term": ("gradingPeriod", "semester", "schoolYear", "term"),
}

# Mappings from standard school data store codes to roster values, by descriptor kind.
DEFAULT_CROSSWALK = {
    "Calendar": {
        "Emergency day": "FALSE",
        "Holiday": "FALSE",
        "Instructional day": "TRUE",
        "Make-up day": "TRUE",
        "Other": "FALSE",
        "Strike": "FALSE",
        "Student late arrival/early dismissal": "TRUE",
        "Teacher only day": "FALSE",
        "Weather day": "FALSE",
        "Non-instructional day": "FALSE",
    },
    "Position": {
        "Assistant Teacher": "FALSE",
        "Substitute Teacher": "FALSE",
        "Support Teacher": "FALSE",
        "Teacher of Record": "TRUE",
    },
    "Term": {
        "Semester": "semester",
        "Fall Semester": "semester",
        "Spring Semester": "semester",
        "Summer Semester": "semester",
        "Quarter": "term",
        "First Quarter": "term",
        "Second Quarter": "term",
        "Third Quarter": "term",
        "Fourth Quarter": "term",
        "Trimester": "gradingPeriod",
        "First Trimester": "gradingPeriod",
        "Second Trimester": "gradingPeriod",
        "Third Trimester": "gradingPeriod",
        "MiniTerm": "term",
        "Year Round": "schoolYear",
        "Other": "term",
    },
    "Race": {
        "American Indian or Alaska Native": "americanIndianOrAlaskaNative",
        "Asian": "asian",
        "Black or African American": "blackOrAfricanAmerican",
        "Native Hawaiian or Pacific Islander": "nativeHawaiianOrOtherPacificIslander",
        "White": "white",
    },
    "Sex": {
        "Female": "female",
        "Male": "male",
        "Non-binary": "other",
        "Not Selected": "unspecified",
    },
    "StaffClass": {
        "Pre-Kindergarten Teacher": "teacher",
        "Kindergarten Teacher": "teacher",
        "Elementary Teacher": "teacher",
        "Secondary Teacher": "teacher",
        "Paraprofessional/Instructional Aide": "aide",
        "Ungraded Teacher": "teacher",
        "Elementary School Counselor": "counselor",
        "Secondary School Counselor": "counselor",
        "School Counselor": "counselor",
        "LEA Administrator": "districtAdministrator",
        "LEA Administrative Support Staff": "districtAdministrator",
        "School Administrator": "siteAdministrator",
        "School Administrative Support Staff": "siteAdministrator",
        "Assistant Principal": "principal",
        "Assistant Superintendent": "districtAdministrator",
        "Counselor": "counselor",
        "Instructional Aide": "aide",
        "Instructional Coordinator": "teacher",
        "LEA System Administrator": "districtAdministrator",
        "Principal": "principal",
        "School Leader": "siteAdministrator",
        "State Administrator": "districtAdministrator",
        "Substitute Teacher": "teacher",
        "Superintendent": "districtAdministrator",
        "Teacher": "teacher",
    },
}


def build_standard_calls(spark: SparkSession) -> DataFrame:
    """Build POST calls for the vocabulary and default crosswalk, to append to the seed input.

    Seeding keeps the existing or earliest posted record, so these calls use a far-future timestamp
    and only insert missing records.
    """
    rows = [
        (resource, json.dumps(payload)) for resource, payload in _generate_payloads()
    ]
    calls = spark.createDataFrame(rows, "resource_name string, body string").selectExpr(
        "*",
        "-1 - monotonically_increasing_id() AS call_id",
        "TIMESTAMP_NTZ '9999-12-31 00:00:00' AS sent_at",
        "'POST' AS http_method",
    )
    return conform_to_schema(calls, "api_calls")


def _generate_payloads() -> Iterator[tuple[str, dict[str, str]]]:
    for kind, values in VOCABULARY.items():
        source_namespace = CORE_NAMESPACE + kind
        target_namespace = ROSTER_NAMESPACE + kind
        for value in values:
            descriptor = {"codeValue": value, "shortDescription": value}
            yield "descriptors", {"namespace": target_namespace, **descriptor}
        for code, value in DEFAULT_CROSSWALK[kind].items():
            mapping = {
                "value": code,
                "mappedNamespace": target_namespace,
                "mappedValue": value,
            }
            yield "descriptorMappings", {"namespace": source_namespace, **mapping}
