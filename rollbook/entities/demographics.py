"""The demographics entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.entities.catalog import DEMOGRAPHICS, RACES
from rollbook.functions.documents import provenance_json
from rollbook.functions.ids import user_id
from rollbook.functions.text import to_boolean_string
from rollbook.operators.sizing import repartition_if_small
from rollbook.sources.extract import Extract


def aggregate_race_ethnicity(extract: Extract) -> DataFrame:
    """Aggregate the race and ethnicity records from schools and districts per student.

    Every record with a known race code counts toward `several_races`, even if the code is
    unmapped or duplicates a race reported by another organization.
    """
    records_df = (
        extract.records("studentOrg", "studentRace")
        .join(extract.crosswalk.codes("race_code"), "descriptor_id", "left")
        .join(extract.crosswalk.values("Race", "race"), "descriptor_id", "left")
    )
    return records_df.groupBy("usi").agg(
        *(
            F.expr(f"any(kind = 'studentRace' AND race = '{race}') AS {race}")
            for race in RACES
        ),
        F.expr(
            "count(race_code) FILTER (WHERE kind = 'studentRace') > 1 AS several_races"
        ),
        F.expr("any(kind = 'studentOrg' AND is_hispanic) AS is_hispanic"),
        F.expr(
            "max(last_modified_date) FILTER (WHERE kind = 'studentOrg') AS last_reported"
        ),
    )


def get_student_demographics(extract: Extract) -> DataFrame:
    """Left join students to their mapped sex and their race and ethnicity aggregates.

    A sex code that maps to several values yields one row per value.
    """
    sex_lookup_df = extract.crosswalk.values("Sex", "sex", "sex_descriptor_id")
    students_df = repartition_if_small(extract.people("student"), "usi").join(
        sex_lookup_df, "sex_descriptor_id", "left"
    )
    return students_df.join(aggregate_race_ethnicity(extract), "usi", "left")


def build_demographics(extract: Extract) -> DataFrame:
    """Build each student's birth, sex, race and ethnicity attributes, keyed by user ID."""
    countries_df = extract.crosswalk.codes(
        "countryOfBirthCode", "country_descriptor_id"
    )
    states_df = extract.crosswalk.codes(
        "stateOfBirthAbbreviation", "state_descriptor_id"
    )
    students_df = (
        get_student_demographics(extract)
        .join(countries_df, "country_descriptor_id", "left")
        .join(states_df, "state_descriptor_id", "left")
    )
    return DEMOGRAPHICS.complete(
        students_df.select(
            user_id().alias("sourcedId"),
            F.greatest("last_modified_date", "last_reported").alias("dateLastModified"),
            F.expr("string(birth_date) AS birthDate"),
            "sex",
            *(to_boolean_string(F.col(race)).alias(race) for race in RACES),
            to_boolean_string(F.col("several_races")).alias(
                "demographicRaceTwoOrMoreRaces"
            ),
            to_boolean_string(F.col("is_hispanic")).alias("hispanicOrLatinoEthnicity"),
            "countryOfBirthCode",
            "stateOfBirthAbbreviation",
            F.col("birth_city").alias("cityOfBirth"),
            provenance_json("students", {"studentUniqueId": "unique_id"}).alias(
                "metadata"
            ),
        )
    )
