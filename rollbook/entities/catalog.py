"""Catalog of the seven published roster entities and their five filtered subsets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

STRING_TYPE = "string"
TIMESTAMP_TYPE = "timestamp_ntz"
LINK_TYPE = "struct<href:string,sourcedId:string,type:string>"
LINK_ARRAY_TYPE = f"array<{LINK_TYPE}>"
ROLES_TYPE = f"array<struct<roleType:string,role:string,org:{LINK_TYPE}>>"
USER_IDS_TYPE = "array<struct<type:string,identifier:string>>"

# Authorization scopes for all collections, core collections and demographics, respectively.
FULL_SCOPE = "roster.readonly"
CORE_SCOPE = "roster-core.readonly"
DEMOGRAPHICS_SCOPE = "roster-demographics.readonly"

# Race values defined by the roster format. Each is also a demographics column.
RACES = (
    "americanIndianOrAlaskaNative",
    "asian",
    "blackOrAfricanAmerican",
    "nativeHawaiianOrOtherPacificIslander",
    "white",
)

_COMMON_FIELDS = {
    "sourcedId": STRING_TYPE,
    "status": STRING_TYPE,
    "dateLastModified": TIMESTAMP_TYPE,
}


@dataclass(frozen=True)
class Entity:
    """An entity's published schema, query rules and authorization scope."""

    name: str
    own_columns: Mapping[str, str]
    own_filter_fields: tuple[str, ...]
    hidden_fields: tuple[str, ...] = ()
    scope: str = CORE_SCOPE

    @property
    def columns(self) -> dict[str, str]:
        """Column names mapped to their data types, in schema order."""
        return {**_COMMON_FIELDS, **self.own_columns, "metadata": STRING_TYPE}

    @property
    def listed_fields(self) -> list[str]:
        """Columns that appear in list responses and that a request may select."""
        return [column for column in self.columns if column not in self.hidden_fields]

    @property
    def filter_fields(self) -> list[str]:
        """Columns that a request may filter on."""
        return [*_COMMON_FIELDS, *self.own_filter_fields]

    @property
    def sort_fields(self) -> list[str]:
        """Columns that a request may sort by. Links, arrays and JSON are not sortable."""
        scalar_fields = [
            field
            for field in self.listed_fields
            if self.columns[field] in (STRING_TYPE, TIMESTAMP_TYPE)
        ]
        return [field for field in scalar_fields if field != "metadata"]

    def complete(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Conform `df` to the published schema and append `extra_cols`.

        Sets status to 'active' and fills missing columns with typed nulls.
        """
        column_exprs = {column: f"`{column}`" for column in df.columns} | {
            "status": "'active'"
        }
        return df.selectExpr(
            *(
                f"{column_exprs.get(column, f'cast(NULL AS {data_type})')} AS `{column}`"
                for column, data_type in self.columns.items()
            ),
            *extra_cols,
        )


@dataclass(frozen=True)
class Collection:
    """A named view that consumers can query: an entity filtered by a fixed predicate."""

    name: str
    entity: Entity
    condition: str = "true"


ACADEMIC_SESSIONS = Entity(
    "academicSessions",
    {
        "title": STRING_TYPE,
        "type": STRING_TYPE,
        "startDate": STRING_TYPE,
        "endDate": STRING_TYPE,
        "parent": LINK_TYPE,
        "schoolYear": STRING_TYPE,
    },
    ("title", "type", "startDate", "endDate", "schoolYear"),
)

CLASSES = Entity(
    "classes",
    {
        "title": STRING_TYPE,
        "classCode": STRING_TYPE,
        "classType": STRING_TYPE,
        "location": STRING_TYPE,
        "grades": STRING_TYPE,
        "subjects": STRING_TYPE,
        "course": LINK_TYPE,
        "school": LINK_TYPE,
        "terms": LINK_ARRAY_TYPE,
        "subjectCodes": STRING_TYPE,
        "periods": STRING_TYPE,
        "resources": STRING_TYPE,
    },
    ("title", "classCode", "classType", "location", "periods"),
)

COURSES = Entity(
    "courses",
    {
        "title": STRING_TYPE,
        "schoolYear": LINK_TYPE,
        "courseCode": STRING_TYPE,
        "grades": STRING_TYPE,
        "subjects": STRING_TYPE,
        "org": LINK_TYPE,
        "subjectCodes": STRING_TYPE,
    },
    ("title", "courseCode"),
)

_DEMOGRAPHIC_FIELDS = (
    "birthDate",
    "sex",
    *RACES,
    "demographicRaceTwoOrMoreRaces",
    "hispanicOrLatinoEthnicity",
    "countryOfBirthCode",
    "stateOfBirthAbbreviation",
    "cityOfBirth",
)

DEMOGRAPHICS = Entity(
    "demographics",
    {
        **dict.fromkeys(_DEMOGRAPHIC_FIELDS, STRING_TYPE),
        "publicSchoolResidenceStatus": STRING_TYPE,
    },
    _DEMOGRAPHIC_FIELDS,
    scope=DEMOGRAPHICS_SCOPE,
)

ENROLLMENTS = Entity(
    "enrollments",
    {
        "class": LINK_TYPE,
        "user": LINK_TYPE,
        "school": LINK_TYPE,
        "role": STRING_TYPE,
        "primary": STRING_TYPE,
        "beginDate": STRING_TYPE,
        "endDate": STRING_TYPE,
    },
    ("role", "primary", "beginDate", "endDate"),
)

ORGS = Entity(
    "orgs",
    {
        "name": STRING_TYPE,
        "type": STRING_TYPE,
        "identifier": STRING_TYPE,
        "parent": LINK_TYPE,
        "children": STRING_TYPE,
    },
    ("name", "type", "identifier"),
)

USERS = Entity(
    "users",
    {
        "userMasterIdentifier": STRING_TYPE,
        "username": STRING_TYPE,
        "userIds": USER_IDS_TYPE,
        "enabledUser": STRING_TYPE,
        "givenName": STRING_TYPE,
        "familyName": STRING_TYPE,
        "middleName": STRING_TYPE,
        "preferredFirstName": STRING_TYPE,
        "preferredMiddleName": STRING_TYPE,
        "preferredLastName": STRING_TYPE,
        "pronouns": STRING_TYPE,
        "role": STRING_TYPE,
        "roles": ROLES_TYPE,
        "userProfiles": STRING_TYPE,
        "identifier": STRING_TYPE,
        "email": STRING_TYPE,
        "sms": STRING_TYPE,
        "phone": STRING_TYPE,
        "agentSourceIds": STRING_TYPE,
        "grades": "array<string>",
        "password": STRING_TYPE,
    },
    (
        "username",
        "enabledUser",
        "givenName",
        "familyName",
        "middleName",
        "preferredFirstName",
        "preferredMiddleName",
        "preferredLastName",
        "identifier",
        "email",
    ),
    # The scalar `role` is only used to filter the subsets; consumers read the `roles` array.
    hidden_fields=("role",),
)

ENTITIES = {
    entity.name: entity
    for entity in (
        ACADEMIC_SESSIONS,
        CLASSES,
        COURSES,
        DEMOGRAPHICS,
        ENROLLMENTS,
        ORGS,
        USERS,
    )
}

SUBSETS = {
    subset.name: subset
    for subset in (
        Collection("terms", ACADEMIC_SESSIONS, "type = 'term'"),
        Collection("gradingPeriods", ACADEMIC_SESSIONS, "type = 'gradingPeriod'"),
        Collection("schools", ORGS, "type = 'school'"),
        Collection("students", USERS, "role = 'student'"),
        Collection("teachers", USERS, "role = 'teacher'"),
    )
}

COLLECTIONS = {
    name: Collection(name, entity) for name, entity in ENTITIES.items()
} | SUBSETS
