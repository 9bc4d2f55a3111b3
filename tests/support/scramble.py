"""Generate a fuzzed extract. Small value pools make ties, collisions and missing data common."""

import random
from datetime import datetime, timedelta

from rollbook.entities.catalog import COLLECTIONS
from rollbook.sources.normalized import RECORD_TABLES
from rollbook.sources.schemas import (
    ASSOCIATION_KEY,
    OFFERING_KEY,
    SECTION_KEY,
    SESSION_KEY,
    TABLE_SCHEMAS,
)
from rollbook.sources.standard_codes import VOCABULARY
from tests.support import rows as r

_ORG_IDS = [8, 10, 11, 21, 22, 23, 24]
_ORG_REFERENCE_IDS = [*_ORG_IDS, 404, None]
_SCHOOL_IDS = [8, 10, 11, 404]
_PERSON_USIS = range(1, 60)
_CODES = ["Autumn", "autumn", "Home/Personal", "Work", "B #2", "é "]
_DESCRIPTOR_KINDS = list(VOCABULARY)
_DESCRIPTOR_IDS = range(len(_DESCRIPTOR_KINDS) * len(_CODES) + 2)
_DAYS = [r.day(day_number) for day_number in (1, 2, 31, 34, 35, 60)]
# The first timestamp falls in New York's daylight saving time gap.
_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 999),
    r.DEFAULT_MODIFIED_AT,
    r.DEFAULT_SENT_AT,
]
_NAMES = ["Brevanto", "brevanto ", "Brevant", "Ñu", "ñ", 'M"x\\', "𠮷", "ｱ"]
_FLAGS = [True, False, None]

_VALUE_POOLS = {
    "org_type": ["school", "school", "district", "state", "serviceCenter"],
    "school_id": _SCHOOL_IDS,
    "school_year": [2024, 2025],
    "session_name": ["Fall", "FALL"],
    "local_course_code": ["ÉA", "éa"],
    "section_identifier": ["A", "B"],
    "course_code": ["C1", "c1", "C2"],
    "course_org_id": _ORG_IDS,
    "course_title": ["Inquiry 2", "INQUIRY 2", "Art,\t2"],
    "local_course_title": [None, "", "Art"],
    "classroom_code": [None, "Online", "online"],
    "class_periods": [None, [], [None], ["P1", "P1"], ["P,2", "", None]],
    "calendar_code": ["a", "b"],
    "calendar_date": _DAYS,
    "total_instructional_days": [1, 2],
    "usi": _PERSON_USIS,
    "student_usi": [*_PERSON_USIS, None],
    "person_type": ["student", "student", "staff", "contact", "visitor"],
    "unique_id": [f"{letter}{number}" for letter in "Uu" for number in range(20)],
    "birth_date": [None, *_DAYS[:2]],
    "kind": list(RECORD_TABLES),
    "email_address": [None, "", " ", "a@x.test", "A@x.test ", "b@x.test", "b@x.test\n"],
    "contact_title": [None, "Work", "Desk"],
    "create_date": [None, *_TIMES],
    "last_modified_date": _TIMES,
    "term_descriptor_id": _DESCRIPTOR_IDS[-8:],
    **dict.fromkeys(["org_name", "first_name", "last_surname"], _NAMES),
    **dict.fromkeys(
        ["org_id", "district_id", "state_id", "parent_district_id"], _ORG_REFERENCE_IDS
    ),
    **dict.fromkeys(
        ["begin_date", "end_date", "entry_date", "exit_date"], [None, *_DAYS]
    ),
    **dict.fromkeys(["is_primary", "is_hispanic", "do_not_publish"], _FLAGS),
}


def write_fuzzed_extract(output_dir, seed):
    """Write a random extract that respects each table's key but few other constraints."""
    rng = random.Random(seed)

    def generate_rows(table, count, key_columns=None, **pool_overrides):
        """Generate `count` random rows, keeping only the first per key if `key_columns` is given."""
        rows = {}
        for index in range(count):
            row = {
                name: rng.choice(pool_overrides.get(name) or _get_value_pool(name))
                for name in TABLE_SCHEMAS[table]
            }
            rows.setdefault(
                tuple(map(row.get, key_columns)) if key_columns else index, (table, row)
            )
        return list(rows.values())

    orgs = generate_rows(
        "education_orgs", 9, ["org_id"], org_id=_SCHOOL_IDS[:-1], org_type=["school"]
    )
    orgs += generate_rows("education_orgs", 30, ["org_id"], org_id=_ORG_IDS[3:])
    associations = generate_rows("section_associations", 2500, ASSOCIATION_KEY)
    rows = [
        _codes(rng),
        [(table, row | {"org_uuid": f"uuid-{row['org_id']}"}) for table, row in orgs],
        generate_rows(
            "school_sessions", 20, SESSION_KEY, begin_date=_DAYS, end_date=_DAYS
        ),
        generate_rows("calendar_dates", 250),
        generate_rows("course_catalog", 6, ["course_code", "org_id"], org_id=_ORG_IDS),
        generate_rows("course_offerings", 50, OFFERING_KEY),
        generate_rows("sections", 90, SECTION_KEY),
        _deduplicate_people(generate_rows("people", 150, ["usi"])),
        generate_rows("person_records", 2500, school_year=[None, 2024, 2025]),
        associations + associations[:99],
        [_generate_api_call(rng, call_id) for call_id in range(900)] * 2,
    ]
    return r.write_source(output_dir, rows)


def _get_value_pool(column):
    fallback = (
        [*_DESCRIPTOR_IDS, None]
        if column.endswith("descriptor_id")
        else [None, "", "x"]
    )
    return _VALUE_POOLS.get(column, fallback)


def _codes(rng):
    codes = [(kind, code) for kind in _DESCRIPTOR_KINDS for code in _CODES]
    return [
        row
        for descriptor_id, (kind, code) in enumerate(codes)
        for row in r.code(
            descriptor_id, kind, code, *rng.sample(VOCABULARY[kind], rng.randrange(3))
        )
    ]


def _deduplicate_people(candidates):
    people_by_key = {
        (row["person_type"], row["unique_id"]): (table, row)
        for table, row in candidates
    }
    return list(people_by_key.values())


def _generate_api_call(rng, call_id):
    choice = rng.choice
    sent_at = r.DEFAULT_SENT_AT + timedelta(minutes=choice([-1440, 0, 14, 15]))
    timestamps = {
        "sent_at": sent_at,
        "logged_at": sent_at + timedelta(minutes=choice([0, 1, 20])),
    }
    if call_id % 2:
        return r.read(
            call_id,
            choice([*COLLECTIONS, "users", "other"]),
            **timestamps,
            **_generate_request_params(choice),
        )
    resource, body = choice(_generate_payloads(choice))
    if rng.random() < 0.2:
        body[choice(list(body))] = choice([None, "", 7, {}])
    return r.write(
        call_id,
        resource,
        body,
        http_method=choice(["POST", "POST", "DELETE"]),
        **timestamps,
    )


def _generate_request_params(choice):
    def generate_predicate():
        since = choice(["2024-03-10T02:30:00Z", "2025-01-01"])
        return choice(
            [
                f"dateLastModified{choice(['>', '>='])}'{since}'",
                f"{choice(['givenName', 'familyName'])}={choice(['', ' '])}'{choice(_NAMES)}'",
                f"{choice(['email', 'username'])}='{choice(['', 'a@x.test', 'b@x.test'])}'",
            ]
        )

    return {
        "resource_id": choice([None] * 9 + [r.md5(8), r.md5("STU-U1"), r.md5(2025)]),
        "q_filter": choice(
            [
                None,
                "",
                generate_predicate(),
                generate_predicate() + choice([" AND ", " OR "]) + generate_predicate(),
            ]
        ),
        "q_order_by": choice([None, "Desc"]),
        "q_limit": choice([None, "0", "003", "x"]),
        "q_offset": choice([None, "2", "9999"]),
    }


def _generate_payloads(choice):
    namespace = f"uri://core/{choice(['Term', 'StaffClass'])}"
    code = choice([*_CODES, "New"])
    school_id, school_year, session_name = (
        choice(_VALUE_POOLS[column]) for column in SESSION_KEY
    )
    section = {
        "schoolId": school_id,
        "schoolYear": school_year,
        "sessionName": session_name,
    }
    section |= {"localCourseCode": choice(["ÉA", "éa"]), "sectionIdentifier": "A"}
    association = r.student_section_body(
        choice(range(20)), sectionReference=section, beginDate=str(choice(_DAYS[:2]))
    )
    session = r.session_body(
        schoolReference={"schoolId": school_id},
        schoolYearTypeReference={"schoolYear": school_year},
        sessionName=choice([session_name, "New"]),
        termDescriptor=f"{namespace}#{code}",
    )
    mapping = {
        "value": code,
        "mappedNamespace": namespace.replace("core", "roster"),
        "mappedValue": choice(["term", "aide", "?"]),
    }
    return [
        (
            "descriptors",
            {
                "namespace": namespace,
                "codeValue": code,
                "shortDescription": session_name,
            },
        ),
        ("descriptorMappings", {"namespace": namespace, **mapping}),
        ("sessions", session),
        *[("studentSectionAssociations", association)] * 5,
    ]
