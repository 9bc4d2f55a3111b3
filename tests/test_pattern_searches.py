"""Tests for POSIX regex translation, and for batched searches against a brute-force reference."""

import random
import re
from collections import Counter

import pytest

from rollbook.entities.roster import Roster
from rollbook.requests.patterns import (
    SEARCH_KEY,
    run_pattern_searches,
    get_logged_searches,
)
from tests.support import rows as r
from tests.support.results import values

# (pattern, matching text, non-matching text). The final SQL injection case is synthetic.
REGEX_DIALECT_CASES = [
    ("^[[:digit:]]+$", "2025", "dig:t"),
    ("[[:digit:]]", "7", "٧"),
    ("^[[:upper:]][[:lower:]]+$", "Ωμέγα", "ÉMILE"),
    ("[[:space:]]", "a b", "ab"),
    ("[^[:alpha:][:punct:]]", "é!1", "é!$"),
    ("t$", "end.t", "end.t\n"),
    ("^b", "b", "a\nb"),
    ("a.b", "a\nb", "ab"),
    ("[]x]", "]", "["),
    ("[^]x]", "[", "]x"),
    (r"[\d]", "\\", "7"),
    ("[a&&b]", "&", "7"),
    ("[a[b]", "[", "]"),
    ("[%--]", "&", "7"),
    ("[7-]", "-", "8"),
    ("[[.-.][=e=]]", "-", "é"),
    ("[Z-a]", "\\", "b"),
    ("^.$", "𠮷", "ab"),
    ("[^𠮷]", "b", "𠮷"),
    ("^(ab){2,3}$", "ababab", "ab"),
    ("a{,2}", "a{,2}", "aa"),
    ("a)", "(a)", "aa"),
    (r"\(a\)|\$", "(a)", "aa"),
    (r"^\w+\s\d$", "é 7", "é!1"),
    ("^$", "", "\n"),
    ("'; DROP TABLE t --", "x'; DROP TABLE t --", "b"),
]
MALFORMED_PATTERNS = [
    *(
        "(a",
        "[a",
        "[]",
        "[[:digit:]",
        "[[:nope:]]",
        "[b-a]",
        "[[:digit:]-z]",
        "[[.ab.]]",
        "a\\",
    ),
    *(
        "*a",
        "(?i)a",
        "a|+",
        "a*+",
        "a{2,1}",
        "a{1",
        "a{256}",
        r"(a)\1",
        "(" * 5000 + ")" * 5000,
    ),
]


def create_searches_df(spark, rows):
    return spark.createDataFrame(
        rows, ", ".join(f"{name} string" for name in SEARCH_KEY)
    )


def collect_matching_names(spark, extract, names, patterns):
    """Search schools with the given names and return (pattern, name, match count) tuples."""
    roster = Roster.live(extract(r.schools(names)))
    result_df = run_pattern_searches(
        roster, create_searches_df(spark, [("orgs", "name", p) for p in patterns])
    )
    names_by_id = {r.md5(school_id): name for school_id, name in enumerate(names)}
    matches = values(result_df, "pattern", "sourcedId", "matching_rows")
    return [
        (pattern, names_by_id.get(sourced_id), count)
        for pattern, sourced_id, count in matches
    ]


def generate_random_pattern(rng, depth=2):
    """Return a random POSIX regex that is equivalent in Python after replacing `$` with `\\Z`."""

    def generate_term():
        if rng.random() < 0.1:
            return rng.choice("^$")
        atom = rng.choice([*"aabbcé", ".", "[ab]", "[^a]", "[c]", r"\."])
        if depth and rng.random() < 0.2:
            atom = f"({generate_random_pattern(rng, depth - 1)})"
        return atom + rng.choice(
            [""] * 12 + ["*", "+", "?", "{2}", "{0,1}", "{01,}", "{0}"]
        )

    branches = range(rng.choice([1, 1, 2, 3]))
    return "|".join(
        "".join(generate_term() for _ in range(rng.randint(0, 6))) for _ in branches
    )


def generate_random_cases(patterns, texts):
    rng = random.Random(0)
    names = {
        "".join(rng.choices("aabbcé.\n", k=rng.randint(0, 8))) for _ in range(texts)
    }
    regexes = {generate_random_pattern(rng) for _ in range(patterns)}
    compiled = {
        pattern: re.compile(pattern.replace("$", r"\Z"), re.DOTALL)
        for pattern in regexes
    }
    return sorted(names), {
        p: [name for name in names if compiled[p].search(name)] for p in regexes
    }


def test_searches_follow_posix_semantics_and_tolerate_malformed_patterns(
    spark, extract
):
    names = sorted({text for _, *texts in REGEX_DIALECT_CASES for text in texts})
    patterns = [
        *(pattern for pattern, _, _ in REGEX_DIALECT_CASES),
        *MALFORMED_PATTERNS,
        None,
        "zzz",
    ]
    results = collect_matching_names(spark, extract, names, patterns)
    for pattern, match, non_match in REGEX_DIALECT_CASES:
        assert (pattern, match, 1) in results and (
            pattern,
            non_match,
            1,
        ) not in results, pattern
    unmatched = {pattern: count for pattern, name, count in results if name is None}
    assert unmatched == {**dict.fromkeys([*MALFORMED_PATTERNS, None]), "zzz": 0}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_batched_searches_match_brute_force(spark, extract):
    names, matches = generate_random_cases(patterns=600, texts=200)
    expected = [(p, name, 1) for p in matches for name in matches[p]]
    expected += [(pattern, None, 0) for pattern in matches if not matches[pattern]]
    assert Counter(collect_matching_names(spark, extract, names, matches)) == Counter(
        expected
    )


def test_searches_count_duplicate_rows_per_collection(spark, extract):
    yearly_records = [
        r.record(1, "studentSchool", descriptor_id=1, school_year=year)
        for year in (2024, 2025)
    ]
    people = [
        r.person(1, middle_name=""),
        r.person(2, "contact"),
        r.code(1, "Grade", "Ninth"),
    ]
    student_id = r.md5("STU-U1")
    parent_id = r.md5("PAR-U2")
    expected = [
        ("nowhere", "title", "a", None, None),
        ("students", "familyName", "^Q", student_id, 2),
        ("teachers", "familyName", "^Q", None, 0),
        ("users", "dateLastModified", "2", None, None),
        *(
            ("users", "familyName", "^Q", *match)
            for match in sorted([(student_id, 2), (parent_id, 1)])
        ),
        ("users", "middleName", "", student_id, 2),
        ("users", "sourcedId", parent_id, parent_id, 1),
    ]
    searches_df = create_searches_df(spark, [row[:3] for row in expected])
    roster = Roster.live(extract(*people, yearly_records))
    result_df = run_pattern_searches(roster, searches_df)
    assert values(result_df, *result_df.columns) == expected
    assert run_pattern_searches(roster, searches_df.limit(0)).isEmpty()


def test_extracts_logged_search_clauses_from_otherwise_invalid_calls(extract):
    calls_df = extract(
        r.read(
            1,
            "users",
            q_filter="shoeSize=9 AND email ~ '^a'",
            scopes=None,
            resource_id="x",
        ),
        r.read(
            2,
            "users",
            q_filter="email~^a OR dateLastModified~2 OR password~b OR email='~'",
        ),
        r.read(3, "nowhere", q_filter="email~c"),
    )["api_calls"]
    assert values(get_logged_searches(calls_df), *SEARCH_KEY) == [
        ("users", "email", "^a")
    ]
