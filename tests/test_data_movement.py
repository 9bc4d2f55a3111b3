"""Shuffle and storage size limits per enrollment when no source table can be broadcast."""

import gzip
from hashlib import md5
from pathlib import Path

import pytest

from rollbook.entities import roster
from rollbook.entities.catalog import ENROLLMENTS
from rollbook.functions.ids import pack_id, unpack_id
from rollbook.operators import joins, sizing
from rollbook.operators.id_order import sort_by_id
from rollbook.plans.history import enrollment_history
from rollbook.plans.refresh import enrollments, refresh_full, summarize_snapshot
from rollbook.quality.conformance import entity_conformance
from rollbook.quality.integrity import FOREIGN_KEYS
from rollbook.relations.rosters import class_rosters, user_classes
from rollbook.reports.teaching import teacher_loads
from rollbook.requests.batches import resolve_lookups
from rollbook.requests.saved import page_limit_offset
from rollbook.requests.syncs import sync_gaps
from rollbook.sources.parquet import read_extract
from rollbook.storage.keyed import GroupedTable
from rollbook.streaming.memberships import stream_enrollments
from tests.support.results import collect_by_key, only, values
from tests.support.rows import offering, person, school, seat, section, write_source
from tests.support.traffic import traffic

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

STUDENTS, SECTIONS = 500, 40
ENROLLMENT_COUNT = STUDENTS * SECTIONS


def make_skewed_school_rows():
    """Return source rows for a school where every student is enrolled in every section."""
    section_keys = [{"section_identifier": f"S{i}"} for i in range(SECTIONS)]
    students = [person(usi) for usi in range(STUDENTS)]
    enrollment_rows = [
        seat(usi, **key) for usi in range(STUDENTS) for key in section_keys
    ]
    return [
        school(),
        offering(),
        [section(**key) for key in section_keys],
        students,
        enrollment_rows,
    ]


@pytest.fixture
def crowded(source, monkeypatch):
    """Return a factory that writes the skewed school plus extra rows as an extract read as large."""
    monkeypatch.setattr(sizing, "fills_all_cores", lambda _: True)
    return lambda *extra_rows: source(*make_skewed_school_rows(), *extra_rows)


def test_enrollments_stay_within_shuffle_and_storage_limits(spark, crowded, output_dir):
    with traffic(spark) as metrics:
        published_df = enrollments(spark, crowded(), output_dir)
    assert published_df.count() == ENROLLMENT_COUNT
    assert metrics.shuffled < 35 * ENROLLMENT_COUNT
    assert (
        sum(file.stat().st_size for file in Path(output_dir).rglob("part-*"))
        < 42 * ENROLLMENT_COUNT
    )


@pytest.mark.parametrize("block_bits", [1, 18])
def test_join_to_keys_matches_inner_join_even_with_saturated_bloom_filter(
    spark, monkeypatch, block_bits
):
    monkeypatch.setattr(joins, "_BLOCK_BITS", block_bits)
    df = spark.range(3000).selectExpr("id", "int(nullif(id % 1000, 7)) AS key")
    keys_df = (
        spark.range(1200)
        .filter("id % 5 > 0")
        .selectExpr("nullif(id % 900, 501) AS key")
    )
    result_df = joins.join_to_keys(df, keys_df, ["key"])
    assert values(result_df, "id", "key") == values(
        df.join(keys_df, "key"), "id", "key"
    )


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    return enrollments(
        spark,
        write_source(tmp_path_factory.mktemp("school"), make_skewed_school_rows()),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_lookup_join_matches_standard_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "_BLOCK_BITS", 1)
    df = spark.range(3000).selectExpr("id", "int(nullif(id % 1000, 7)) AS key")
    lookup_df = spark.range(300).selectExpr("nullif(id % 200, 9) AS key", "id AS other")
    result_df = joins.bloom_lookup_join(df, lookup_df, ["key"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert values(result_df, *result_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_pack_id_round_trips_arbitrary_strings(spark):
    ids = [None, "", "0a" * 16, "0A" * 16, "0a" * 16 + "\n", "abc", "é" * 8]
    df = spark.createDataFrame([(value,) for value in ids], "id string")
    unpacked_df = df.select(pack_id("id").alias("id")).select(unpack_id("id"))
    assert [value for (value,) in unpacked_df.collect()] == ids


def test_read_after_upsert_does_not_shuffle_unchanged_rows(spark, snapshot, store):
    table = GroupedTable(store["merged"], ["sourcedId"])
    table.start_from(snapshot)
    changed_df = table.upsert(
        snapshot.filter("sourcedId < '01'").replace("active", "tobedeleted")
    )
    with traffic(spark) as metrics:
        statuses = collect_by_key(table.read(), "sourcedId", "status")
    initial, updated = (
        collect_by_key(df, "sourcedId", "status") for df in (snapshot, changed_df)
    )
    assert statuses == initial | updated
    assert metrics.shuffled < 10 * ENROLLMENT_COUNT


def test_snapshot_summary_shuffles_ids_as_binary(spark, snapshot):
    with traffic(spark) as metrics:
        summary = only(summarize_snapshot(snapshot, "role", ["student"]))
    assert summary["row_count"] == summary["id_count"] == ENROLLMENT_COUNT
    assert metrics.shuffled < 30 * ENROLLMENT_COUNT


def test_lookups_shuffle_only_requested_rows(spark, snapshot, monkeypatch):
    monkeypatch.setattr(roster, "ENTITIES", {"enrollments": ENROLLMENTS})
    calls_df = snapshot.filter("sourcedId < '01'").selectExpr(
        "xxhash64(sourcedId) AS call_id",
        "'GET' AS http_method",
        "'enrollments' AS resource_name",
        "sourcedId AS resource_id",
    )
    with traffic(spark) as metrics:
        matches = values(
            resolve_lookups(roster.Roster(lambda _: snapshot), calls_df), "matches"
        )
    assert matches == [1] * calls_df.count()
    assert metrics.shuffled < 10 * ENROLLMENT_COUNT


def test_history_does_not_shuffle_unrequested_versions(spark, crowded):
    with traffic(spark) as metrics:
        assert len(enrollment_history(spark, crowded()).collect()) == ENROLLMENT_COUNT
    assert metrics.shuffled < 120 * ENROLLMENT_COUNT


def test_user_classes_shuffles_enrollments_once(spark, crowded):
    with traffic(spark) as metrics:
        class_id_lists = values(user_classes(spark, crowded()), "class_ids")
    assert list(map(len, class_id_lists)) == [SECTIONS] * STUDENTS
    assert metrics.shuffled < 19 * ENROLLMENT_COUNT


def test_orphan_check_does_not_shuffle_valid_rows(spark, crowded):
    extract = read_extract(spark, crowded(seat(7, section_identifier="gone")))
    with traffic(spark) as metrics:
        assert only(FOREIGN_KEYS["association_section"].orphans(extract))["usi"] == 7
    assert metrics.shuffled < ENROLLMENT_COUNT


def test_class_rosters_shuffles_member_ids_as_binary(spark, crowded):
    with traffic(spark) as metrics:
        student_id_lists = values(class_rosters(spark, crowded()), "student_ids")
    expected_ids = sorted(
        md5(f"STU-U{usi}".encode()).hexdigest() for usi in range(STUDENTS)
    )
    assert student_id_lists == [expected_ids] * SECTIONS
    assert metrics.shuffled < 30 * ENROLLMENT_COUNT


def test_teacher_loads_does_not_shuffle_enrollments_for_student_join(spark, crowded):
    teacher_rows = [person(9000, "staff"), seat(9000, "staff", section_identifier="S1")]
    orphan_enrollment = seat(9001, section_identifier="S1")
    with traffic(spark) as metrics:
        assert (
            only(teacher_loads(spark, crowded(teacher_rows, orphan_enrollment)))[
                "students"
            ]
            == STUDENTS
        )
    assert metrics.shuffled < 26 * ENROLLMENT_COUNT


def test_full_refresh_stays_within_shuffle_limit(spark, crowded):
    with traffic(spark) as metrics:
        assert (
            only(refresh_full(spark, crowded(), entities=["enrollments"]))["id_count"]
            == ENROLLMENT_COUNT
        )
    assert metrics.shuffled < 60 * ENROLLMENT_COUNT


def test_conformance_check_shuffles_enrollments_once(spark, crowded):
    with traffic(spark) as metrics:
        assert (
            values(entity_conformance(spark, crowded()), "checked_rows")[-1]
            == ENROLLMENT_COUNT
        )
    assert metrics.shuffled < 13 * ENROLLMENT_COUNT


def test_deep_pagination_shuffles_enrollments_once(spark, crowded):
    with traffic(spark) as metrics:
        assert values(page_limit_offset(spark, crowded()), "place") == list(
            range(2001, 2101)
        )
    assert metrics.shuffled < 38 * ENROLLMENT_COUNT


def test_streaming_does_not_shuffle_enrollments_for_section_join(spark, crowded):
    with traffic(spark) as metrics:
        assert stream_enrollments(spark, crowded()).count() == ENROLLMENT_COUNT
    assert metrics.shuffled < 27 * ENROLLMENT_COUNT


def test_sync_gaps_counts_collections_without_shuffling_section_keys(spark, crowded):
    with traffic(spark) as metrics:
        assert sync_gaps(spark, crowded()).collect() == []
    assert metrics.shuffled < 4 * ENROLLMENT_COUNT
