"""Tests that streams produce the same table regardless of batching, replays or restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.operators.sizing import SHUFFLE_PARTITIONS_KEY
from rollbook.sources.parquet import read_extract
from rollbook.storage.keyed import KeyedTable
from rollbook.streaming.late_terms import SessionResolver, stream_late_terms
from rollbook.streaming.memberships import stream_class_sizes, stream_enrollments
from rollbook.streaming.students import stream_student_users
from rollbook.streaming.writes import (
    stream_academic_sessions,
    stream_association_changes,
    stream_refresh_windows,
)
from tests.support import rows as r
from tests.support.results import expected, only, values

STREAMED_TABLES = {
    stream_enrollments: "section_associations",
    stream_class_sizes: "section_associations",
    stream_student_users: "person_records",
    stream_academic_sessions: "api_calls",
    stream_association_changes: "api_calls",
    stream_late_terms: "api_calls",
    stream_refresh_windows: "api_calls",
}


def delete_last_checkpoint_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    (commits_dir,) = Path(output_dir).glob("checkpoints/*/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_failed_batch_is_reprocessed_on_restart(spark, source, output_dir, monkeypatch):
    source_dir = source(r.seat(1), r.seat(1), r.seat(2, "staff"))

    def fail_upsert(*_):
        raise OSError("storage unavailable")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        stream_class_sizes(spark, source_dir, output_dir)
    assert values(
        stream_class_sizes(spark, source_dir, output_dir), "students", "teachers"
    ) == [(1, 1)]


def test_late_post_does_not_restore_deleted_association(
    spark, source, store, output_dir
):
    resource = "studentSectionAssociations"
    delete_call = r.write(9, resource, r.student_section_body(1), http_method="DELETE")
    source_dir = source(r.person(1), r.section(), delete_call)
    stream_association_changes(spark, source_dir, output_dir)
    r.write_source(
        source_dir,
        [r.write(1, resource, r.student_section_body(1)), r.write(2, resource, "{")],
    )
    state = only(stream_association_changes(spark, source_dir, output_dir))
    assert (state["status"], state["last_call_id"]) == ("tobedeleted", 9)
    quarantine = KeyedTable(store["quarantine/live/associations"], ["call_id"])
    assert values(quarantine.read(), "call_id", "reason") == [(2, "malformed")]


def test_session_rows_are_removed_when_updated_to_unmapped_term(
    spark, source, output_dir
):
    descriptors = r.code(1, "Term", "Autumn", "term", "semester") + r.code(
        2, "Term", "Other"
    )
    source_dir = source(r.school(), descriptors, r.session(1))
    initial_df = stream_academic_sessions(spark, source_dir, output_dir)
    assert values(initial_df, "type") == ["semester", "term"]
    updated_body = r.session_body(termDescriptor="uri://core/Term#Other")
    r.write_source(source_dir, [r.write(1, "sessions", updated_body)])
    assert stream_academic_sessions(spark, source_dir, output_dir).isEmpty()


def test_do_not_publish_home_email_clears_published_email(spark, source, output_dir):
    source_dir = source(
        *(r.person(1), r.code(1, "Mail", "Home/Personal"), r.code(2, "Mail", "Campus")),
        r.record(1, "studentEmail", descriptor_id=2, email_address="campus"),
    )
    assert (
        only(stream_student_users(spark, source_dir, output_dir))["email"] == "campus"
    )
    r.write_source(
        source_dir, [r.record(1, "studentEmail", descriptor_id=1, do_not_publish=True)]
    )
    assert only(stream_student_users(spark, source_dir, output_dir))["email"] is None


@pytest.mark.parametrize("job", [stream_enrollments, stream_class_sizes])
def test_stream_without_input_files_returns_empty_table(spark, source, job):
    source_dir = source()
    for file in Path(source_dir).glob("section_associations.parquet/*"):
        file.unlink()
    assert job(spark, source_dir).isEmpty()


def test_state_partitions_use_default_parallelism_unless_configured(
    spark, source, tmp_path, configure
):
    def run_and_count_state_partitions(run_name):
        stream_class_sizes(spark, source(r.seat(1)), str(tmp_path / run_name))
        return len(list(tmp_path.glob(f"{run_name}/checkpoints/*/*/state/0/[0-9]*")))

    configure({SHUFFLE_PARTITIONS_KEY: "3"})
    assert run_and_count_state_partitions("set") == 3
    spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
    assert (
        run_and_count_state_partitions("unset") == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None


def test_session_is_buffered_until_term_arrives_then_applied_in_call_order(
    spark, source, store, output_dir, scratch_dir
):
    def make_session_call(call_id, term_code, **overrides):
        body = r.session_body(
            termDescriptor=f"uri://core/Term#{term_code}", **overrides
        )
        return r.write(call_id, "sessions", body)

    def make_term_calls(call_id, code):
        body = {
            "namespace": "uri://core/Term",
            "codeValue": code,
            "shortDescription": code,
        }
        body |= {
            "value": code,
            "mappedNamespace": "uri://roster/Term",
            "mappedValue": "semester",
        }
        return [
            r.write(call_id, "descriptors", body),
            r.write(-call_id, "descriptorMappings", body),
        ]

    source_dir = source(r.school(), r.code(1, "Term", "Autumn", "term"), r.session(1))

    def ingest(*calls):
        published_df = stream_late_terms(
            spark, r.write_source(source_dir, calls), output_dir
        )
        pending_df = SessionResolver(read_extract(spark, source_dir), store).waiting()
        return values(published_df, "title", "type"), values(pending_df, "call_id")

    unknown_school_call = make_session_call(
        3, "Late", schoolReference={"schoolId": 404}
    )
    assert ingest(
        make_session_call(1, "Late"),
        make_session_call(2, "No. #2"),
        unknown_school_call,
    ) == ([("Autumn", "term")], [1, 2])
    assert ingest(make_term_calls(8, "No. #2")) == ([("No. #2", "semester")], [1])
    assert ingest(make_term_calls(9, "Late")) == ([("No. #2", "semester")], [])
    quarantine = KeyedTable(store["quarantine/live/resolved_sessions"], ["call_id"])
    assert values(quarantine.read(), "call_id") == [3]
    assert list(scratch_dir.iterdir()) == []
