"""End-to-end CLI tests, from source extract to printed output."""

import json

import pytest

from rollbook import cli
from rollbook.jobs import discover_jobs
from rollbook.plans.people import PersonSnapshot
from tests.support import rows as r
from tests.support.results import values


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a function that runs a CLI command in the test Spark session and returns its output lines."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run_command(command, status=0):
        assert cli.main(command.split()) == status
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).splitlines()

    return run_command


def test_refresh_then_query(run, source, output_dir):
    source_dir = source(r.school(11), r.school(12), r.org(1, "district"))
    output_arg = f"--output {output_dir}"
    assert "nothing is published" in run(f"query orgs {output_arg}", status=1)[-1]

    run(f"refresh --entity orgs --repair-links --source {source_dir} {output_arg}")
    output_lines = run(
        f"query schools --fields name --sort name --order-by desc {output_arg}"
    )
    assert output_lines == ['{"name":"Org 12"}', '{"name":"Org 11"}']
    (school,) = run(f"query orgs --id {r.md5(11)} {output_arg}")
    assert json.loads(school)["parent"]["sourcedId"] == r.md5(1)
    assert run(f"query orgs --filter age=1 {output_arg}", status=1)[-1].startswith(
        "invalid_filter_field"
    )


def test_schema_error_fails_refresh_but_publishes_other_entities(
    run, source, output_dir
):
    source_dir = source(r.school())
    r.rewrite_table(
        source_dir, "calendar_dates", lambda table: table.drop("event_descriptor_id")
    )
    refresh_args = "--entity academicSessions --entity orgs --as-of 2025-03-01"
    errors = run(
        f"refresh {refresh_args} --source {source_dir} --output {output_dir}", status=1
    )
    assert errors[-1].startswith("calendar_dates.event_descriptor_id should be")
    assert run(f"query orgs --fields name --output {output_dir}") == [
        '{"name":"Org 11"}'
    ]


def test_job_runs_on_published_roster(run, source, output_dir):
    source_dir = source(r.school(), r.offering(), r.section(classroom_code="Attic"))
    run(f"refresh --entity classes --source {source_dir} --output {output_dir}")
    output_lines = run(
        f"run filter_not_equal --source {source()} --published {output_dir}"
    )
    assert "Attic" in "".join(output_lines)


def test_next_refresh_includes_loaded_files(run, source, output_dir, tmp_path):
    source_dir = source(r.school(), r.code(1, "Term", "Autumn", "term"))
    (tmp_path / "sessions.jsonl").write_text(json.dumps(r.session_body()))
    path_args = f"--source {source_dir} --output {output_dir}"
    run(f"load sessions --files {tmp_path / 'sessions.jsonl'} {path_args}")
    run(f"refresh --entity academicSessions --with-loads {path_args}")
    assert run(f"query terms --fields title --output {output_dir}") == [
        '{"title":"Autumn"}'
    ]


def test_standard_codes_map_source_without_descriptor_mappings(run, source, output_dir):
    source_dir = source(r.school(), r.code(1, "Term", "First Trimester"), r.session(1))
    output_arg = f"--output {output_dir}"
    run(
        f"refresh --entity academicSessions --standard-codes --source {source_dir} {output_arg}"
    )
    assert run(f"query gradingPeriods --fields title {output_arg}") == [
        '{"title":"First Trimester"}'
    ]


def test_lists_all_jobs_with_descriptions(run):
    job_descriptions = dict(line.split(maxsplit=1) for line in run("jobs"))
    assert (
        job_descriptions.keys()
        == discover_jobs().keys()
        >= {"refresh_full", "stream_enrollments"}
    )


def test_merge_applies_person_changes_between_extracts(run, source, store, output_dir):
    previous_dir, latest_dir = (
        source(r.person(1, first_name=name)) for name in ("Ada", "Bo")
    )
    run(f"merge --previous {previous_dir} --source {latest_dir} --output {output_dir}")
    assert values(PersonSnapshot(store, "users").read(), "givenName") == ["Bo"]


def test_scheduled_roster_supports_time_travel_locale_sort_and_regex_search(
    run, source, output_dir
):
    schools = r.schools(["Zed 7", "école"])
    source_dir = source(schools, r.read(1, "schools", q_filter="name~'[[:digit:]]'"))
    output_arg = f"--output {output_dir}"
    run(f"schedule --now 2025-03-01 --source {source_dir} {output_arg}")
    assert [json.loads(line)["state"] for line in run(f"versions {output_arg}")] == [
        "current"
    ] * 7
    output_lines = run(
        f"query schools --at 2025-03-02 --fields name --sort name --locale fr {output_arg}"
    )
    assert output_lines == ['{"name":"école"}', '{"name":"Zed 7"}']
    assert (
        "no version" in run(f"query schools --at 2025-02-28 {output_arg}", status=1)[-1]
    )
    assert r.md5(0)[:10] in "".join(run(f"search --source {source_dir} {output_arg}"))


def test_valid_at_queries_enrollment_history(run, source, output_dir):
    enrollment_call = r.write(
        1, "studentSectionAssociations", r.student_section_body(1)
    )
    output_arg = f"--output {output_dir}"
    run(
        f"run enrollment_history --source {source(r.section(), r.person(1), enrollment_call)} {output_arg}"
    )
    assert run(f"query enrollments --valid-at 2025-03-02 {output_arg}") == []
    assert len(run(f"query enrollments --valid-at 2025-03-03 {output_arg}")) == 1


def test_diff_compares_published_rosters_by_digest(run, source, store, output_dir):
    for subdir, schools in (
        ("old", [r.school(11)]),
        ("new", [r.school(11), r.school(12)]),
    ):
        path_args = f"--source {source(schools)} --output {output_dir}/{subdir}"
        run(f"refresh --entity orgs --digests {path_args}")
    assert store["new/digests/orgs"].current().label == store["new/orgs"].current().name
    run(f"diff --entity orgs --baseline {output_dir}/old --output {output_dir}/new")
    changes_df = store["new/results/changed_ids"].read()
    assert values(changes_df, "sourcedId", "change") == [(r.md5(12), "insert")]
