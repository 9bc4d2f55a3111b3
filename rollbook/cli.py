"""Command-line interface for schedulers and operators."""

from __future__ import annotations

import inspect
import json
import logging
import sys
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollbook.concurrency import map_concurrently
from rollbook.entities.catalog import COLLECTIONS, ENTITIES
from rollbook.entities.roster import SOURCE_TABLES, Roster
from rollbook.functions.documents import to_json_document
from rollbook.ingest.load import with_loaded_tables
from rollbook.ingest.quarantine import LOADS
from rollbook.ingest.seeds import with_default_crosswalk
from rollbook.jobs import discover_jobs, has_parameter
from rollbook.plans.digests import changed_ids, digested
from rollbook.plans.history import HISTORY_TABLE, enrollments_as_of
from rollbook.plans.install import install
from rollbook.plans.people import PersonSnapshot
from rollbook.plans.propagation import changes_between
from rollbook.plans.refresh import refresh
from rollbook.plans.schedule import GRACE_PERIOD, scheduled_refresh, version_report
from rollbook.plans.timetable import TimetableSnapshot
from rollbook.requests.patterns import (
    SEARCH_KEY,
    run_pattern_searches,
    get_logged_searches,
)
from rollbook.requests.query import Request, RequestError, get_one, page
from rollbook.requests.replay import response_differences
from rollbook.session import build_session
from rollbook.sources.jdbc import Database
from rollbook.sources.json_lines import read_payload_files
from rollbook.sources.normalized import build_extract_from_normalized
from rollbook.sources.parquet import (
    SchemaError,
    check_schemas,
    read_extract,
    write_extract,
)
from rollbook.sources.schemas import TABLE_SCHEMAS
from rollbook.sources.standard_codes import build_standard_calls
from rollbook.storage.tables import open_store, utc_now

_FOLDERS = {
    "source": "folder of the extract",
    "output": "folder of the published tables",
}
_REQUEST_OPTIONS = [option for option in fields(Request) if option.name != "collection"]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    try:
        args.action(args)
    except (RequestError, SchemaError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _extract(args: Namespace) -> None:
    """Build a new extract from the normalized tables in the operational database."""
    settings = json.loads(args.settings.read_text())
    database = Database(
        _session(args),
        settings["url"],
        settings["schema"],
        settings.get("properties", {}),
    )
    write_extract(
        build_extract_from_normalized(database.read, settings.get("namespaces")),
        args.source,
    )


def _install(args: Namespace) -> None:
    """Load the posted codes, crosswalk and sessions, and publish all entities."""
    spark = _session(args)
    check_schemas(spark, args.source, TABLE_SCHEMAS)
    extract = read_extract(spark, args.source)
    if args.standard_codes:
        extract = extract.replacing(
            api_calls=extract["api_calls"].union(build_standard_calls(spark))
        )
    install(extract, open_store(spark, args.output))


def _load(args: Namespace) -> None:
    """Load a resource's table from logged API writes or JSON Lines files."""
    spark = _session(args)
    store = open_store(spark, args.output)
    extract = with_loaded_tables(read_extract(spark, args.source), store)
    if args.files:
        extract = extract.replacing(
            api_calls=read_payload_files(spark, args.files, args.resource)
        )
    LOADS[args.resource].run(extract, store)


def _refresh(args: Namespace) -> None:
    """Rebuild entities and replace their snapshots."""
    spark = _session(args)
    store = open_store(spark, args.output)
    extract = read_extract(spark, args.source)
    if args.with_loads:
        extract = with_loaded_tables(extract, store)
    if args.standard_codes:
        extract = with_default_crosswalk(extract)
    roster = Roster.live(extract, args.repair_links)
    refresh(
        roster, store, args.entity or ENTITIES, args.run_id, args.as_of, args.source
    )
    if args.digests:
        map_concurrently(partial(digested, store), args.entity or ENTITIES)


def _schedule(args: Namespace) -> None:
    """Refresh all entities with the writes logged so far, and retire expired snapshots."""
    spark = _session(args)
    store = open_store(spark, args.output)
    grace_period = timedelta(hours=args.grace_hours)
    while True:
        check_schemas(spark, args.source, TABLE_SCHEMAS)
        scheduled_refresh(
            read_extract(spark, args.source), store, args.now or utc_now(), grace_period
        )
        if args.pause_minutes is None:
            return
        time.sleep(60 * args.pause_minutes)


def _versions(args: Namespace) -> None:
    """Print every entity snapshot ever published, with its state and size, as JSON Lines."""
    report_df = version_report(open_store(_session(args), args.output))
    _print_json_lines(report_df.orderBy("entity", "refreshed_at"))


def _merge(args: Namespace) -> None:
    """Merge changes since the previous extract into the person or timetable snapshots."""
    spark = _session(args)
    store = open_store(spark, args.output)
    snapshot_cls = TimetableSnapshot if args.timetable else PersonSnapshot
    tables = sorted(
        {table for entity in snapshot_cls.lineages for table in SOURCE_TABLES[entity]}
    )
    for extract_dir in (args.previous, args.source):
        check_schemas(spark, extract_dir, tables)
    previous = read_extract(spark, args.previous)
    current = read_extract(spark, args.source)
    snapshot_cls.start_all(store, previous, utc_now())
    snapshot_cls.merge_all(
        store, current, changes_between(previous, current), utc_now()
    )


def _search(args: Namespace) -> None:
    """Run pattern searches from the API log or from files, and publish the matching IDs."""
    spark = _session(args)
    store = open_store(spark, args.output)
    if args.files:
        searches_df = spark.read.json(
            args.files, ", ".join(f"{name} string" for name in SEARCH_KEY)
        )
    else:
        searches_df = get_logged_searches(read_extract(spark, args.source)["api_calls"])
    matches_df = run_pattern_searches(Roster.published(store), searches_df)
    store["results/pattern_searches"].publish(matches_df).read().show()


def _query(args: Namespace) -> None:
    """Print one page or one record of a published collection as JSON Lines."""
    store = open_store(_session(args), args.output)
    roster = Roster.published(store, args.at)
    if args.valid_at and args.collection != "enrollments":
        sys.exit("only enrollments have a history")
    if args.valid_at:
        roster = Roster(
            lambda _: enrollments_as_of(store[HISTORY_TABLE].read(), args.valid_at)
        )
    if args.id:
        _print_json_lines(get_one(roster, args.collection, args.id, args.scopes))
    else:
        options = {
            option.name: getattr(args, option.name) for option in _REQUEST_OPTIONS
        }
        _print_json_lines(
            page(roster, Request(args.collection, **options)).drop("place")
        )


def _compare(args: Namespace) -> None:
    """Replay logged reads against two published rosters and publish the response differences."""
    spark = _session(args)
    api_calls_df = read_extract(spark, args.source)["api_calls"]
    old_store = open_store(spark, args.baseline)
    new_store = open_store(spark, args.output)
    diff_df = response_differences(
        Roster.published(old_store), Roster.published(new_store), api_calls_df
    )
    new_store["results/response_differences"].publish(diff_df).read().show()


def _diff(args: Namespace) -> None:
    """Publish the IDs whose rows differ between two published rosters."""
    spark = _session(args)
    old_store = open_store(spark, args.baseline)
    new_store = open_store(spark, args.output)
    changes_df = changed_ids(old_store, new_store, args.entity or list(ENTITIES))
    new_store["results/changed_ids"].publish(changes_df).read().show()


def _run(args: Namespace) -> None:
    """Run a job by name. If --output is set, publish its result there as results/<job>."""
    spark = _session(args)
    job = discover_jobs()[args.job]
    if args.published and not has_parameter(job, "published_dir"):
        sys.exit(f"{args.job} does not read a published roster")
    dirs = {"output_dir": args.output, "published_dir": args.published}
    job_kwargs = {name: path for name, path in dirs.items() if has_parameter(job, name)}
    result_df = job(spark, args.source, **job_kwargs)
    if args.output:
        result_df = (
            open_store(spark, args.output)[f"results/{args.job}"]
            .publish(result_df)
            .read()
        )
    result_df.show()


def _jobs(_: Namespace) -> None:
    """List the available jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _locate(args: Namespace) -> None:
    """Print the path of a table's current version, or its superseded paths."""
    table = open_store(_session(args), args.output)[args.table]
    for path in (
        table.superseded() if args.superseded else [table.require_current().path]
    ):
        print(path)


def _session(args: Namespace) -> SparkSession:
    return build_session(dict(setting.split("=", 1) for setting in args.conf))


def _print_json_lines(df: DataFrame) -> None:
    for (line,) in df.select(to_json_document(df.columns)).toLocalIterator():
        print(line)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rollbook", description="Class rosters from a school data store."
    )
    add_command = partial(_add_command, parser.add_subparsers(required=True).add_parser)

    add_arg = add_command(_extract, "source")
    add_arg(
        "settings",
        type=Path,
        help="JSON file with url, schema, properties and namespaces",
    )

    add_arg = add_command(_install, "source", "output")
    add_arg(
        "--standard-codes", action="store_true", help="also seed the default crosswalk"
    )

    add_arg = add_command(_load, "source", "output")
    add_arg("resource", choices=LOADS)
    add_arg("--files", help="JSON lines to load instead of the logged calls")

    add_arg = add_command(_refresh, "source", "output")
    add_arg(
        "--entity", action="append", choices=ENTITIES, help="repeatable; by default all"
    )
    add_arg("--run-id", help="a retry under the same id skips what is already done")
    add_arg(
        "--as-of",
        type=datetime.fromisoformat,
        help="when the extract was taken, in UTC",
    )
    add_arg(
        "--repair-links", action="store_true", help="re-key the links that would dangle"
    )
    add_arg(
        "--standard-codes",
        action="store_true",
        help="fill gaps from the default crosswalk",
    )
    add_arg(
        "--with-loads",
        action="store_true",
        help="prefer the tables that loads have written",
    )
    add_arg(
        "--digests",
        action="store_true",
        help="write each snapshot's digest tree with it",
    )

    add_arg = add_command(_schedule, "source", "output")
    add_arg(
        "--now", type=datetime.fromisoformat, help="the time of the refresh, in UTC"
    )
    add_arg("--grace-hours", type=float, default=GRACE_PERIOD / timedelta(hours=1))
    add_arg(
        "--pause-minutes",
        type=float,
        help="keep refreshing, with this pause in between",
    )

    add_command(_versions, "output")

    add_arg = add_command(_merge, "source", "output")
    add_arg(
        "--previous", required=True, help="folder of the extract that was merged last"
    )
    add_arg(
        "--timetable",
        action="store_true",
        help="merge courses, classes and enrollments",
    )

    add_arg = add_command(_search, "source", "output")
    add_arg("--files", help="JSON lines with resource_name, field and pattern")

    add_arg = add_command(_query, "output")
    add_arg(
        "--at",
        type=datetime.fromisoformat,
        help="read the snapshot that was current then",
    )
    add_arg(
        "--valid-at",
        type=datetime.fromisoformat,
        help="read the enrollments' history instead",
    )
    add_arg("collection", choices=COLLECTIONS)
    add_arg("--id", help="the sourcedId of a single record")
    for option in _REQUEST_OPTIONS:
        add_arg(f"--{option.name.replace('_', '-')}", default=option.default)

    add_arg = add_command(_compare, "source", "output")
    add_arg("--baseline", required=True, help="folder of the roster to compare with")

    add_arg = add_command(_diff, "output")
    add_arg("--baseline", required=True, help="folder of the roster to compare with")
    add_arg(
        "--entity", action="append", choices=ENTITIES, help="repeatable; by default all"
    )

    add_arg = add_command(_run, "source")
    add_arg("job", choices=discover_jobs(), metavar="job")
    add_arg("--output", help=_FOLDERS["output"])
    add_arg(
        "--published",
        help="read the roster from this output area instead of building it",
    )

    add_arg = add_command(_locate, "output")
    add_arg("table", help="such as users or json/users")
    add_arg("--superseded", action="store_true")

    add_command(_jobs)
    return parser


def _add_command(
    add_parser: Callable[..., ArgumentParser],
    action: Callable[[Namespace], None],
    *folders: str,
) -> Callable[..., object]:
    """Register a subcommand named after `action` and return its `add_argument` method."""
    parser = add_parser(action.__name__.lstrip("_"), help=action.__doc__)
    parser.set_defaults(action=action)
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting: name=value"
    )
    for folder in folders:
        parser.add_argument(f"--{folder}", required=True, help=_FOLDERS[folder])
    return parser.add_argument
