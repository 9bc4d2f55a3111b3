"""Run one corpus job and write its result: `python -m rollbook.llm <job> <corpus> <output>`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from rollbook.llm.jobs import JOBS
from rollbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="python -m rollbook.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument("corpus", help="folder of the corpus tables")
        subparser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    args.job(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
