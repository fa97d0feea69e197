"""Run a corpus job on a directory of tables: ``python -m stockwright.llm JOB TABLES OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from stockwright.llm import queries
from stockwright.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "stockwright.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("tables", help="the folder of input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
