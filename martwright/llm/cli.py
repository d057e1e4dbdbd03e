"""Command-line interface for the corpus operators: ``python -m martwright.llm --help``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from martwright.llm import queries
from martwright.runtime import build_session, scratch_scope

JOBS = (
    queries.language_id,
    queries.host_quality,
    queries.url_filter,
    queries.line_dedup,
    queries.jaccard_join,
    queries.benchmark_leaks,
    queries.secret_spans,
    queries.license_scan,
    queries.source_mixing,
    queries.hilbert_sharding,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job over a folder of tables, and save its result or show the first rows."""
    args = _build_parser().parse_args(argv)
    with scratch_scope():
        result_df = args.job(build_session(), args.corpus)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m martwright.llm",
        description="Prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--corpus",
            required=True,
            help="folder with documents, pages and benchmark as Parquet",
        )
        command.add_argument(
            "--output",
            help="new folder for the result; without it, the first rows are shown",
        )
        command.set_defaults(job=job)
    return parser
