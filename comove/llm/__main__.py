"""Run one text operator on a folder of tables, and write its report as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from comove.llm.queries import REPORTS
from comove.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = ArgumentParser(prog="python -m comove.llm", description=__doc__)
    parser.add_argument("report", choices=list(reports))
    parser.add_argument(
        "--input",
        required=True,
        help="folder that holds documents.parquet or pages.parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the report")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    reports[args.report](get_session(args.master), args.input).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
