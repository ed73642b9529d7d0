"""Run one of the reports on a corpus and write it as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from earshot.llm.queries import REPORTS
from earshot.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report. Spark configuration comes from ``spark-submit``."""
    reports = {report.__name__: report for report in REPORTS}
    parser = ArgumentParser(prog="python -m earshot.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("corpus", help="folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    reports[args.report](build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
