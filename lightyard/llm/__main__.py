"""CLI entry point: ``python -m lightyard.llm REPORT --data FOLDER --out FOLDER``."""

from __future__ import annotations

import argparse

from lightyard.llm.jobs import REPORTS
from lightyard.session import build_session
from lightyard.sinks.tables import write_table

if __name__ == "__main__":
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="lightyard.llm", description="Report on a text corpus."
    )
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "--data", required=True, help="folder of documents, pages and benchmark"
    )
    parser.add_argument("--out", required=True, help="new folder for the report")
    arguments = parser.parse_args()
    write_table(
        reports[arguments.report](build_session(), arguments.data), arguments.out
    ).show()
