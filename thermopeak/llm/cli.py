"""Command-line interface: run a report on a folder's ``documents`` table and write it as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from thermopeak.llm import queries
from thermopeak.session import build_session

REPORTS = {
    "quality": queries.quality_verdicts,
    "exact-copies": queries.exact_copies,
    "near-copies": queries.near_copies,
    "repeated-passages": queries.repeated_passages,
    "languages": queries.document_languages,
    "toxicity": queries.toxicity_scores,
    "licences": queries.document_licences,
    "token-round-trips": queries.token_round_trips,
    "token-counts": queries.document_lengths,
    "source-mix": queries.source_mix,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and write the selected report."""
    parser = argparse.ArgumentParser(
        prog="thermopeak.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, dest="report", metavar="REPORT")
    for name, report in REPORTS.items():
        summary = inspect.getdoc(report).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of documents.parquet"
        )
        subparser.add_argument(
            "--save", required=True, help="a new folder for the report"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    REPORTS[args.report](spark, args.data_dir).write.parquet(args.save)
