"""Command-line interface for the corpus jobs: ``python -m reelrank.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelrank.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.toxicity_scores,
        jobs.license_report,
        jobs.page_texts,
        jobs.document_pieces,
        jobs.near_duplicate_documents,
        jobs.document_languages,
        jobs.document_token_counts,
        jobs.contamination_report,
        jobs.near_duplicate_embeddings,
        jobs.repeated_bytes_report,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = [
        f"{name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        "python -m reelrank.llm",
        description="Run one corpus job on a data folder.",
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("--data", required=True, metavar="PATH")
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="a new Parquet folder"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
