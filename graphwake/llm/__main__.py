"""Run one of the ready-made corpus jobs on a folder of tables, and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from graphwake.llm import queries
from graphwake.session import build_session

JOBS = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.near_duplicate_documents,
    queries.repeated_passages,
    queries.source_mixture,
    queries.packed_sequences,
    queries.highest_inner_products,
    queries.near_duplicate_embeddings,
    queries.spelling_groups,
    queries.tokenizer_alignment,
    queries.exact_duplicate_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="graphwake.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--tables", required=True, metavar="DIR", help="folder of the input tables"
    )
    parser.add_argument(
        "--save", required=True, metavar="DIR", help="new folder for the result"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    jobs[args.job](spark, args.tables).write.parquet(args.save)


if __name__ == "__main__":
    main()
