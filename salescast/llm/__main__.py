"""Run one corpus job on the tables in a data directory, and show or save its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from salescast.llm import jobs
from salescast.runtime import session_builder

JOBS = (
    jobs.exact_copies,
    jobs.similar_documents,
    jobs.personal_data,
    jobs.quality_verdicts,
    jobs.toxicity_scores,
    jobs.document_languages,
    jobs.url_verdicts,
    jobs.source_mix,
    jobs.packed_sequences,
    jobs.document_shards,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salescast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    result = args.job(spark or session_builder().getOrCreate(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
