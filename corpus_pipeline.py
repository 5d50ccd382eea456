"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the input schema.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salescast.llm import exact_dedup, jaccard_join, jobs, mixing, packing, toxicity
from salescast.llm.staging import stage_result
from salescast.runtime import scratch_scope, session_builder
from salescast.sources.filesystem import SharedPath
from salescast.sources.inputs import input_path, read_input
from salescast.sources.store import Table, TableStore


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at a Jaccard threshold of 0.8 on word 5-grams and keep the smallest id per cluster."""
    return jaccard_join.drop_near_duplicates(docs, ngram=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document can be sampled up to three times."""
    return mixing.mix(docs, jobs.build_mix_config(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each occurrence of a document to a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Each output is deleted once the next is written, so the shared directory never holds more than two of them.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_input(spark, sf_dir, "documents")
        _, stage_fn = STAGES[num_stages - 1]
        return stage_result(
            spark, lambda: stage_fn(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def run_and_persist(
    spark: SparkSession, sf_dir: str, store_dir: str
) -> list[DataFrame]:
    """Like ``run``, but persist each stage's output to the table store and return all outputs.

    Completed stages are skipped, so an interrupted run resumes where it stopped. Raises ``ValueError`` if the store
    was initialized from an input with a different path or size.
    """
    store = TableStore(spark, store_dir)
    source = SharedPath(spark, input_path(sf_dir, "documents"))
    fingerprint = {"path": source.qualified(), "bytes": source.size_bytes()}
    if store.snapshot().marks.get("corpus", fingerprint) != fingerprint:
        raise ValueError(
            f"The store {store_dir} was begun from other documents; give this run a new one"
        )

    results = [read_input(spark, sf_dir, "documents")]
    for stage_name, stage_fn in STAGES:
        table = Table(f"after_{stage_name}")
        if not store.snapshot().exists(table):
            with scratch_scope(spark), store.transaction() as txn:
                txn.replace(table, stage_fn(spark, results[-1], sf_dir))
                txn.marks["corpus"] = fingerprint
        results.append(store.read(table))
    return results[1:]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the pipeline, and write the training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder of the tables documents and labels"
    )
    parser.add_argument(
        "--store", required=True, help="the folder that keeps the result of each stage"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder to write the sequences to, as Parquet",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salescast").setLevel(logging.INFO)

    *_, docs, placements = run_and_persist(
        spark or session_builder().getOrCreate(), args.data, args.store
    )
    packing.assemble_sequences(docs, placements).write.parquet(args.output)


if __name__ == "__main__":
    main()
