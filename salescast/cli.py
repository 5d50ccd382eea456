"""Command-line interface. Every command exits with 0 on success and 1 on failure."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salescast import plans, streaming
from salescast.functions.dates import TRAINING_PERIOD, DateRange
from salescast.models.registry import BEST, LATEST, ModelRegistry
from salescast.models.regressors import Boosted, Forest, Linear
from salescast.models.seasonal import Seasonal
from salescast.operators.series import HORIZON
from salescast.plans import compaction, maintenance, training, warehouse
from salescast.runtime import session_builder
from salescast.sources.databases import read_external_lines
from salescast.sources.store import Table, TableStore
from salescast.streaming.csv_ingest import ingest_folder
from salescast.tables import SALES, SALES_ARCHIVE, all_sales

log = logging.getLogger(__name__)

FORECASTERS = {
    model_cls.kind: model_cls for model_cls in (Boosted, Seasonal, Linear, Forest)
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salescast").setLevel(logging.INFO)
    try:
        args.command(spark or session_builder().getOrCreate(), args)
    except Exception:
        log.exception("The command failed")
        return 1
    return 0


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the jobs that run on a data directory and return them keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _set_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the warehouse, bulk-load both CSV sources and build the marts."""
    result = warehouse.set_up(
        TableStore(spark, args.store), args.sales, args.population
    )
    log.info("Set-up finished: %s", result.action)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the warehouse if a source file has changed."""
    result = warehouse.refresh(
        TableStore(spark, args.store), args.sales, args.population
    )
    log.info("Refresh finished: %s", result.action)


def _reset_marts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the derived tables and rebuild the marts from the base tables."""
    store = TableStore(spark, args.store)
    warehouse.drop_derived_tables(store)
    warehouse.build_missing_marts(store)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new sales CSV files from a landing directory."""
    ingest_folder(TableStore(spark, args.store), args.sales, args.interval)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move sales older than the retention period to the archive."""
    with TableStore(spark, args.store).transaction() as txn:
        log.info("Archived %d lines", maintenance.archive_old_months(txn, args.months))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the monthly partitions of live and archived sales that have too many files."""
    store = TableStore(spark, args.store)
    for table in filter(store.snapshot().exists, (SALES, SALES_ARCHIVE)):
        compaction.compact(store, table, args.target_rows)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a stored table to a table in an external system, such as a reporting database."""
    df = TableStore(spark, args.store).read(Table(args.table))
    df.write.format(args.format).options(**_parse_options(args)).mode("append").save()


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate and publish a forecaster."""
    store = TableStore(spark, args.store)
    task = _build_task(args)
    training.train(
        store, _load_sales(store, args, task), FORECASTERS[args.model](), task
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a weekly model on the sales before each run date, skipping weeks that already have a recorded run."""
    store = TableStore(spark, args.store)
    task = _build_task(args)
    training.retrain_weeks(
        store,
        _load_sales(store, args, task),
        args.run_dates,
        FORECASTERS[args.model](),
        task,
    )


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Promote the saved forecaster with the best recorded metric for use by `--score-with best`."""
    registry = ModelRegistry(TableStore(spark, args.store))
    if not registry.promote_best(
        training.FORECAST_EXPERIMENT, args.metric, args.mode, horizon=args.horizon
    ):
        raise LookupError(
            f"No saved forecaster has a {args.metric} for a horizon of {args.horizon}"
        )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on the tables in a data directory, and show or save its result."""
    job = find_jobs()[args.job]
    options = (
        {"store_dir": args.store}
        if "store_dir" in inspect.signature(job).parameters
        else {}
    )
    if args.score_with:
        options["model"] = args.score_with
    result = job(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_task(args: argparse.Namespace) -> training.Task:
    return training.Task(args.horizon, DateRange(args.start, args.end))


def _load_sales(
    store: TableStore, args: argparse.Namespace, task: training.Task
) -> DataFrame:
    if not args.format:
        return all_sales(store.snapshot(), task.period.months())
    return read_external_lines(
        store.spark, args.format, _parse_options(args), task.period
    )


def _parse_options(args: argparse.Namespace) -> dict[str, str]:
    return dict(option.split("=", 1) for option in args.option)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="salescast", description="Sales warehouse and forecasting jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, needs_store: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--store", required=needs_store, help="the folder of the table store"
        )
        subparser.set_defaults(command=handler)
        return subparser

    for load_parser in (
        add_command("set-up", _set_up),
        add_command("refresh", _refresh),
    ):
        load_parser.add_argument(
            "--sales", required=True, help="the sales CSV file, or a folder of them"
        )
        load_parser.add_argument(
            "--population",
            required=True,
            help="the population CSV file, or a folder of them",
        )
    add_command("reset-marts", _reset_marts)

    ingest = add_command("ingest", _ingest)
    ingest.add_argument(
        "--sales", required=True, help="the folder in which sales CSV files land"
    )
    ingest.add_argument(
        "--interval", help="keep watching the folder this often, such as '5 minutes'"
    )

    archive = add_command("archive", _archive)
    compact = add_command("compact", _compact)
    archive.add_argument(
        "--months",
        type=int,
        default=maintenance.RETENTION_MONTHS,
        help="how many months stay live",
    )
    compact.add_argument(
        "--target-rows",
        type=int,
        default=compaction.TARGET_FILE_ROWS,
        help="the rows of a full file",
    )

    export = add_command("export", _export)
    export.add_argument("table")
    export.add_argument(
        "--format",
        required=True,
        help="the Spark data source to write to, such as jdbc",
    )
    export.add_argument(
        "--option", action="append", default=[], help="name=value for that source"
    )

    train = add_command("train", _train)
    retrain = add_command("retrain", _retrain)
    retrain.add_argument(
        "run_dates", nargs="+", type=date.fromisoformat, metavar="run_date"
    )
    for training_parser in (train, retrain):
        training_parser.add_argument(
            "--model", choices=FORECASTERS, default=Boosted.kind
        )
        training_parser.add_argument(
            "--horizon",
            type=int,
            default=HORIZON,
            help="how many rows ahead to forecast",
        )
        training_parser.add_argument(
            "--start", type=date.fromisoformat, default=TRAINING_PERIOD.start
        )
        training_parser.add_argument(
            "--end",
            type=date.fromisoformat,
            default=TRAINING_PERIOD.end,
            help="exclusive",
        )
        training_parser.add_argument(
            "--format", help="a Spark data source to read instead of the stored sales"
        )
        training_parser.add_argument(
            "--option", action="append", default=[], help="name=value for that source"
        )

    promote = add_command("promote", _promote)
    promote.add_argument("--metric", default="validation_rmse")
    promote.add_argument("--mode", choices=("min", "max"), default="min")
    promote.add_argument(
        "--horizon", type=int, default=HORIZON, help="only runs of this horizon compete"
    )

    run = add_command("run", _run, needs_store=False)
    run.add_argument(
        "job", choices=sorted(find_jobs()), metavar="job", help="one of: %(choices)s"
    )
    run.add_argument("--data", required=True, help="the folder of the input tables")
    run.add_argument("--output", help="a new folder to write the result to, as Parquet")
    run.add_argument(
        "--score-with", choices=(LATEST, BEST), help="the saved model for a scoring job"
    )
    return parser
