from salescast.cli import find_jobs, main
from salescast.sources.store import Table
from salescast.tables import COUNTY_PRICES


def test_runs_job_by_name(spark, small_data_dir, store, tmp_path):
    output = str(tmp_path / "result")
    argv = [
        "run",
        "county_prices_mart",
        "--data",
        small_data_dir,
        "--store",
        str(store.root),
        "--output",
        output,
    ]

    assert main(argv, spark) == 0
    assert spark.read.parquet(output).count() == store.read(COUNTY_PRICES).count() > 0


def test_export_appends_to_target(spark, store, tmp_path):
    store.replace(Table("numbers"), spark.range(3))
    target = str(tmp_path / "elsewhere")
    argv = [
        "export",
        "numbers",
        "--store",
        str(store.root),
        "--format",
        "json",
        "--option",
        f"path={target}",
    ]

    assert main(argv, spark) == main(argv, spark) == 0
    assert spark.read.json(target).count() == 6


def test_failure_returns_nonzero_exit_code(spark, store, tmp_path):
    missing = str(tmp_path / "missing")

    assert (
        main(
            [
                "set-up",
                "--store",
                str(store.root),
                "--sales",
                missing,
                "--population",
                missing,
            ],
            spark,
        )
        == 1
    )
    assert store.snapshot().table_names() == []


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in find_jobs().values())
