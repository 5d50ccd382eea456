"""Helpers for building test data and comparing results."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from salescast.runtime import create_literal_df
from salescast.schemas import (
    POPULATION_FIELDS,
    SALES_COLUMNS,
    SALES_FIELDS,
    WAREHOUSE_FIELDS,
    Field,
    to_ddl,
)

NAN, INF = math.nan, math.inf
_ID = Field("id", "bigint")
_CREATED_AT = Field("created_at", "timestamp_ntz")


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def make_frame(
    spark: SparkSession, fields: Sequence[Field], rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the given fields. Fields missing from a row are null."""
    return create_literal_df(
        spark,
        [[row.get(field.name) for field in fields] for row in rows],
        to_ddl(fields),
    )


def sales_frame(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build invoice lines in the stored sales schema, with defaults for the required columns."""
    defaults = {"ordered_on": day(0), "store_no": "1", "store_name": "CORNER SHOP"}
    lines = [
        {"id": n, "invoice_id": f"INV-{n}", **defaults, **row}
        for n, row in enumerate(rows, start=1)
    ]
    return make_frame(spark, (_ID, *SALES_FIELDS, _CREATED_AT), lines)


def population_frame(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build estimates in the stored population schema, defaulting to county 001 in 2024."""
    defaults = {
        "geography_type": "County",
        "county_fips_code": "001",
        "estimate_year": 2024,
    }
    estimates = [
        {"id": n, "record_id": f"E-{n}", **defaults, **row}
        for n, row in enumerate(rows, start=1)
    ]
    return make_frame(spark, (_ID, *POPULATION_FIELDS, _CREATED_AT), estimates)


def warehouse_frame(
    spark: SparkSession, dollars_by_county: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Build one warehouse line per county and day, starting on 2024-01-01. ``None`` skips a day."""
    lines = [
        {
            "invoice_and_item_number": f"{county}-{n}",
            "county": county,
            "date": day(n),
            "sale_dollars": float(dollars),
        }
        for county, series in dollars_by_county.items()
        for n, dollars in enumerate(series)
        if dollars is not None
    ]
    return make_frame(spark, WAREHOUSE_FIELDS, lines)


def weekly_demand(level: float, days: int, seed: int = 0) -> list[float]:
    """Generate daily sales dollars around ``level``, with strong weekly seasonality and slight noise."""
    rng = random.Random(seed)
    return [level * (0.4 + 0.2 * (n % 7)) * rng.gauss(1, 0.02) for n in range(days)]


def rmse(actual: Iterable[float], predicted: Iterable[float]) -> float:
    return math.sqrt(
        fmean((a - p) ** 2 for a, p in zip(actual, predicted, strict=True))
    )


def sales_record(columns: Sequence[str] = SALES_COLUMNS, **fields: str) -> str:
    """Build a CSV sales record. Values are inserted verbatim, so the caller must handle quoting."""
    defaults = {
        "invoice_id": "INV-1",
        "ordered_on": "2024-01-01",
        "store_no": "1",
        "store_name": "CORNER SHOP",
    }
    return ",".join((defaults | fields).get(name, "") for name in columns)


def write_csv_file(path: Path, columns: Sequence[str], *records: str) -> str:
    """Write a CSV file with a header and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(f"{record}\n" for record in (",".join(columns), *records)).encode()
    )
    return str(path.parent)


def write_input_tables(data_dir: Path, **tables: DataFrame) -> str:
    """Append one Parquet file to each named input table in ``data_dir`` and return the directory."""
    for name, df in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            df.toArrow(), table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, nulls first."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values, strict=True), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Sequence[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring row order."""
    left = _to_sorted_rows(actual)
    right = _to_sorted_rows(expected)
    assert len(left) == len(
        right
    ), f"{len(left)} rows instead of {len(right)}: {left[:10]}"
    for got, wanted in zip(left, right, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _to_sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return (
        collect_sorted_rows(rows)
        if isinstance(rows, DataFrame)
        else sorted(rows, key=_sort_key)
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot reorder rows with distinct keys."""
    exact_key = [
        (value is not None, value) if not isinstance(value, float) else (True,)
        for value in row
    ]
    return exact_key, [round(value, 5) for value in row if isinstance(value, float)]
