"""Warehouse table definitions: two base tables, the sales archive, three marts and the predictions table."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame

from salescast.schemas import POPULATION_FIELDS, SALES_FIELDS, to_ddl
from salescast.sources.store import Snapshot, Table


def month_of(date_column: str) -> str:
    """Return a SQL expression for the month of ``date_column`` as a yyyyMM integer, such as 202401."""
    return f"year({date_column}) * 100 + month({date_column})"


def _with_audit_columns(columns: str) -> str:
    return f"id bigint, {columns}, created_at timestamp_ntz"


SALES = Table(
    "sales",
    _with_audit_columns(to_ddl(SALES_FIELDS)),
    period=month_of("ordered_on"),
    sorted_by=("ordered_on",),
)
SALES_ARCHIVE = replace(SALES, name="sales_archive")
POPULATION = Table("population", _with_audit_columns(to_ddl(POPULATION_FIELDS)))

COUNTY_SALES = Table(
    "county_sales",
    _with_audit_columns(
        "county string, product string, total_sales double, year int, county_population int"
    ),
    period="year",
    sorted_by=("county",),
)
STORE_SALES = Table(
    "store_sales",
    _with_audit_columns(
        "store string, product string, total_sales double, year int, month int"
    ),
    period="year * 100 + month",
    sorted_by=("store",),
)
COUNTY_PRICES = Table(
    "county_prices",
    _with_audit_columns(
        "county string, year int, month int, category string, average_price_per_liter double, priced_lines bigint"
    ),
    period="year * 100 + month",
    sorted_by=("county",),
)
MARTS = (COUNTY_SALES, STORE_SALES, COUNTY_PRICES)

# Duplicate scores share a prediction time, so deduplication only lists the monthly partitions present in a batch.
SCORE_MONTH = f"coalesce({month_of('prediction_time')}, 0)"
PREDICTIONS = Table(
    "predictions",
    "id bigint, scoring_id bigint, line_id bigint, invoice_id string, ordered_on date, store_no string, "
    "store_name string, category_name string, vendor_name string, im_desc string, pack int, "
    "bottle_volume_ml double, actual_sales_dollars double, predicted_sales_dollars double, "
    "absolute_error double, percentage_error double, prediction_time timestamp_ntz",
    period=SCORE_MONTH,
    sorted_by=("scoring_id",),
)


def all_sales(snapshot: Snapshot, months: Collection[int] | None = None) -> DataFrame:
    """Return the union of active and archived sales lines, used for deduplication and mart aggregation."""
    active = snapshot.read(SALES, months)
    return (
        active.unionByName(snapshot.read(SALES_ARCHIVE, months))
        if snapshot.exists(SALES_ARCHIVE)
        else active
    )
