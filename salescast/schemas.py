"""Schemas and column constraints for the sales and population data."""

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. ``limit`` is the maximum string length in code points."""

    name: str
    type: str = "string"
    limit: int | None = None
    required: bool = False


def to_ddl(fields: Iterable[Field]) -> str:
    """Convert the fields to a Spark DDL schema string."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


# Invoice line schema, in the column order of the sales CSV files.
SALES_FIELDS = (
    Field("invoice_id", limit=50, required=True),
    Field("ordered_on", "date", required=True),
    Field("store_no", limit=50, required=True),
    Field("store_name", limit=255, required=True),
    Field("store_address", limit=255),
    Field("store_city", limit=100),
    Field("store_zip_code", limit=20),
    Field("county_fips_code", limit=20),
    Field("county_name", limit=100),
    Field("category_code", limit=50),
    Field("category_name", limit=255),
    Field("vendor_number", limit=50),
    Field("vendor_name", limit=255),
    Field("item_no", limit=50),
    Field("im_desc", limit=255),
    Field("pack", "int"),
    Field("bottle_volume_ml", "double"),
    Field("sales_bottles", "double"),
    Field("sales_dollars", "double"),
    Field("sales_liters", "double"),
    Field("sales_gallons", "double"),
)
SALES_COLUMNS = [field.name for field in SALES_FIELDS]

# Schema of a published state, county or city estimate, in the column order of the population CSV files.
POPULATION_FIELDS = (
    Field("record_id", limit=50, required=True),
    Field("fips_code", limit=20),
    Field("state_fips_code", limit=20),
    Field("county_fips_code", limit=20),
    Field("city_fips_code", limit=20),
    Field("geography_type", limit=50),
    Field("geography_area", limit=255),
    Field("estimate_type", limit=100),
    Field("estimate_year", "int"),
    Field("estimate", "int"),
    Field("change", "int"),
    Field("change_rate", "double"),
    Field("estimate_as_of", "date"),
    Field("city_latitude", "double"),
    Field("city_longitude", "double"),
    Field("publication", limit=255),
    Field("reference_file", limit=255),
    Field("release_date", limit=100),
    Field("is_current_annual_est", "boolean"),
)
POPULATION_COLUMNS = [field.name for field in POPULATION_FIELDS]

# Invoice line schema of the public warehouse table.
WAREHOUSE_FIELDS = (
    Field("invoice_and_item_number"),
    Field("date", "date"),
    Field("store_number"),
    Field("store_name"),
    Field("address"),
    Field("city"),
    Field("zip_code"),
    Field("store_location"),
    Field("county_number"),
    Field("county"),
    Field("category"),
    Field("category_name"),
    Field("vendor_number"),
    Field("vendor_name"),
    Field("item_number"),
    Field("item_description"),
    Field("pack", "int"),
    Field("bottle_volume_ml", "double"),
    Field("state_bottle_cost", "double"),
    Field("state_bottle_retail", "double"),
    Field("bottles_sold", "double"),
    Field("sale_dollars", "double"),
    Field("volume_sold_liters", "double"),
    Field("volume_sold_gallons", "double"),
)
WAREHOUSE_COLUMNS = [field.name for field in WAREHOUSE_FIELDS]

# Maps warehouse column names to sales table column names, where they differ.
WAREHOUSE_TO_SALES = {
    "invoice_and_item_number": "invoice_id",
    "date": "ordered_on",
    "store_number": "store_no",
    "address": "store_address",
    "city": "store_city",
    "zip_code": "store_zip_code",
    "county": "county_name",
    "category": "category_code",
    "item_number": "item_no",
    "item_description": "im_desc",
    "bottles_sold": "sales_bottles",
    "sale_dollars": "sales_dollars",
    "volume_sold_liters": "sales_liters",
    "volume_sold_gallons": "sales_gallons",
}

# Schema of a JSON scoring request.
PAYLOAD_FIELDS = (
    Field("payload_id", "bigint"),
    Field("received_at", "timestamp_ntz"),
    Field("body"),
)

# Schema of an external scorer's sales dollar prediction for one invoice line.
LINE_SCORE_FIELDS = (
    Field("scoring_id", "bigint"),
    Field("line_id", "bigint"),
    Field("predicted_sales_dollars", "double"),
    Field("prediction_time", "timestamp_ntz"),
)
LINE_SCORE_COLUMNS = [field.name for field in LINE_SCORE_FIELDS]
