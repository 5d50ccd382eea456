"""Conform rows to the sales table schema and validate them against its constraints."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.numeric import finite
from salescast.schemas import (
    SALES_COLUMNS,
    WAREHOUSE_COLUMNS,
    WAREHOUSE_FIELDS,
    WAREHOUSE_TO_SALES,
    Field,
)


def require_columns(df: DataFrame, expected: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any expected columns that are missing from ``df``."""
    missing = sorted(set(expected).difference(df.columns))
    if missing:
        raise ValueError(f"The source lacks these columns: {', '.join(missing)}")


def as_sales_columns(warehouse_lines: DataFrame) -> DataFrame:
    """Rename and cast warehouse columns to the sales schema, with warehouse-only columns last.

    ``county_fips_code`` is null, because the warehouse's ``county_number`` is a different code.
    """
    require_columns(warehouse_lines, WAREHOUSE_COLUMNS)
    exprs = dict.fromkeys(SALES_COLUMNS, "CAST(NULL AS string)")
    for field in WAREHOUSE_FIELDS:
        exprs[WAREHOUSE_TO_SALES.get(field.name, field.name)] = (
            f"CAST({field.name} AS {field.type})"
        )
    return warehouse_lines.selectExpr(
        *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    return df.withColumns(
        {name: finite(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def broken_rule(field: Field, value: Column, parsed: Column | None = None) -> Column:
    """Return the rule that ``value`` violates (``required``, ``too_long`` or ``bad_type``), or null if it is valid.

    ``parsed`` is the result of parsing ``value`` when the input is raw text.
    """
    rule = F.when(
        value.isNull(), F.lit("required" if field.required else None).cast("string")
    )
    if field.limit is not None:
        return rule.when(F.length(value) > field.limit, "too_long")
    if parsed is not None:
        return rule.when(parsed.isNull(), "bad_type")
    return rule


def with_validation_errors(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``faults``, listing each typed row's violations (e.g. ``store_no:too_long``), or an empty string if none."""
    violations = [
        F.concat(F.lit(f"{field.name}:"), broken_rule(field, F.col(field.name)))
        for field in fields
    ]
    return df.withColumn("faults", F.concat_ws(",", *violations))
