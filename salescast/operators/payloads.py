"""Parsing and validation of JSON forecast request payloads."""

import secrets
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.operators.series import FEATURES

# A feature record has 25 fields: the county and these numeric fields.
RECORD_NUMBERS = ("bottles", "liters", "transactions", *FEATURES)

# Parse fields as variants, because a typed schema would accept "7" as a number and 7 as a county.
_RECORD_SCHEMA = ", ".join(f"{name}: variant" for name in ("county", *RECORD_NUMBERS))
_MESSAGE_SCHEMA = (
    f"struct<features: array<struct<{_RECORD_SCHEMA}>>, closing_mark: string>"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each ``body`` into one row per feature record, numbered from 1, with its fields and an ``error_code``.

    The code is ``invalid_month`` unless the month is a number from 1 to 12. A body that is not an object
    with a non-empty array of ``features`` objects yields one row, numbered 0, with the code ``bad_payload``.
    """
    # The JSON parser ignores trailing text after a complete value, so wrap the body in an array to make it an error.
    # Append an unguessable sentinel element: if the body closes the array itself, the parser never reaches it.
    sentinel = secrets.token_hex(16)
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(f', {{"closing_mark": "{sentinel}"}}]')
    )
    values = F.col("values")
    records = F.get(values, 0)["features"]
    is_valid = (F.get(values, 1)["closing_mark"] == sentinel) & F.forall(
        records, F.isnotnull
    )
    month = _json_number(F.col("record.month"))
    return (
        payloads.select(
            "payload_id",
            F.from_json(wrapped_body, f"array<{_MESSAGE_SCHEMA}>", _STRICT_JSON).alias(
                "values"
            ),
        )
        .select(
            "payload_id",
            F.posexplode_outer(F.when(is_valid, records)).alias("index", "record"),
        )
        .select(
            "payload_id",
            F.coalesce(F.col("index") + 1, F.lit(0)).alias("record_no"),
            _json_text(F.col("record.county")).alias("county"),
            *(
                _json_number(F.col(f"record.{name}")).alias(name)
                for name in RECORD_NUMBERS
            ),
            F.when(F.isnull("index"), "bad_payload")
            .otherwise(month_error(month))
            .alias("error_code"),
        )
    )


def month_error(month: Column) -> Column:
    return F.when(month.isNull() | ~month.between(1, 12), "invalid_month")


def require_features(records: DataFrame) -> DataFrame:
    """Flag otherwise valid records that lack a model feature as ``missing_feature``."""
    is_incomplete = reduce(or_, map(F.isnull, FEATURES))
    return records.withColumn(
        "error_code", F.coalesce("error_code", F.when(is_incomplete, "missing_feature"))
    )


def _json_text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _json_number(value: Column) -> Column:
    # Strings and booleans are the only non-numeric JSON types that can be cast to a number.
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
