"""One-hot encoding with vocabularies stored as DataFrames, so they scale to any cardinality.

A vocabulary has one row per ``value``, with its index (``slot``) in the one-hot vector.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.operators.ordering import with_row_numbers
from salescast.runtime import create_literal_df


def fit_vocabulary(df: DataFrame, value: Column, first_slot: int = 0) -> DataFrame:
    """Assign a slot to each distinct non-null value, in code point order."""
    values = df.select(value.alias("value")).dropna().distinct()
    indexed = with_row_numbers(values, ["value"], "slot", start=first_slot)
    return indexed.withColumn("slot", F.col("slot").cast("int"))


def with_slot(
    df: DataFrame, value: Column, vocabulary: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the slot of ``value``. Out-of-vocabulary values get null, meaning an all-zero vector."""
    slots = vocabulary.select(
        F.col("value").alias("_value"), F.col("slot").alias(output_col)
    )
    return df.join(slots, value == F.col("_value"), "left").drop("_value")


def fit_model_slots(training_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build a model's input vocabulary: the numeric ``features``, then one indicator per training county."""
    numeric_slots = [(feature, slot) for slot, feature in enumerate(features)]
    county_slots = fit_vocabulary(
        training_df, _county_indicator(), first_slot=len(features)
    )
    return create_literal_df(
        training_df.sparkSession, numeric_slots, "value string, slot int"
    ).unionByName(county_slots)


def to_coordinate_format(
    df: DataFrame, features: Sequence[str], slots: DataFrame
) -> DataFrame:
    """Explode each row into coordinate (COO) format entries of ``slot``, ``feature`` and ``feature_value``.

    Numeric features are always included. The only indicator included is the row's county, if it is in the vocabulary.
    """

    def build_entry(slot: Column, feature: Column, value: Column) -> Column:
        return F.struct(
            slot.alias("slot"),
            feature.alias("feature"),
            value.cast("double").alias("feature_value"),
        )

    entries = [
        build_entry(F.lit(slot), F.lit(feature), F.col(feature))
        for slot, feature in enumerate(features)
    ]
    entries.append(build_entry(F.col("county_slot"), _county_indicator(), F.lit(1)))
    return (
        with_slot(df, _county_indicator(), slots, "county_slot")
        .select(*df.columns, F.inline(F.array(*entries)))
        .filter(F.isnotnull("slot"))
    )


def _county_indicator() -> Column:
    return F.concat(F.lit("county_"), "county")
