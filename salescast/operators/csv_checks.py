"""Validate and parse the records of incoming CSV files. Each file is accepted or rejected as a whole.

Records are validated without grouping them by file. Only one row per file (its header or validation result)
is joined to them, so a very large file is distributed across the cluster like any other input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from salescast.functions.csv_text import parse_value, split_record, unescape
from salescast.operators.conform import broken_rule
from salescast.runtime import materialize
from salescast.schemas import Field


@dataclass(frozen=True)
class FileValidationResult:
    """The result of validating a set of files.

    ``verdicts`` has one row per file: ``outcome`` (``loaded``, ``bad_header`` or ``bad_records``),
    ``record_count``, ``bad_records`` and the ``reason`` for a rejection. ``rows`` holds the typed records
    of the accepted files, with their ``file_name`` and ``extra_fields``. It is not materialized, so each
    action on it parses the records again.
    """

    verdicts: DataFrame
    rows: DataFrame


def validate_headers(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Validate each header against ``fields`` and return one row per file.

    ``positions`` holds the column index of each field in the file, and ``extra_positions`` holds the
    indexes of its ``extra_columns``.
    """
    expected = F.lit([field.name for field in fields])
    names = F.col("names")
    missing = F.sort_array(F.array_except(expected, names))
    extra = F.sort_array(F.array_except(names, expected))

    def get_position(name: Column) -> Column:
        return (F.array_position(names, name) - 1).cast("int")

    return (
        _first_records(records)
        .withColumnsRenamed({"record_no": "header_no", "record_text": "header"})
        .withColumn(
            "names",
            F.coalesce(F.transform(split_record(F.col("header")), unescape), F.array()),
        )
        .select(
            "file_name",
            "header_no",
            "record_count",
            F.size(names).alias("column_count"),
            missing.alias("missing_columns"),
            extra.alias("extra_columns"),
            ((F.size(missing) == 0) & (F.array_distinct(names) == names)).alias(
                "is_valid"
            ),
            (names == expected).alias("in_order"),
            F.transform(expected, get_position).alias("positions"),
            F.transform(extra, get_position).alias("extra_positions"),
        )
    )


def check_files(
    records: DataFrame, fields: Sequence[Field], by_position: bool = False
) -> FileValidationResult:
    """Validate every file and parse the records of those that pass.

    Fields are matched by header name. With ``by_position`` the header is ignored, fields must
    be in table order and integers must have no decimal point, as in a database bulk load.
    """
    headers = validate_headers(records, fields)
    headers = materialize(
        _assume_table_order(headers, fields) if by_position else headers
    )
    parsed = _parse_records(records, headers, fields, by_position).drop(
        "record_no", "record_text"
    )
    file_results = materialize(_summarize_file_results(headers, parsed))
    rejected = file_results.filter(F.col("outcome") != "loaded")
    return FileValidationResult(
        file_results, parsed.join(rejected, "file_name", "left_anti").drop("faults")
    )


def find_rule_violations(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per record and rule violation, for files with a valid header."""
    parsed = _parse_records(
        records,
        materialize(validate_headers(records, fields)),
        fields,
        plain_ints=False,
    )
    # With a plain ``inline``, Spark would infer a filter that evaluates ``faults`` a second time.
    violations = parsed.select(
        "file_name", "record_no", F.inline_outer("faults"), "record_text"
    )
    return violations.filter(F.isnotnull("broken_rule"))


def _first_records(records: DataFrame) -> DataFrame:
    """Return each file's lowest-numbered record, with the number of remaining records as ``record_count``.

    Record numbers normally start at 0, so the counting pass also captures the first record. The records are
    scanned again only if a file starts at another number or has a duplicate record 0.
    """
    is_first = F.col("record_no") == 0
    # Use the text as a grouping key, since aggregating it would make Spark sort all records.
    partial_stats = records.groupBy(
        "file_name", F.when(is_first, F.col("record_text")).alias("record_text")
    ).agg(
        F.min("record_no").alias("lowest"),
        F.count("*").alias("records"),
        F.count_if(is_first).alias("firsts"),
    )
    files = (
        partial_stats.filter(F.isnotnull("file_name"))
        .groupBy("file_name")
        .agg(
            F.min("lowest").alias("record_no"),
            F.max("record_text").alias("record_text"),
            (F.sum("records") - 1).alias("record_count"),
            ((F.min("lowest") == 0) & (F.sum("firsts") == 1)).alias("is_found"),
        )
    )
    observation = Observation()
    files = materialize(
        files.observe(observation, F.count_if(~F.col("is_found")).alias("missed")).drop(
            "is_found"
        )
    )
    return (
        records.join(files.drop("record_text"), ["file_name", "record_no"])
        if observation.get["missed"]
        else files
    )


def _assume_table_order(headers: DataFrame, fields: Sequence[Field]) -> DataFrame:
    return headers.withColumns(
        {
            "column_count": F.lit(len(fields)),
            "extra_columns": F.array().cast("array<string>"),
            "extra_positions": F.array().cast("array<int>"),
            "is_valid": F.lit(True),
            "positions": F.sequence(F.lit(0), F.lit(len(fields) - 1)),
        }
    )


def _map_fields_to_columns(
    records: DataFrame, headers: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Split the records after each valid header into one string column per field. Empty fields become null."""
    empty = F.lit("")

    def get_field_text(position: Column) -> Column:
        return unescape(F.nullif(F.get("split", position), empty))

    def build_extra_field(name: Column, position: Column) -> Column:
        return F.struct(
            name.alias("name"), unescape(F.get("split", position)).alias("text")
        )

    extras = F.zip_with("extra_columns", "extra_positions", build_extra_field)
    return (
        records.join(headers.filter("is_valid"), "file_name")
        .filter("record_no > header_no")
        .withColumn("split", split_record(F.col("record_text")))
        .select(
            "file_name",
            "record_no",
            "record_text",
            (~F.equal_null(F.array_size("split"), "column_count")).alias(
                "is_malformed"
            ),
            *(
                get_field_text(F.get("positions", index)).alias(field.name)
                for index, field in enumerate(fields)
            ),
            F.filter(extras, lambda extra: extra["text"] != empty).alias(
                "extra_fields"
            ),
        )
    )


def _parse_records(
    records: DataFrame, headers: DataFrame, fields: Sequence[Field], plain_ints: bool
) -> DataFrame:
    """Parse records into typed columns and add a ``faults`` array of violations, which is null for valid records."""
    values, rules, field_checks = [], [], []
    for field in fields:
        text = F.col(field.name)
        value = parse_value(text, field.type, plain_ints)
        values.append(value.alias(field.name))
        rules.append(broken_rule(field, text, value))
        field_checks.append(_violation_struct(F.lit(field.name), rules[-1], text))

    null_str = F.lit(None).cast("string")
    violations = F.when(
        F.col("is_malformed"),
        F.array(_violation_struct(null_str, F.lit("malformed"), null_str)),
    ).when(
        F.coalesce(*rules).isNotNull(),
        F.filter(
            F.array(*field_checks), lambda check: check["broken_rule"].isNotNull()
        ),
    )
    mapped = _map_fields_to_columns(records, headers, fields)
    return mapped.select(
        "file_name",
        "record_no",
        "record_text",
        *values,
        "extra_fields",
        violations.alias("faults"),
    )


def _violation_struct(column_name: Column, rule: Column, text: Column) -> Column:
    return F.struct(
        column_name.alias("column_name"),
        rule.alias("broken_rule"),
        text.alias("field_text"),
    )


def _summarize_file_results(headers: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each file's outcome, invalid record count and rejection reason."""
    violation_types = F.collect_set(
        F.concat_ws(":", "fault.column_name", "fault.broken_rule")
    )
    invalid_files = (
        parsed.select(
            "file_name", F.posexplode_outer("faults").alias("fault_no", "fault")
        )
        .filter(F.isnotnull("fault_no"))
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("fault_no") == 0).alias("bad_records"),
            F.array_join(F.sort_array(violation_types), ", ").alias("record_faults"),
        )
    )
    header_error = F.when(
        F.size("missing_columns") > 0,
        F.concat(F.lit("header lacks "), F.array_join("missing_columns", ", ")),
    ).otherwise("header repeats a name")
    is_valid = F.col("is_valid")
    outcome = (
        F.when(~is_valid, "bad_header")
        .when(F.isnull("bad_records"), "loaded")
        .otherwise("bad_records")
    )
    return headers.join(invalid_files, "file_name", "left").select(
        "file_name",
        outcome.alias("outcome"),
        "record_count",
        F.when(is_valid, F.coalesce("bad_records", F.lit(0))).alias("bad_records"),
        F.when(is_valid, F.col("record_faults"))
        .otherwise(header_error)
        .alias("reason"),
    )
