"""DuckDB reference queries for the CSV loads, run against the archived records."""

from salescast.plans.loads import POPULATION_CSV, SALES_CSV, CsvSource
from salescast.plans.marts_sql import finite
from salescast.schemas import SALES_FIELDS, Field

_FIELD = r'"(?:[^"]|"")*"|[^",\r\n]*'

FINITE_SALES_COLUMNS = ", ".join(
    f"{finite(field.name)} AS {field.name}" if field.type == "double" else field.name
    for field in SALES_FIELDS
)


def _cast_field_sql(field: Field, by_position: bool = False) -> str:
    column = f"r.{field.name}"
    if field.type == "string":
        return column
    pattern, cast_expr = {
        "date": (
            r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
            f"CASE WHEN {column} >= '0001' THEN try_cast({column} AS date) END",
        ),
        "boolean": ("(?i)true|false|t|f", f"lower({column}[1]) = 't'"),
        "int": (
            r"[+-]?[0-9]+" + ("" if by_position else r"(\.0+)?"),
            f"try_cast({column} AS int)",
        ),
        "double": (
            r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
            finite(f"try_cast({column} AS double)"),
        ),
    }[field.type]
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN {cast_expr} END"


def _validate_field_sql(field: Field, by_position: bool = False) -> str:
    null_violation = "'required'" if field.required else "NULL"
    return f"""CASE WHEN r.{field.name} IS NULL THEN {null_violation}
                    WHEN length(r.{field.name}) > {field.limit or "NULL"} THEN 'too_long'
                    WHEN {_cast_field_sql(field, by_position)} IS NULL THEN 'bad_type' END"""


def validated_records_cte(source: CsvSource, by_position: bool = False) -> str:
    """Build a WITH clause that defines the ``headers``, ``records`` and ``accepted`` (typed rows) CTEs for a source."""
    raw_columns = ", ".join(
        f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
        for name in source.columns
    )
    rules = ", ".join(
        _validate_field_sql(field, by_position) for field in source.fields
    )
    typed_columns = ", ".join(
        f"{_cast_field_sql(field)} AS {field.name}" for field in source.fields
    )
    return f"""
    WITH split AS (
        SELECT file_name, record_no,
               record_no = min(record_no) OVER (PARTITION BY file_name) AS is_header,
               count(*) OVER (PARTITION BY file_name) - 1 AS record_count,
               CASE WHEN regexp_full_match(record_text, '({_FIELD})(,({_FIELD}))*') THEN list_transform(
                   regexp_extract_all(record_text || ',', '({_FIELD}),', 1),
                   lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
               ) END AS fields
        FROM {source.archive}
    ), headers AS (
        SELECT file_name, record_count, {source.columns} AS expected,
               {"expected" if by_position else "coalesce(fields, [])"} AS names,
               list_has_all(names, expected) AND list_unique(names) = len(names) AS is_valid
        FROM split
        WHERE is_header
    ), records AS (
        SELECT *, is_malformed OR coalesce({rules}) IS NOT NULL AS is_bad
        FROM (
            SELECT file_name, record_no, len(fields) IS DISTINCT FROM len(names) AS is_malformed, {raw_columns},
                   list_sort(list_filter(
                       list_zip(names, fields), lambda pair: pair[2] <> '' AND NOT list_contains(expected, pair[1])
                   )) AS extras
            FROM split JOIN headers USING (file_name)
            WHERE is_valid AND NOT is_header
        ) r
    ), accepted AS (
        SELECT file_name, extras, {typed_columns}
        FROM records r
        QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY file_name)
    )"""


def _bulk_load_sql(source: CsvSource) -> str:
    return f"{validated_records_cte(source, by_position=True)} SELECT * EXCLUDE (file_name, extras) FROM accepted"


def _reload_sql(source: CsvSource) -> str:
    return f"""{validated_records_cte(source)}
    SELECT * EXCLUDE (extras) FROM (SELECT DISTINCT * EXCLUDE (file_name) FROM accepted)"""


def _header_findings_sql(source: CsvSource) -> str:
    def list_difference_sql(left: str, right: str) -> str:
        difference = f"list_distinct(list_filter({left}, lambda name: NOT list_contains({right}, name)))"
        return f"coalesce(array_to_string(list_sort({difference}), ','), '')"

    return f"""{validated_records_cte(source)}
    SELECT '{source.table.name}' AS source, file_name, len(names)::int AS column_count, record_count,
           {list_difference_sql("expected", "names")} AS missing_columns,
           {list_difference_sql("names", "expected")} AS extra_columns,
           is_valid, names = expected AS in_order
    FROM headers"""


def _rule_violations_sql(source: CsvSource) -> str:
    field_checks = " UNION ALL ".join(
        f"SELECT file_name, record_no, '{field.name}', {_validate_field_sql(field)}, {field.name}"
        " FROM records r WHERE NOT is_malformed"
        for field in source.fields
    )
    return f"""{validated_records_cte(source)}
    SELECT '{source.table.name}' AS source, *
    FROM (
        SELECT file_name, record_no, NULL AS column_name, 'malformed' AS broken_rule, NULL AS field_text
        FROM records
        WHERE is_malformed
        UNION ALL {field_checks}
    )
    WHERE broken_rule IS NOT NULL"""


BULK_LOADED_SALES = _bulk_load_sql(SALES_CSV)
BULK_LOADED_POPULATION = _bulk_load_sql(POPULATION_CSV)
RELOADED_SALES = _reload_sql(SALES_CSV)
RELOADED_POPULATION = _reload_sql(POPULATION_CSV)
APPENDED_SALES = (
    f"({RELOADED_SALES}) EXCEPT SELECT {FINITE_SALES_COLUMNS} FROM invoice_lines"
)
HEADER_FINDINGS = f"({_header_findings_sql(SALES_CSV)}) UNION ALL ({_header_findings_sql(POPULATION_CSV)})"
CSV_RULE_VIOLATIONS = f"({_rule_violations_sql(SALES_CSV)}) UNION ALL ({_rule_violations_sql(POPULATION_CSV)})"
