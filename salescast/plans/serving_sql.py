"""DuckDB SQL equivalents of the serving jobs that need no trained model, defined over the input tables."""

from salescast.operators.series import HISTORY_FEATURES
from salescast.plans.features_sql import (
    DAILY_SERIES,
    HISTORY_EXPRESSIONS,
    COUNTY_WINDOW,
    calendar_features_sql,
)

VALIDATED_RECORDS = """
    WITH messages AS (
        SELECT DISTINCT payload_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.features') AS features
        FROM scoring_payloads
    ), listed AS (
        SELECT payload_id, json_extract(features, '$[*]') AS records,
               (json_type(features) = 'ARRAY' AND list_distinct(json_type(features, '$[*]')) = ['OBJECT']) IS TRUE
                   AS is_sound
        FROM messages
    ), records AS (
        SELECT payload_id, generate_subscripts(records, 1)::int AS record_no, unnest(records) AS record
        FROM listed
        WHERE is_sound
    )
    SELECT payload_id, record_no,
           CASE WHEN json_type(record, '$.county') = 'VARCHAR' THEN record ->> '$.county' END AS county,
           CASE WHEN json_type(record, '$.month') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (record ->> '$.month')::double END AS month,
           CASE WHEN (month BETWEEN 1 AND 12) IS NOT TRUE THEN 'invalid_month' END AS error_code
    FROM records
    UNION ALL
    SELECT payload_id, 0, NULL, NULL, 'bad_payload' FROM listed WHERE NOT is_sound"""

COMPLETED_REQUESTS = r"""
    WITH known AS (
        SELECT string_agg(regexp_escape(name), '|' ORDER BY length(name) DESC) AS any_name
        FROM (SELECT DISTINCT trim(upper(county), ' ') AS name FROM warehouse_lines)
        WHERE name <> ''
    ), first_dates AS (
        SELECT request_id, arg_min(try_cast(text[place + 1:place + 10] AS date), place) AS found
        FROM (
            SELECT request_id, ' ' || user_intent || ' ' AS text, unnest(range(1, length(user_intent))) AS place
            FROM forecast_requests
        )
        WHERE regexp_full_match(text[place:place + 11], '[^0-9][0-9]{4}-[0-9]{2}-[0-9]{2}[^0-9]')
          AND text[place + 1:place + 4] <> '0000'
        GROUP BY request_id
    )
    SELECT *, county IS NOT NULL AND start_date IS NOT NULL AS is_complete
    FROM (
        SELECT request_id,
               coalesce(county, nullif(regexp_extract(
                   upper(user_intent),
                   '(?:^|[^\p{L}\p{Nd}])(' || (SELECT any_name FROM known) || ')(?:$|[^\p{L}\p{Nd}])',
                   1
               ), '')) AS county,
               coalesce(start_date, found) AS start_date
        FROM forecast_requests LEFT JOIN first_dates USING (request_id)
    )"""

REQUEST_RECORDS = f"""
    SELECT request_id, start_date, ds AS history_ds, r.county, bottles, liters, transactions,
           {calendar_features_sql("start_date")}, {", ".join(HISTORY_FEATURES)}
    FROM (FROM forecast_requests WHERE county IS NOT NULL AND start_date IS NOT NULL) r
    ASOF LEFT JOIN (SELECT *, {HISTORY_EXPRESSIONS} FROM ({DAILY_SERIES}) {COUNTY_WINDOW}) h
        ON h.county = r.county AND h.ds <= r.start_date"""
