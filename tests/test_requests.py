"""Tests for parsing scoring payloads and free-text requests. All inputs, including malformed ones, are synthetic."""

import json
import random
from datetime import date

from pyspark.sql import functions as F

from salescast.functions.dates import extract_first_date
from salescast.operators import intents
from salescast.operators.payloads import parse_payloads, require_features
from salescast.operators.series import FEATURES
from salescast.runtime import create_literal_df
from tests.support import collect_sorted_rows, sales_frame


def messages_frame(spark, *bodies):
    return create_literal_df(spark, enumerate(bodies), "payload_id bigint, body string")


def test_rejects_payload_unless_json_object_with_list_of_feature_objects(spark):
    valid_body = '{"features": [{"month": 1}]}'
    bodies = [
        *(None, "", " ", "null", "7", '"text"', "{}", "[]", f"[{valid_body}]"),
        *(
            valid_body[:-1],
            valid_body[:-3],
            valid_body + "}",
            valid_body + " and more",
            f"{valid_body}, {valid_body}",
            valid_body + "]",
        ),
        *(
            valid_body.replace('"', "'"),
            valid_body.replace("features", "Features"),
            valid_body.replace("1", "NaN"),
        ),
        *(
            f'{{"features": {value}}}'
            for value in ("null", "[]", '"text"', '{"month": 1}', "[[]]", '[""]')
        ),
        *(
            f'{{"features": [{{"month": 1}}, {value}]}}'
            for value in ("null", "3", "true", '[{"month": 1}]')
        ),
        '{"features": [3, {"month": 1}]}',
        *(
            f"{valid_body}, {trailing_value}] junk"
            for trailing_value in ("null", "{}", '{"closing_mark": ""}')
        ),
    ]

    parsed = collect_sorted_rows(
        parse_payloads(messages_frame(spark, *bodies)),
        "payload_id",
        "record_no",
        "error_code",
    )
    assert [(bodies[payload_id], *rest) for payload_id, *rest in parsed] == [
        (body, 0, "bad_payload") for body in bodies
    ]


def test_validates_json_types_of_each_record(spark):
    cases = [
        (
            {"county": 'É "A"', "month": 12, "other": {"month": 0}},
            ('É "A"', 12.0, None),
        ),
        ({"county": "", "month": 1.5}, ("", 1.5, None)),
        ({"county": 7, "month": 0}, (None, 0.0, "invalid_month")),
        ({"county": None, "month": 1e30}, (None, 1e30, "invalid_month")),
        *(
            ({"month": month}, (None, None, "invalid_month"))
            for month in ("7", True, None, [7], {"value": 7})
        ),
        ({"Month": 7, "County": "A"}, (None, None, "invalid_month")),
        ({}, (None, None, "invalid_month")),
    ]
    body = json.dumps(
        {"sender": "till", "features": [record for record, _ in cases]}, indent=1
    )

    parsed = collect_sorted_rows(
        parse_payloads(messages_frame(spark, body)),
        "record_no",
        "county",
        "month",
        "error_code",
    )
    assert parsed == [
        (record_no, *expected) for record_no, (_, expected) in enumerate(cases, start=1)
    ]


def test_invalid_month_takes_precedence_over_missing_feature(spark):
    valid_record = dict.fromkeys(FEATURES, 1)
    body = json.dumps(
        {"features": [valid_record, valid_record | {"y_lag_7": "1"}, {"month": 13}]}
    )

    validated_df = require_features(parse_payloads(messages_frame(spark, body)))
    assert collect_sorted_rows(validated_df, "record_no", "error_code") == [
        (1, None),
        (2, "missing_feature"),
        (3, "invalid_month"),
    ]


def test_extracts_first_valid_date_without_adjacent_digits(spark):
    expected = {
        "from 2026-02-30, no, 2026-03-01": date(2026, 3, 1),
        "12026-01-01 2026-01-022 x2026-01-03y": date(2026, 1, 3),
        "2026-01-2026-01-04": date(2026, 1, 4),
        "2026-1-5 or ２０２６-01-05": None,
        None: None,
    }
    texts = create_literal_df(spark, [(text,) for text in expected], "text string")

    assert (
        dict(texts.select("text", extract_first_date(F.col("text"))).collect())
        == expected
    )


def test_first_mentions_match_brute_force_search(spark):
    names = [
        "ASH",
        "ASH VALE",
        "UPPER ASH",
        "D'ASH",
        "ST. É",
        "(OLD)",
        "A.",
        "𠀀",
        "🍾",
    ]
    tokens = [*names, " ", " ", " ", "\n", "'", "X", "9", "É", "UPPER", "VALE"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(1500)]
    texts.append("NOTHING YET. " * 20_000 + "ASH")

    def find_first_mention(text):
        padded = f" {text} "
        for start in range(1, len(padded)):
            candidates = [
                name
                for name in names
                if padded.startswith(name, start) and not padded[start - 1].isalnum()
            ]
            matches = [
                name for name in candidates if not padded[start + len(name)].isalnum()
            ]
            if matches:
                return max(matches, key=len)
        return None

    mentions = intents.find_first_mentions(
        create_literal_df(spark, enumerate(texts), "request_id bigint, text string"),
        create_literal_df(spark, [(name,) for name in names], "name string"),
    )
    assert collect_sorted_rows(mentions) == [
        (request_id, name)
        for request_id, name in enumerate(map(find_first_mention, texts))
        if name
    ]


def test_explicit_request_fields_take_precedence_over_free_text(spark):
    sales = sales_frame(
        spark,
        *({"county_name": county} for county in ("Alder ", "ALDER", "Bréa", " ", None)),
    )
    requests = create_literal_df(
        spark,
        [
            (1, "alder from 2026-01-01", "elsewhere", None),
            (2, "bréa or alder", None, date(2025, 5, 5)),
            (3, "brea", None, None),
        ],
        "request_id bigint, user_intent string, county string, start_date date",
    )

    assert collect_sorted_rows(
        intents.fill_missing_request_fields(
            requests, intents.get_distinct_counties(sales)
        )
    ) == [
        (1, "elsewhere", date(2026, 1, 1), True),
        (2, "BRÉA", date(2025, 5, 5), True),
        (3, None, None, False),
    ]
