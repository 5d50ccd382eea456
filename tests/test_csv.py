"""Tests for CSV parsing and validation. All records, including the corrupt ones, are synthetic."""

import csv
import io
import itertools
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from salescast.functions.csv_text import parse_value, split_record, unescape
from salescast.operators.csv_checks import (
    find_rule_violations,
    check_files,
    validate_headers,
)
from salescast.runtime import create_literal_df
from salescast.schemas import Field
from salescast.sources import csv_files
from salescast.sources.csv_files import read_records, restore_files
from tests.support import collect_sorted_rows

FIELDS = (
    Field("code", limit=3, required=True),
    Field("day", "date"),
    Field("pack", "int"),
)


def records_frame(spark, files):
    """Build raw CSV records. Numbering starts at 5 because the header is just the lowest-numbered record."""
    rows = [
        (name, record_no, text)
        for name, texts in files.items()
        for record_no, text in enumerate(texts, start=5)
    ]
    return create_literal_df(
        spark, rows, "file_name string, record_no bigint, record_text string"
    )


def texts_by_file(records):
    rows = collect_sorted_rows(records, "file_name", "record_no", "record_text")
    return {
        name: [row[2] for row in group]
        for name, group in itertools.groupby(rows, lambda row: row[0])
    }


def reference_split_record(record):
    """Split a record into fields with a character-level state machine. Return ``None`` if its quoting is invalid."""
    fields, state = [""], "start"
    for char in record:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == ",":
            state = "start"
            fields.append("")
        elif char == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + (
                '"' if state == "closed" else ""
            )
        elif char in '"\n' or state == "closed":
            return None
        else:
            state, fields[-1] = "plain", fields[-1] + char
    return None if state == "quoted" else fields


def test_split_record_matches_reference_parser_on_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for size in range(8)
        for chars in itertools.product('a,"\n', repeat=size)
    ]
    records = create_literal_df(spark, [(text,) for text in texts], "text string")
    parsed = records.select(
        "text", F.transform(split_record(F.col("text")), unescape).alias("fields")
    ).toArrow()

    assert parsed["fields"].to_pylist() == [
        reference_split_record(text) for text in parsed["text"].to_pylist()
    ]


def test_split_record_handles_very_long_field(spark):
    record = F.lit('a,"' + 'x"",' * 200_000 + '",b')
    assert spark.range(1).select(F.transform(split_record(record), F.length)).first()[
        0
    ] == [1, 800_000, 1]


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        ("int", {"+7": 7, "007": 7, "-12.00": -12}, ["1.5", "1.", " 1", "1\n", "1e2"]),
        ("int", {"2147483647": 2**31 - 1}, ["2147483648"]),
        (
            "double",
            {"1": 1.0, "-1.5E2": -150.0, "+0.25": 0.25},
            [".5", "5.", "NaN", "Infinity", "1e999", "$5", "1d"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-1-1", "2024-01-01 00:00", "0000-01-01"],
        ),
        (
            "boolean",
            {"t": True, "TRUE": True, "False": False, "F": False},
            ["yes", "1", "tr", " t"],
        ),
    ],
)
def test_parse_value_accepts_only_supported_formats(spark, kind, accepted, refused):
    texts = create_literal_df(
        spark, [(text,) for text in (*accepted, *refused)], "text string"
    )
    parsed = dict(texts.select("text", parse_value(F.col("text"), kind)).collect())

    assert parsed == accepted | dict.fromkeys(refused)


def test_reads_multiline_records_across_input_splits(spark, tmp_path, set_conf):
    rng = random.Random(1)
    tokens = ["word", ",", '"', "\n", "\n\n", "é", " "]

    def make_record() -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            "".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3)
        )
        return buffer.getvalue().removesuffix("\r\n")

    files = {
        name: [make_record() for _ in range(300)]
        for name in ("plain.csv", "with space+100%.csv")
    }
    for name, texts in files.items():
        (tmp_path / name).write_bytes("".join(f"{text}\n" for text in texts).encode())
    set_conf("spark.sql.files.maxPartitionBytes", 500)

    assert texts_by_file(read_records(spark, str(tmp_path))) == files


def test_strips_record_terminators_and_isolates_unbalanced_quotes(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(b'a,b\r\n1,"x\r\ny"\r\n2,z')
    (tmp_path / "damaged.csv").write_bytes(
        b'a,b\n1,12" tall\n2,"x\ny"\n3,"never closed\n4,fine\n5,fine\n'
    )

    assert texts_by_file(read_records(spark, str(tmp_path))) == {
        "windows.csv": ["a,b", '1,"x\r\ny"', "2,z"],
        "damaged.csv": [
            "a,b",
            '1,12" tall',
            '2,"x\ny"',
            '3,"never closed',
            "4,fine",
            "5,fine",
        ],
    }


@pytest.mark.parametrize("block_bytes", [12, 10_000])
def test_unclosed_quote_invalidates_only_its_own_record(
    spark, tmp_path, set_conf, block_bytes
):
    texts = ["code,day,pack", '"1,,', '"a\nb",,', "2,,", '"\n\n",,', '3",,', '"c\nd",,']
    (tmp_path / "damaged.csv").write_text("\n".join(texts))
    set_conf("spark.sql.files.maxPartitionBytes", block_bytes)
    records = read_records(spark, str(tmp_path / "damaged.csv"))

    assert texts_by_file(records) == {"damaged.csv": texts}
    assert collect_sorted_rows(
        check_files(records, FIELDS).verdicts, "record_count", "bad_records"
    ) == [(6, 2)]


def test_ignored_header_allows_arbitrary_quoting(spark, tmp_path):
    files = {
        "unclosed": ['code,"day,pack', '"\nb",,', '"a\nb",,'],
        "two lines": ['"co\nde",day', '"\nb",,'],
    }
    for name, texts in files.items():
        (tmp_path / name).write_text("\n".join(texts))

    assert (
        texts_by_file(read_records(spark, str(tmp_path), unread_header=True)) == files
    )


def test_quoted_span_exceeding_max_record_lines_is_not_merged(
    spark, tmp_path, monkeypatch
):
    texts = ["code", '"opens', *"abcde", 'closes"']
    (tmp_path / "far.csv").write_text("\n".join(texts))
    monkeypatch.setattr(csv_files, "MAX_RECORD_LINES", 6)

    assert texts_by_file(read_records(spark, str(tmp_path))) == {"far.csv": texts}


def test_archived_files_round_trip_across_multiple_partitions(spark, set_conf):
    files = {
        "large.csv": [f'{n},"a\nb"' for n in range(200)],
        "_odd: name/50%+é.csv": ["a,b", "", " 1, 2 "],
    }
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")

    assert (
        texts_by_file(read_records(spark, restore_files(records_frame(spark, files))))
        == files
    )


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_records(spark, str(tmp_path / "nowhere"))


def test_header_validation_requires_exact_column_names(spark):
    files = {
        "ordered": ['"code",day,pack', "1,,"],
        "shuffled": ["pack,note,day,code"],
        "misspelt": ["Code, day,pack"],
        "repeated": ["code,day,pack,note,note"],
        "broken": ['code,"day,pack'],
    }
    headers = validate_headers(records_frame(spark, files), FIELDS)
    columns = [
        "file_name",
        "column_count",
        "missing_columns",
        "extra_columns",
        "is_valid",
        "in_order",
    ]

    assert collect_sorted_rows(headers, *columns) == [
        ("broken", 0, ["code", "day", "pack"], [], False, False),
        ("misspelt", 3, ["code", "day"], [" day", "Code"], False, False),
        ("ordered", 3, [], [], True, True),
        ("repeated", 5, [], ["note"], False, False),
        ("shuffled", 4, [], ["note"], True, False),
    ]


def test_reports_each_rule_violation(spark):
    files = {
        "checked": [
            "day,code,pack",
            ",🍾🍾🍾,1",
            'soon,"",1',
            ",four,1",
            ",a",
            ",a,1,extra",
            ',a"b,1',
        ],
        "skipped": ["code,day", ","],
    }
    violations = find_rule_violations(records_frame(spark, files), FIELDS)

    assert collect_sorted_rows(
        violations, "record_no", "column_name", "broken_rule", "field_text"
    ) == [
        (7, "code", "required", None),
        (7, "day", "bad_type", "soon"),
        (8, "code", "too_long", "four"),
        (9, None, "malformed", None),
        (10, None, "malformed", None),
        (11, None, "malformed", None),
    ]


FILES = {
    "shuffled": ["pack,day,code", "7,,001"],
    "decimal": ["code,day,pack", " 2,2024-01-01,12.0"],
    "renamed": ["a,b,c", "3,,"],
    "spoilt": ["code,day,pack", "4,,1", "5,,many", "6,never,some"],
    "empty": ["code,day,pack"],
}


def test_load_by_name_requires_valid_header_and_records(spark):
    result = check_files(records_frame(spark, FILES), FIELDS)

    assert collect_sorted_rows(result.rows, "code", "pack") == [(" 2", 12), ("001", 7)]
    assert collect_sorted_rows(result.verdicts) == [
        ("decimal", "loaded", 1, 0, None),
        ("empty", "loaded", 0, 0, None),
        ("renamed", "bad_header", 1, None, "header lacks code, day, pack"),
        ("shuffled", "loaded", 1, 0, None),
        ("spoilt", "bad_records", 3, 2, "day:bad_type, pack:bad_type"),
    ]


def test_load_by_position_ignores_headers_and_parses_integers_strictly(spark):
    result = check_files(records_frame(spark, FILES), FIELDS, by_position=True)

    assert collect_sorted_rows(result.rows, "code", "pack") == [("3", None), ("7", 1)]
