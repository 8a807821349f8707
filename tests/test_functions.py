"""Edge-case tests for text, time and CSV expressions. The corrupt values are synthetic."""

import sys
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import transform

from funnelwright.functions import csv_lines, text, times
from tests.samples import table


def assert_expression_results(
    spark, expression, cases: dict, dtype: str = "string"
) -> None:
    df = table(spark, f"value {dtype}", [(value,) for value in cases])
    assert dict(df.select("value", expression("value")).collect()) == cases


def test_only_unicode_whitespace_characters_are_blank(spark):
    characters = [chr(code) for code in (*range(0x3100), 0xFEFF, sys.maxunicode)]
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = {
        char for char in characters if char.isspace() and char not in separators
    }
    assert_expression_results(
        spark,
        text.is_blank,
        {char: char in whitespace for char in characters} | {None: True, "": True},
    )
    assert_expression_results(
        spark,
        text.trimmed,
        {char: "" if char in whitespace else char for char in characters},
    )


def test_trims_only_leading_and_trailing_whitespace(spark):
    assert_expression_results(
        spark, text.folded, {"\xa0\tNew User\n": "new user", "É ": "é", None: None}
    )


def test_amounts_round_half_away_from_zero(spark):
    valid = {
        " 9.99\t": "9.99",
        "0.0000000005": "0.000000001",
        "-0.0000000005": "-0.000000001",
        "+.5": "0.5",
    }
    invalid = dict.fromkeys(["", "9,99", "$5", "NaN", "1 2", "9" * 40, None])
    assert_expression_results(
        spark,
        text.parse_amount,
        {raw: Decimal(value) for raw, value in valid.items()} | invalid,
    )


def test_parses_all_supported_timestamp_formats(spark):
    equivalent_timestamps = [
        "2024-06-01 09:30:00",
        "2024-6-1T9:30:0",
        "2024-06-01T09:30:00.000Z",
        "\xa02024-06-01 09:30:00 UTC\n",
        "2024-06-01T10:30:00+01",
        " 2024-05-31 23:00:00-10:30",
        "1717234200000",
    ]
    cases = dict.fromkeys(equivalent_timestamps, datetime(2024, 6, 1, 9, 30)) | {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000),
    }
    assert_expression_results(spark, times.parse_time, cases)


def test_unparseable_timestamps_are_null(spark):
    unparseable = [
        *(None, "", "now", "12:30", "2024", "2024-06", "06/01/2024", "2023-02-29"),
        *("1717234200", " 1717234200000", "171723420000\n", "-171723420000"),
        *("2024-06-01 09:30", "2024-06-01 24:00:00", "2024-06-01 09:30:00.1234567"),
        *("2024-06-01Z", "2024-06-01 09:30:00 CET", "٢٠٢٤-06-01"),
    ]
    assert_expression_results(spark, times.parse_time, dict.fromkeys(unparseable))


def test_parses_us_dates(spark):
    invalid = dict.fromkeys(
        ["02/30/2024", "31/12/2024", "6/1/24", "6/1/2024 9:30", "2024-06-01"]
    )
    valid = dict.fromkeys(["06/01/2024", "\t6/1/2024 "], date(2024, 6, 1))
    assert_expression_results(spark, times.parse_us_date, valid | invalid)


def test_weeks_start_on_sunday(spark):
    cases = {
        datetime(2024, 6, 1, 23, 59, 59): date(2024, 5, 26),
        datetime(2024, 6, 2): date(2024, 6, 2),
        datetime(2024, 6, 3): date(2024, 6, 2),
    }
    assert_expression_results(spark, times.week_start, cases, "timestamp_ntz")


def test_elapsed_hours_truncate_toward_zero_and_ignore_daylight_saving(spark):
    start = times.at(datetime(2024, 3, 9, 12))
    cases = {
        datetime(2024, 3, 9, 12, 59, 59): 0,
        datetime(2024, 3, 9, 10, 30): -1,
        datetime(2024, 3, 10, 12): 24,
        None: None,
    }
    assert_expression_results(
        spark, lambda end: times.elapsed(start, end, times.HOUR), cases, "timestamp_ntz"
    )


def test_csv_parsing_is_strict(spark):
    long_field = 'x""' * 50_000
    cases = {
        "a, b ,c\r": ["a", " b ", "c"],
        ',"",': [None, "", None],
        '"a,b","say ""hi""",\\': ["a,b", 'say "hi"', "\\"],
        f'"{long_field}",,': ['x"' * 50_000, None, None],
    } | dict.fromkeys(
        ["", "a,b", "a,b,c,d", 'a,b"c,d', '"a"b,c,d', '"a,b,c', ' "a",b,c']
    )
    assert_expression_results(
        spark,
        lambda line: transform(csv_lines.split_fields(line, 3), csv_lines.field_value),
        cases,
    )
