from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import collect_rows
from tests.support.tables import frame
from tillhouse.functions import dates, json_values, numbers, text
from tillhouse.model.calendar import Calendar


@pytest.fixture
def maps(spark):
    """Return a helper that asserts a column function maps each input string to its expected value."""

    def assert_maps(column_func, cases):
        result_df = frame(spark, "sent string", zip(cases)).select(
            "sent", column_func("sent").alias("result")
        )
        assert {
            row.sent: row.asDict(recursive=True)["result"]
            for row in result_df.collect()
        } == cases

    return assert_maps


def test_integer_parsing(maps):
    valid_cases = dict.fromkeys(["7", "007", "+7", " 7.00 ", "0" * 60 + "7"], 7)
    invalid_cases = dict.fromkeys(
        [None, "", "7.", "7.5", "1e3", "1_000", "\t7", "7\n", "٧", "+-7", str(2**63)]
    )
    maps(
        numbers.as_integer,
        valid_cases | invalid_cases | {str(-(2**63)): -(2**63), "-0": 0},
    )
    maps(numbers.as_count, {"2147483647": 2**31 - 1, "2147483648": None})


def test_amounts_round_half_away_from_zero_before_overflow_check(maps):
    cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "-0.004": "0",
        "99999999.994": "99999999.99",
        "0.004" + "9" * 60: "0",
    }
    invalid_cases = dict.fromkeys(
        [None, "", "1,50", "$2", "1e3", "NaN", ".5", "5.", "99999999.995", "9" * 60]
    )
    maps(
        numbers.as_amount,
        {raw: Decimal(expected) for raw, expected in cases.items()} | invalid_cases,
    )


def test_price_per_unit(spark):
    lines = [
        (Decimal("0.05"), 2),
        (Decimal("50"), 3),
        (Decimal("9"), 0),
        (Decimal("9999999999.99"), 1),
    ]
    lines_df = frame(spark, "total decimal(12,2), quantity int", lines)
    prices_df = lines_df.select(numbers.price_per_unit("total", "quantity"))
    assert [str(price) for (price,) in collect_rows(prices_df)] == [
        "0.00",
        "0.03",
        "16.67",
        "9999999999.99",
    ]


def test_strict_date_parsing(maps):
    valid_cases = {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    maps(
        dates.as_date,
        valid_cases
        | dict.fromkeys(
            ["2023-02-29", "0000-01-01", "2024-1-5", "2024", "2024-01-05\n", None]
        ),
    )


def test_lenient_date_parsing(maps):
    parseable = {
        "2024-1-5": (date(2024, 1, 5), "iso"),
        "\t03/04/2024\N{NO-BREAK SPACE}": (date(2024, 4, 3), "day_first"),
        "4/13/2024": (date(2024, 4, 13), "month_first"),
        "2024-01-05 23:59:59.250": (date(2024, 1, 5), "iso_time"),
        "2024-1-5 1:2:3": (date(2024, 1, 5), "iso_time"),
    }
    unparseable = [
        None,
        "2024",
        "2024-02-30",
        "13/13/2024",
        "1/1/0000",
        "2024-01-05T10:00:00",
        "2024-01-05 24:00:00",
    ]
    cases = {
        raw: {"parsed_date": parsed, "date_form": date_format}
        for raw, (parsed, date_format) in parseable.items()
    }
    maps(dates.recover_date, cases | dict.fromkeys(unparseable))


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    timestamp_df = spark.range(1).select(
        dates.timestamp_ntz_literal(datetime(2026, 3, 29, 2, 30, 0, 5)).alias("at")
    )
    assert collect_rows(timestamp_df, dates.format_timestamp("at")) == [
        ("2026-03-29 02:30:00",)
    ]


def test_only_whitespace_is_stripped(maps):
    whitespace = "".join(
        c for c in map(chr, range(0x3100)) if c.isspace() and not "\x1c" <= c <= "\x1f"
    )
    non_whitespace = "\x1fa\N{ZERO WIDTH SPACE}"
    maps(
        text.strip_white_space,
        {f"{whitespace}a b{whitespace}": "a b", non_whitespace: non_whitespace},
    )
    maps(text.folded, {" straße ": "STRASSE", "\tıi": "\tII", None: None})


def test_split_json_array_requires_single_well_formed_array(maps):
    invalid = [
        None,
        "",
        "null",
        "{}",
        "[1",
        "[1,]",
        "['a']",
        "[NaN]",
        "[1] x",
        "[1]]",
        "[1],[2]",
        '["a\tb"]',
    ]
    invalid += [
        '[1],"a":[2]',
        '[1]},{"a":[2]',
        "[01]",
        '["\\x"]',
        '["a]',
        "[1 2]",
        "[{1: 2}]",
        "[[1}]",
        '["a""b"]',
    ]
    array_sizes = {
        " [ ]\n": 0,
        '[null, 1, "a", [2], {}]': 5,
        '[{"a": 1, "a": 2}, {"b": {"c": 1, "c": 2}}, null]': 3,
    }
    maps(
        lambda body: F.array_size(json_values.split_json_array(body)),
        dict.fromkeys(invalid) | array_sizes,
    )


def test_json_value_parsing_respects_types(maps):
    integers = {
        "7": 7,
        "7.0": 7,
        "0.7e1": 7,
        '" +007 "': 7,
        str(2**63 - 1): 2**63 - 1,
        "1e18": 10**18,
        "700.0": 700,
    }
    invalid_cases = dict.fromkeys(
        [
            "null",
            "true",
            "7.5",
            "75e-1",
            "1e19",
            "1e400",
            str(2**63),
            '"7e0"',
            "[7]",
            "{}",
        ]
    )
    precision_cases = {
        "9007199254740993e0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "1e-400": None,
        "0e99999999999": 0,
    }
    precision_cases |= {
        "-9.223372036854775808E+18": -(2**63),
        "1" + "0" * 2000 + "e-2000": 1,
        "1e-99999999999": None,
    }
    maps(json_values.json_integer, integers | invalid_cases | precision_cases)
    strings = {
        '""': "",
        r'"a\n\"b\""': 'a\n"b"',
        "7": None,
        "false": None,
        "null": None,
        '["a"]': None,
    }
    maps(json_values.json_string, strings)


def test_weeks_start_on_sunday_and_reset_each_year(spark):
    calendar_df = Calendar(date(2000, 1, 1), date(2001, 1, 1)).table(spark)
    week_by_date = dict(collect_rows(calendar_df, "date", "week"))
    assert len(week_by_date) == 367
    assert [
        week_by_date[date(*day)]
        for day in ((2000, 1, 1), (2000, 1, 2), (2000, 12, 31), (2001, 1, 1))
    ] == [1, 2, 54, 1]
