from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from tallyhouse.functions import cells, days, money, text, unions
from tallyhouse.functions.sql import literal


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"cell {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(function("cell")).collect()]


def assert_evaluates_to(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, function, expected, data_type))) == expected
    )


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_parses_amounts(spark, any_ansi_mode):
    valid_cases = {
        " 12.5 ": "12.50",
        "+.5": "0.50",
        "7.": "7.00",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.5E+2": "150.00",
        "0e50": "0.00",
        "1e-999999999": "0.00",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid_inputs = [
        "7,5",
        "NaN",
        "10 dias",
        "",
        ".",
        "1f",
        "1\n",
        "\t1",
        "٣",
        "1e16",
        "1e999",
        None,
    ]
    expected = {raw: Decimal(value) for raw, value in valid_cases.items()}
    assert_evaluates_to(
        spark, cells.to_amount, expected | dict.fromkeys(invalid_inputs)
    )


@search(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("0123456789.+-e ,", max_size=8), min_size=100, max_size=200))
def test_amount_parsing_matches_python_decimal(spark, raw_values):
    def parse_decimal(raw):
        try:
            value = Decimal(raw).quantize(Decimal("0.01"), ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return value if abs(value) < 10**16 else None

    assert evaluate(spark, cells.to_amount, raw_values) == list(
        map(parse_decimal, raw_values)
    )


def test_parses_day_counts(spark, any_ansi_mode):
    invalid_cases = dict.fromkeys(["NaN", "Infinity", "1d", "0x1p3", "1e999", "7,5"])
    assert_evaluates_to(
        spark, cells.to_days, {" 2.5 ": 2.5, "-5": -5.0, "1e1": 10.0} | invalid_cases
    )


def test_parses_ids(spark, any_ansi_mode):
    equivalent_cases = dict.fromkeys(
        ["123", " 00123 ", "123.0", "+123.", "1.23e2", "1230E-1"], 123
    )
    boundary_cases = {
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        ".0": 0,
    }
    invalid_inputs = [
        "123.5",
        "S/N",
        "",
        "9223372036854775808",
        f"1.{'0' * 30}1",
        "1e19",
        "15e-1",
    ]
    assert_evaluates_to(
        spark,
        cells.to_id,
        equivalent_cases | boundary_cases | dict.fromkeys(invalid_inputs),
    )


def test_parsers_accept_non_string_columns(spark):
    assert_evaluates_to(
        spark, cells.to_id, {123.0: 123, 1e10: 10**10, 0.5: None}, "double"
    )
    timestamp = datetime(2025, 4, 2, 9)
    assert_evaluates_to(
        spark, cells.to_date_lenient, {timestamp: timestamp.date()}, "timestamp_ntz"
    )


def test_parses_dates(spark, any_ansi_mode):
    valid_inputs = [
        " 2025-04-22 ",
        "2025-04-22T",
        "2025-04-22 25:61",
        "2025-04-22T17:30\nx",
    ]
    invalid_inputs = [
        "22/04/2025",
        "2025-04-31",
        "2025-4-2",
        "2025-04",
        "2025-04-22\n",
        "0000-01-01",
    ]
    expected = dict.fromkeys(valid_inputs, date(2025, 4, 22)) | dict.fromkeys(
        invalid_inputs
    )
    assert_evaluates_to(spark, cells.to_date_lenient, expected)


def test_normalizes_codes_and_labels(spark):
    codes = {
        "5.102": "5102",
        " 0101 ": "0101",
        "6906": "6906",
        "N/D": None,
        "": None,
        "٣": None,
    }
    assert_evaluates_to(spark, cells.normalize_fiscal_code, codes)
    assert_evaluates_to(
        spark,
        cells.normalize_label,
        {" Saúde ": "SAÚDE", "  ": None, "a\t": "A\t", None: None},
    )


def test_business_days_match_numpy(spark):
    start_dates = [date(1969, 12, 25) + timedelta(n) for n in range(15)] + [
        date(2025, 4, 15)
    ]
    date_ranges = [
        (start, start + timedelta(length))
        for start in start_dates
        for length in range(-9, 32)
    ]
    df = spark.createDataFrame(
        [*date_ranges, (None, start_dates[0])], "first date, last date"
    )
    actual = [
        row[0] for row in df.select(days.business_days("first", "last")).collect()
    ]
    assert actual == [
        *(max(np.busday_count(*date_range), 0) for date_range in date_ranges),
        None,
    ]


def test_clamp_preserves_null(spark):
    assert_evaluates_to(
        spark,
        lambda column: days.clamp(column, "0", "5"),
        {-1: 0, 3: 3, 9: 5, None: None},
        "int",
    )


def test_money_rounds_half_to_even(spark):
    expected = {Decimal("0.125"): Decimal("0.12"), Decimal("0.135"): Decimal("0.14")}
    assert_evaluates_to(spark, money.round_money, expected, "decimal(9,3)")


def test_formats_brl_currency(spark):
    cases = {
        "-0.75": "R$ -0,75",
        "0": "R$ 0,00",
        "1234567890123456.7": "R$ 1.234.567.890.123.456,70",
    }
    expected = {Decimal(amount): formatted for amount, formatted in cases.items()}
    assert_evaluates_to(spark, money.format_brl, expected, "decimal(28,2)")


UNION_NAMES = {
    "sindb rj - sind. prof.": ("Rio de Janeiro", "SINDB RJ"),
    "SINDC SUL - SIND.EST.RS": ("Rio Grande do Sul", "SINDC SUL"),
    "SINDD SP - FILIAL-PR": ("Paraná", "SINDD SP"),
    "SINDH-RS - GERAL": ("Rio Grande do Sul", "SINDH-RS -"),
    "Sind. de São Paulo": ("São Paulo", "SIND. DE"),
    "SIND RJ DE SÃO PAULO": ("Rio de Janeiro", "SIND RJ"),
    "Paraná e São Paulo": ("São Paulo", "PARANÁ E"),
    "SIND SAO PAULO": (None, "SIND SAO"),
    "SIND (SP)": (None, "SIND (SP)"),
    "SIND SP/RJ": (None, "SIND SP/RJ"),
    "\tsind\N{NO-BREAK SPACE}\npr\n": ("Paraná", "SIND PR"),
    "sp": ("São Paulo", "SP"),
    " ": (None, None),
    None: (None, None),
}


def test_extracts_state_and_key_from_union_name(spark):
    assert_evaluates_to(
        spark,
        unions.state_from_union,
        {name: expected[0] for name, expected in UNION_NAMES.items()},
    )
    assert_evaluates_to(
        spark,
        unions.union_key,
        {name: expected[1] for name, expected in UNION_NAMES.items()},
    )


def test_extracts_directory_and_file_name_from_path(spark):
    assert_evaluates_to(
        spark,
        text.folder_of,
        {"a/b/c.x": "a/b", "c.x": "", "/c": "", "a//c": "a/", "a/": "a"},
    )
    assert_evaluates_to(
        spark, text.file_name_of, {"a/b/c.x": "c.x", "c.x": "c.x", "a/": ""}
    )


def test_safe_file_names_are_unique_ignoring_case(spark):
    values = [None, "", "AB", "ab", "../x", "NOT-GIVEN", "not-given", "x" * 999]
    names = evaluate(spark, text.safe_file_name, values)
    assert len({name.lower() for name in names}) == len(values)
    assert all("/" not in name and len(name) < 100 for name in names)


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "a\\b\\",
        "${spark.app.name}",
        '"\n',
        date(2025, 1, 2),
        Decimal("1E+2"),
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )
