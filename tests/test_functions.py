import csv
import hashlib
import io
import random
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from gatehouse.functions.csv_text import (
    parse_csv_fields,
    split_csv_records,
    first_csv_record,
)
from gatehouse.functions.identifier import (
    block_code,
    identifier_hash,
    price_code,
    town_initial,
)
from gatehouse.functions.months import (
    is_malformed_month,
    month_number,
    month_from_number,
    parse_month,
    try_parse_month,
)
from gatehouse.functions.numbers import parse_number, truncated_mean
from gatehouse.functions.text import (
    MISSING_MARKERS,
    WHITESPACE,
    normalize_string,
    null_if_marker,
)
from gatehouse.runtime.actions import create_small_dataframe
from tests.support import evaluate_expression


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_string_normalization_matches_python(spark):
    rng = random.Random(0)
    alphabet = [
        *WHITESPACE,
        *"aZ~!\x00\x7f\xdf\xe9" * 3,
        "\N{ZERO WIDTH SPACE}",
        "\U0001f3e0",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)]
    assert_expression_results(
        spark,
        normalize_string("value"),
        {text: text.strip().upper() for text in texts} | {None: None},
    )


def test_only_exact_markers_become_null(spark):
    non_markers = ["na", " NA", "NA ", "NAN", "none", " ", "0"]
    assert_expression_results(
        spark,
        null_if_marker("value"),
        dict.fromkeys(MISSING_MARKERS) | {text: text for text in non_markers},
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        "67": 67.0,
        "-1.5": -1.5,
        "2.3E+05": 230_000.0,
        "\xa0+80.\n": 80.0,
        ".5": 0.5,
        "1e-400": 0.0,
    }
    invalid_inputs = [
        "1,000",
        "$5",
        "12D",
        "12F",
        "NAN",
        "Infinity",
        "1e999",
        "0x10",
        "0x1p3",
        "-0X1P3",
        "1 0",
        ".",
        "",
    ]
    invalid_inputs += ["\x001", "1\x00", "1e", "--1", "\N{FULLWIDTH DIGIT ONE}", None]
    assert_expression_results(
        spark, parse_number("value"), valid_cases | dict.fromkeys(invalid_inputs)
    )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.7, 0.1, 0.1, 0.1] * 3 + [10.0], 1.0),
        ([299_999.7, 300_000.1, 300_000.1, 300_000.1] * 50, 300_000.0),
        ([299_999.9, None], 299_999.0),
        ([-350.9], -350.0),
        ([1e30, 3e30], 2e30),
        ([None], None),
    ],
)
def test_truncated_mean_is_exact(spark, amounts, expected):
    df = create_small_dataframe(
        spark, ([amount] for amount in amounts), "amount double"
    )
    assert df.agg(truncated_mean("amount")).first()[0] == expected


def test_month_parsing(spark):
    months = {
        "2012-01": date(2012, 1, 1),
        "2013-4": date(2013, 4, 1),
        "1500-12": date(1500, 12, 1),
        None: None,
    }
    malformed = [
        "2012-13",
        "2012-0",
        "2012-00",
        "12-01",
        "2012-01-01",
        " 2012-01",
        "2012-01\n",
        "2012",
        "",
    ]
    assert_expression_results(spark, parse_month("value"), months)
    assert_expression_results(
        spark, try_parse_month("value"), months | dict.fromkeys(malformed)
    )
    assert_expression_results(
        spark,
        is_malformed_month("value"),
        dict.fromkeys(months, False) | dict.fromkeys(malformed, True),
    )
    with pytest.raises(SparkRuntimeException, match="malformed month: 2012-13"):
        evaluate_expression(spark, parse_month("value"), ["2012-13"])


def test_month_number_round_trip(spark):
    origin = date(2012, 3, 15)
    months = {date(2012, 3, 1): 0, date(2011, 12, 1): -3, date(2016, 12, 1): 57}
    assert_expression_results(spark, month_number("value", origin), months, "date")
    assert_expression_results(
        spark,
        month_from_number("value", origin),
        {offset: month for month, offset in months.items()},
        "int",
    )


def test_identifier_components(spark):
    fullwidth_seven = "\N{FULLWIDTH DIGIT SEVEN}"
    block_cases = {
        "19": "019",
        "1234A": "123",
        "12A3": "012",
        "BLK 5-2": "005",
        "ABC": "000",
        None: "000",
    }
    assert_expression_results(
        spark,
        block_code("value"),
        block_cases | {fullwidth_seven: f"00{fullwidth_seven}"},
    )
    price_cases = {
        299_999.9: "29",
        1_050_000.0: "10",
        7.0: "07",
        -350.0: "-3",
        -0.5: "00",
        9.99: "09",
        1.5e30: "15",
    }
    assert_expression_results(
        spark, price_code("value"), price_cases | {None: "00"}, "double"
    )
    assert_expression_results(
        spark,
        town_initial("value"),
        {" bedok": "B", "\xdftadt": "S", " ": None, None: None},
    )


def test_hash_is_sha256_of_utf8(spark):
    hashes = {
        text: hashlib.sha256(text.encode()).hexdigest()
        for text in ("S0192301A", "S0192301\xc4")
    }
    assert_expression_results(spark, identifier_hash("value"), hashes | {None: None})


def test_csv_round_trip(spark):
    rng = random.Random(0)
    cases = {}
    for _ in range(500):
        rows = [
            [
                "".join(rng.choices('ab ,"\\\n\r', k=rng.randrange(5)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(rng.randrange(4))
        ]
        text = io.StringIO()
        csv.writer(
            text, lineterminator=rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
        ).writerows(rows)
        cases[rng.choice(["", "\N{BYTE ORDER MARK}", "\r\n"]) + text.getvalue()] = rows
    assert_expression_results(
        spark,
        F.transform(
            split_csv_records("value"), lambda record: parse_csv_fields(record)
        ),
        cases,
    )
    assert_expression_results(
        spark,
        parse_csv_fields(first_csv_record("value")),
        {text: rows[0] for text, rows in cases.items() if rows},
    )


def test_parses_csv_with_long_fields_and_wide_rows(spark):
    field = 'a "b",\n' * 100_000
    quoted = '"' + field.replace('"', '""') + '"'
    parsed = F.transform(
        split_csv_records("value"), lambda record: parse_csv_fields(record)
    )
    assert_expression_results(
        spark,
        parsed,
        {f"x,{quoted}": [["x", field]], '"",' * 100_000: [[""] * 100_001]},
    )
