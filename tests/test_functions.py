"""Tests for value parsing, strict JSON parsing, exact decimal arithmetic and timezone-naive timestamps."""

from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runledger import schema
from runledger.functions.calendar import month_label, seconds_between
from runledger.functions.decimals import (
    to_gibibytes,
    format_gibibytes,
    mean_loss,
    mean_score,
    percentage,
)
from runledger.functions.json_text import with_json_map
from runledger.functions.text_forms import compare_magnitude, parse_value
from tests import brute_force
from tests.building import make_df, make_uuid
from tests.comparing import rows_of

PARSING_INPUTS = [
    None,
    "",
    " ",
    "5",
    "5.",
    ".5",
    ".",
    "+.5E+0",
    " 1e-3 ",
    "\t1",
    "1\n",
    "1e",
    "e1",
    "--1",
]
PARSING_INPUTS += [
    "1e-3f",
    "0,5",
    "NaN",
    "Infinity",
    "0x10",
    "1_0",
    "١",
    "1 1",
    "-0",
    "0" * 60 + "7",
]
PARSING_INPUTS += [
    "9.99994",
    "9.99995",
    "-9.99995",
    "0.00005",
    "-0.00005",
    "0.0000" + "4" + "9" * 60,
]
PARSING_INPUTS += [
    "999999.99994",
    "999999.99995",
    "0e99",
    "1e-999999999",
    "1e999999999",
    "1" + "0" * 50 + "e-50",
]
PARSING_INPUTS += [str(number) for number in (2**63 - 1, 2**63, -(2**63), -(2**63) - 1)]
PARSING_INPUTS += [
    "true",
    "FALSE",
    "tRuE",
    " true",
    "yes",
    "t",
    "\U0001f600" * 20,
    "\U0001f600" * 21,
]
PARSING_INPUTS += [
    make_uuid(10, 1),
    make_uuid(10, 1).upper(),
    make_uuid(10, 1) + "\n",
    make_uuid(10, 1)[1:],
]
PARSING_INPUTS += [
    f"2024-02-29 23:59:59{suffix}"
    for suffix in ("", ".", ".5", ".123456", ".1234567", "Z", " ")
]
PARSING_INPUTS += [
    "2023-02-29 00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-1-1 00:00:00",
]
PARSING_INPUTS += [
    "2024-01-01T00:00:00",
    "0000-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "2025-03-09 02:30:00",
]


def round_half_up(value: Fraction, scale: int) -> Fraction:
    rounded = Fraction(int(abs(value) * 10**scale + Fraction(1, 2)), 10**scale)
    return -rounded if value < 0 else rounded


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_value_matches_reference_parser(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    types = [
        schema.UUID,
        schema.BIGINT,
        schema.SCORE,
        schema.LOSS,
        schema.BOOLEAN,
        schema.TIMESTAMP,
    ]
    types += [schema.TEXT, schema.varchar(20)]
    df = make_df(spark, [(text,) for text in PARSING_INPUTS], "text string")

    for text, *values in df.select(
        "text", *(parse_value("text", t) for t in types)
    ).collect():
        assert values == [
            brute_force.parse(text, value_type) for value_type in types
        ], text


def test_magnitudes_compare_exactly_beyond_double_precision(spark):
    bounds = ["0.001", "0.05", "1e12", "1e-12"]
    texts = [
        "0.000" + "9" * 40,
        "0.001" + "0" * 40 + "1",
        "10.00E-4",
        "-0.04" + "9" * 30,
        " 5e-2 ",
    ]
    texts += [
        "999999999999." + "9" * 30,
        "1000000000000",
        "0.1e-11",
        "0",
        "1e400",
        "1e-400",
    ]
    df = make_df(spark, [(text,) for text in [*texts, "NaN"]], "text string")

    actual = rows_of(df.select(*(compare_magnitude("text", bound) for bound in bounds)))

    expected = [
        tuple(Decimal(t).copy_abs().compare(Decimal(b)) for b in bounds) for t in texts
    ]
    assert actual == [*expected, (None,) * len(bounds)]


def test_json_parsing_accepts_only_a_single_complete_object(spark):
    # The invalid inputs are synthetic test data.
    invalid_inputs = [
        None,
        "",
        "null",
        "7",
        '"text"',
        '{"a": "1"',
        '{"a": "1"} x',
        '{"a": "1"}{"b": "2"}',
    ]
    invalid_inputs += [
        '{"a": "1"}, {"end": "0"}]',
        '[{"a": "1"}]',
        "{'a': '1'}",
        '{"a": "1",}',
        '{"a": "\n"}',
    ]
    valid_cases = {
        "{}": {},
        ' {"a": null, "A": "\\u00e9", "end": ""}\n': {"a": None, "A": "é", "end": ""},
    }
    df = make_df(
        spark, [(text,) for text in [*invalid_inputs, *valid_cases]], "text string"
    )

    assert (
        dict(rows_of(with_json_map(df, "text", "fields")))
        == dict.fromkeys(invalid_inputs) | valid_cases
    )


def test_mean_just_below_midpoint_is_not_rounded_up(spark):
    totals = [
        (Decimal("10001.5"), 20_001),
        (Decimal("1.0001"), 2),
        (Decimal("-1.0001"), 2),
    ]
    totals += [(Decimal("5000499999999.9999"), 10**13), (None, 0)]
    df = make_df(spark, totals, "total decimal(18,4), n bigint")

    means = [mean for (mean,) in rows_of(df.select(mean_score("total", "n")))]

    assert means == [*map(Decimal, ["0.5", "0.5001", "-0.5001", "0.5"]), None]


@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(1, 10**13)), min_size=50
    )
)
def test_means_and_percentages_round_like_exact_fractions(spark, pairs):
    cases = [
        (Decimal(mean * n + n // 2).scaleb(-4), abs(mean) % n, n) for mean, n in pairs
    ]
    df = make_df(spark, cases, "total decimal(24,4), part bigint, n bigint")

    actual = rows_of(df.select(mean_loss("total", "n"), percentage("part", "n")))

    assert actual == [
        (
            round_half_up(Fraction(total) / n, 4),
            round_half_up(Fraction(100 * part, n), 1),
        )
        for total, part, n in cases
    ]


@given(
    st.lists(
        st.tuples(st.integers(-(10**22), 10**22), st.integers(1, 10**21)), min_size=50
    )
)
def test_to_gibibytes_is_exact_when_product_would_overflow(spark, pairs):
    pairs = [*pairs, (2**26, 1), (-(2**26), 1), (10**22 - 1, 10**21 - 1)]
    cases = [
        (Decimal(size), Decimal(factor)) for size, factor in [*pairs, (10**30, 10**30)]
    ]
    df = make_df(spark, cases, "size decimal(38,0), times decimal(38,0)")

    actual = [value for (value,) in rows_of(df.select(to_gibibytes("size", "times")))]

    assert actual == [
        *(round_half_up(Fraction(size * factor, 2**30), 3) for size, factor in pairs),
        None,
    ]


def test_format_gibibytes_is_exact_at_any_size(spark):
    max_long = 2**63 - 1
    cases = [
        (2**26, 1),
        (-(2**26), 1),
        (536_871, 1),
        (12_345, 678),
        (1 - 10**38, max_long),
    ]
    df = make_df(
        spark,
        [(Decimal(size), factor) for size, factor in cases],
        "size decimal(38,0), n long",
    )

    actual = [
        text for (text,) in rows_of(df.select(format_gibibytes("size", ["n"] * 4)))
    ]

    assert actual[:3] == ["0.063", "-0.063", "0.001"]
    for text, (size, factor) in zip(actual, cases):
        assert abs(Fraction(text) - Fraction(size * factor**4, 2**30)) <= Fraction(
            1, 2000
        )


def test_time_arithmetic_ignores_daylight_saving(spark):
    timestamps = [(datetime(2025, 3, 1), datetime(2025, 3, 9, 2, 30, 0, 1))]
    df = make_df(spark, timestamps, "a timestamp_ntz, b timestamp_ntz")

    actual = rows_of(df.select(seconds_between("a", "b"), month_label(F.col("a"))))

    assert actual == [(8 * 86_400 + Decimal("9000.000001"), "2025-03")]
