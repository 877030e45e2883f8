"""Tests for column expressions against fixed examples and Python reference implementations."""

import math
import random
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from ledgerwash.functions import dates, numbers, postal, text
from ledgerwash.purchases import STATUS_SYNONYMS
from tests.expected import values as expected


def standard_status(value):
    return text.map_synonyms(value, STATUS_SYNONYMS)


def day_first(value):
    return dates.parse_date(value, "d/m/y")


EXAMPLES = {
    text.trim: {
        "\t a\xa0": "a",
        "  ": "",
        "a  b\u2003\x1c": "a  b",
        "\u200ba\ufeff": "\u200ba\ufeff",
    },
    standard_status: {
        "PC": "Pagamento Confirmado",
        " Entg ": "Entregue",
        "pc": "pc",
        " x ": " x ",
    },
    text.strip_special: {
        "Fogão_4²!": "Fogão_4²",
        "Wi-Fi 2.0": "WiFi 20",
        "a - b": "a  b",
        "®🔥": "",
    },
    text.title_case: {
        "bruno d'ávila": "Bruno D'Ávila",
        "wi-fi 4k": "Wi-Fi 4K",
        " LG\xa0": "Lg",
        "1ªvia": "1ªvia",
        "ßa ǆa": "Ssa ǅa",
        "sa\u0303o": "Sa\u0303O",
    },
    text.layout_pattern: {" R$ \t12,50": "A$ 99,99", "grátis²": "A²", " ": ""},
    numbers.parse_money: {
        "R$ 12,50": 12.5,
        "12,": 12.0,
        "R$ 1.234,56": None,
        "1.234": 1.23,
        "-5,00": 5.0,
        "1e3": 13.0,
        "abc": None,
        "9" * 308: None,
    },
    numbers.parse_money_signed: {
        "R$ 1.234,56": 1234.56,
        "1,234.56": 1234.56,
        "R$ -5,00": -5.0,
        "5-": 5.0,
        "1.234": 1.23,
        "1.234.567": None,
    },
    numbers.to_number: {
        "1e3": 1000.0,
        ".5": 0.5,
        " 003\n": 3.0,
        "1,5": None,
        "1d": None,
        "NaN": None,
    },
    numbers.to_integer: {" +7 ": 7, "-0": 0, "1.0": None, str(2**63): None, "٣": None},
    dates.parse_date: {
        "2024-1-5": date(2024, 1, 5),
        "1582-10-10": date(1582, 10, 10),
        "2024-02-30": None,
        "0000-01-01": None,
        "05/01/2024": None,
        "2024-01-05 00:00": None,
    },
    day_first: {"05/01/2024": date(2024, 1, 5), "1/25/2024": None},
    dates.parse_time: {
        "9:5:3": "09:05:03",
        "24:00:00": None,
        "10:00": None,
        "10:00:00.250": None,
    },
    postal.format_postal_code: {
        "1310100": "01310-100",
        "01.310-100": "01310-100",
        "abc": "00000-000",
        "123456789": "12345-6789",
    },
    postal.postal_number: {
        "01310-100": 1310100,
        "00000-000": None,
        "000000001": None,
        "": None,
    },
}

# Maps each expression to its Python reference and the tokens used to generate malformed input.
RANDOM_TEXT = {
    text.trim: (expected.trim, list(" \t\n\xa0\u2028\u200ba")),
    text.title_case: (expected.title, list("aB çÉ'-1ªßµÿİǅ\u0301\xa0𐐨")),
    numbers.to_number: (expected.number, list("0019.e-+ fx\n")),
    numbers.parse_money: (expected.money, list("00159.,-R ")),
    numbers.parse_money_signed: (expected.signed_money, list("00159.,-R\n")),
    dates.parse_date: (
        expected.day,
        ["2024-", "1900-", "2-", "13-", "1", "29", "0", " "],
    ),
    dates.parse_time: (expected.time_of_day, ["0:", "23:", "59:", "6", "0", "5", " "]),
    postal.format_postal_code: (expected.postal_code, ["0", "123", "-", " ", "٣"]),
}


def evaluate_rule(spark, rule, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(rule(col("value"))).collect()]


@pytest.mark.parametrize("rule", EXAMPLES)
def test_rule_matches_examples(spark, rule):
    examples = EXAMPLES[rule] | {None: None}
    assert dict(zip(examples, evaluate_rule(spark, rule, examples))) == examples


@pytest.mark.parametrize("rule", RANDOM_TEXT)
def test_rule_matches_reference_on_random_text(spark, rule):
    plain_rule, tokens = RANDOM_TEXT[rule]
    rng = random.Random(0)
    values = list(
        {"".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(20_000)}
    )
    assert dict(zip(values, evaluate_rule(spark, rule, values))) == {
        v: plain_rule(v) for v in values
    }


@pytest.mark.parametrize(
    ("rule", "plain_rule"),
    [(text.trim, expected.trim), (text.strip_special, expected.strip_special)],
)
def test_rule_matches_reference_on_unicode_3_2_characters(spark, rule, plain_rule):
    # Newer characters depend on the Unicode version of the Java runtime.
    category = unicodedata.ucd_3_2_0.category
    values = [c for c in map(chr, range(0x3100)) if category(c) != "Cn"]
    assert evaluate_rule(spark, rule, values) == list(map(plain_rule, values))


@pytest.mark.parametrize(
    "rule", [text.trim, text.strip_special, postal.format_postal_code]
)
def test_rule_is_idempotent(spark, rule):
    values = [value for examples in EXAMPLES.values() for value in examples]
    assert evaluate_rule(spark, lambda c: rule(rule(c)), values) == evaluate_rule(
        spark, rule, values
    )


def test_round_money_uses_floating_point_half_even_rounding(spark):
    amounts = [0.125, 1.015, 0.545, 1.005, None]
    assert evaluate_rule(spark, numbers.round_money, amounts, "double") == [
        0.12,
        1.01,
        0.55,
        1.0,
        None,
    ]


def test_clamp_min_preserves_null(spark):
    assert evaluate_rule(spark, numbers.clamp_min, [-1.0, 2.0, None], "double") == [
        0.0,
        2.0,
        None,
    ]


def test_line_total_returns_null_on_overflow(spark):
    def compute_total(price):
        return numbers.line_total(price, lit(2.0), lit(3.0))

    prices = [10.5, 1e308, math.nan, None]
    assert evaluate_rule(spark, compute_total, prices, "double") == [
        24.0,
        None,
        None,
        None,
    ]


def test_parse_money_signed_normalizes_negative_zero(spark):
    (zero,) = evaluate_rule(spark, numbers.parse_money_signed, ["-0,001"])
    assert math.copysign(1, zero) == 1


def test_parse_date_rejects_incomplete_format():
    with pytest.raises(ValueError, match="y, m and d"):
        dates.parse_date(None, "y-m")
