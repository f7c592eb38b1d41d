"""Test cell type coercion on fixed examples, and on random input against a Python reference."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from tests.helpers import sorted_table_rows
from tillwright.functions.cells import WHITESPACE
from tillwright.operators.coercion import HeaderError, match_columns, cast_rows
from tillwright.operators.frames import literal_frame
from tillwright.schemas import DATE, FLAG, INTEGER, MONEY, PAYMENTS, TEXT, Field, Sheet

OVER_LIMIT = "over limit"


def read(spark, texts, sql_type, width=None, trim=False):
    """Cast each string to `sql_type`, returning OVER_LIMIT for values that overflow the field."""
    raw_df = literal_frame(spark, enumerate(texts), "n int, cell string")
    typed_df = cast_rows(
        raw_df, Sheet("probe", (Field("cell", sql_type, width),)), trim
    )
    return [
        OVER_LIMIT if over_limit else value
        for _, value, over_limit in sorted_table_rows(typed_df)
    ]


EXAMPLES = {
    DATE: {
        **dict.fromkeys(
            [
                "2025-08-06",
                "8/6/2025",
                "08/06/2025 7:11:55",
                "\xa02025-08-06T23:59:59\n",
            ],
            date(2025, 8, 6),
        ),
        "1678-01-01": date(1678, 1, 1),
        "12/31/2261": date(2261, 12, 31),
        "2/29/2024": date(2024, 2, 29),
        **dict.fromkeys(
            ["2/29/1900", "1677-12-31", "2262-01-01", "2025-8-6", "8/6/25", "", None]
        ),
        **dict.fromkeys(
            ["2025-08-06 24:00:00", "2025-08-06 10:00", "2025-08-06\n2025-08-06"]
        ),
    },
    INTEGER: {
        **dict.fromkeys(
            ["12", "12.0", "+12.", "1.2e1", "120E-1", " 1,2 ", "0" * 50 + "12"], 12
        ),
        **dict.fromkeys(["0e99", "-0.0e-99"], 0),
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "1e99", "9" * 60], OVER_LIMIT),
        **dict.fromkeys(
            ["12.5", "12." + "0" * 50 + "1", "9" * 30 + ".5", "1e-99", "1e100", "1d"]
        ),
        **dict.fromkeys([", 5", ",", ".", "\N{ARABIC-INDIC DIGIT THREE}"]),
    },
    "decimal(2,1)": {
        "4.25": Decimal("4.3"),
        "-4.25": Decimal("-4.3"),
        "4.24" + "9" * 50: Decimal("4.2"),
        ".5": Decimal("0.5"),
        "1e-99": Decimal(0),
        "9.95": OVER_LIMIT,
        **dict.fromkeys(["NaN", "Infinity", "15%", "$4"]),
    },
    FLAG: {
        **dict.fromkeys(["1", "1.0", " 01 ", "10e-1"], True),
        **dict.fromkeys(
            ["0", "2", "1.4", "0.6", "TRUE", "yes", "1e99", "", None], False
        ),
    },
}


@pytest.mark.parametrize("sql_type", EXAMPLES)
def test_casts_examples_to_expected_values(spark, sql_type):
    expected = EXAMPLES[sql_type]
    assert dict(zip(expected, read(spark, expected, sql_type), strict=True)) == expected


def test_text_padding_is_preserved_but_excluded_from_length_check(spark):
    emoji = "\N{GRINNING FACE}"
    texts = [" abc\t", emoji * 3, "abcd", WHITESPACE, None]
    assert read(spark, texts, TEXT, width=3) == [
        " abc\t",
        emoji * 3,
        OVER_LIMIT,
        None,
        None,
    ]


def test_trimming_matches_python_strip_for_text_numbers_and_dates(spark):
    pads = [chr(code) for code in (*range(0x3100), 0xFEFF)]
    texts = [f"{pad}a b{pad}" for pad in pads] + [f"a{pad}" for pad in pads]
    assert read(spark, texts, TEXT, trim=True) == [text.strip() for text in texts]
    for sql_type, text in ((DATE, "2025-08-06"), (INTEGER, "-1")):
        values = read(spark, [pad + text + pad for pad in pads], sql_type)
        ignored = {pad for pad, value in zip(pads, values, strict=True) if value}
        assert ignored - {","} == set(WHITESPACE)


def parse_number_in_python(text: str) -> Decimal | None:
    normalized = text.strip().replace(",", "")
    match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?", normalized
    )
    return Decimal(normalized) if match else None


def test_random_numbers_match_python_decimal(spark):
    rng = random.Random(1)
    alphabet = "0000115599..,eE+- "
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(20_000)]
    numbers = [parse_number_in_python(text) for text in texts]

    def as_integer(number):
        if number is None or number != int(number):
            return None
        return int(number) if -(2**31) <= number < 2**31 else OVER_LIMIT

    def as_money(number):
        if number is None:
            return None
        rounded = number.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
        return rounded if abs(rounded) < 10**16 else OVER_LIMIT

    assert read(spark, texts, INTEGER) == list(map(as_integer, numbers))
    assert read(spark, texts, MONEY) == list(map(as_money, numbers))
    assert read(spark, texts, FLAG) == [number == 1 for number in numbers]


def test_random_dates_match_python_datetime(spark):
    rng, texts, expected = random.Random(2), [], []
    for _ in range(3000):
        year = rng.randint(1600, 2300)
        month = rng.randint(0, 13)
        day = rng.randint(0, 32)
        hour = rng.randint(0, 24)
        minute = rng.randint(0, 60)
        text = rng.choice([f"{year}-{month:02}-{day:02}", f"{month}/{day}/{year}"])
        texts.append(f"{text}{rng.choice(' T')}{hour}:{minute:02}:00")
        try:
            parsed = datetime(year, month, day, hour, minute).date()
        except ValueError:
            parsed = None
        expected.append(parsed if 1678 <= year <= 2261 else None)
    assert read(spark, texts, DATE) == expected


HEADER = ["Refund_Flag", " PAYMENT_ID\t", "paymnt_date", "sheet_row"]


def make_df_with_header(spark, names):
    return spark.range(1).selectExpr(*map(str, range(len(names)))).toDF(*names)


def test_columns_are_matched_by_normalized_name_and_missing_text_columns_are_null(
    spark,
):
    matched_df = match_columns(make_df_with_header(spark, HEADER), PAYMENTS)
    assert matched_df.columns == ["sheet_row", *PAYMENTS.columns]
    assert sorted_table_rows(matched_df) == [(3, "1", None, "2", None, None, "0")]


@pytest.mark.parametrize(
    ("names", "problem"),
    [
        ([*HEADER, "note"], "unknown"),
        ([*HEADER, "payment_id"], "repeated"),
        (HEADER[1:], "missing"),
    ],
)
def test_invalid_header_is_rejected(spark, names, problem):
    with pytest.raises(HeaderError, match=problem):
        match_columns(make_df_with_header(spark, names), PAYMENTS)
