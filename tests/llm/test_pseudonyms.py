"""Tests for reversible, format-preserving pseudonymization. All PII here is synthetic."""

import re
from datetime import date

import pytest

from tests.helpers import get_executed_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_rows, table
from tillwright.llm.feistel import FeistelCipher
from tillwright.llm.pseudonyms import (
    iban_remainder,
    luhn_remainder,
    pseudonymize,
    replace_pii,
)

KEY = b"a key made up for the tests"
VALUES = {
    "4111 1111 1111 1111": "card",
    "4111111111111112": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "BE68 5390 0754 7034": "iban",
    "ES91 2100 0418 4502 0005 1332": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "123-45-6789": "ssn",
    "+1 (017) 555-0113": "phone",
    "+44 20 7946 0958": "phone",
    "+49 (0)30 5550123": "phone",
    "+442079460958": "phone",
    "192.0.2.15": "ip",
    "Ann.Lee7@mail.example.com": "email",
    "2024-02-29": "date",
    "31.12.1999": "date",
    "25/12/2001": "date",
    "07/04/1976": "date",
}


def pseudonymize_value(value: str, key: bytes = KEY, restore: bool = False) -> str:
    return replace_pii(value, FeistelCipher(key, restore))[0]


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1_000])
def test_feistel_cipher_is_invertible_permutation_for_any_domain_size(size):
    ciphertexts = [
        FeistelCipher(KEY).permute(value, size, "tweak") for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    assert [
        FeistelCipher(KEY, True).permute(value, size, "tweak") for value in ciphertexts
    ] == [*range(size)]


@pytest.mark.parametrize("value", VALUES)
def test_pseudonym_is_format_preserving_key_dependent_and_reversible(value):
    text, spans = replace_pii(f"é ({value}).", FeistelCipher(KEY))
    assert spans == [(3, 3 + len(value), VALUES[value])]
    assert shape(text[3:-2]) == shape(value)
    assert len({value, text[3:-2], pseudonymize_value(value, b"another key")}) == 3
    assert pseudonymize_value(text, restore=True) == f"é ({value})."


@pytest.mark.parametrize("value", VALUES)
def test_adjacent_numbers_do_not_affect_detection_or_pseudonym(value):
    for prefix, suffix in [
        ("AB12", "2024"),
        ("+5 points", "1500 EUR"),
        ("on", "4.3.2021"),
    ]:
        expected = f"{prefix} {pseudonymize_value(value)} {pseudonymize_value(suffix)}"
        assert pseudonymize_value(f"{prefix} {value} {suffix}") == expected


def test_preserves_checksums_and_ignores_separators():
    card = pseudonymize_value("4111111111111111")
    assert (card[0], luhn_remainder(card)) == ("4", 0)
    assert luhn_remainder(pseudonymize_value("4111111111111112")) == 1
    assert pseudonymize_value("4111-1111-1111-1111").replace("-", "") == card
    assert iban_remainder(pseudonymize_value("GB82WEST12345698765432")) == 1
    assert (
        pseudonymize_value("+1 (017) 555-0113")[-8:]
        == pseudonymize_value("017-555-0113")[-8:]
    )


def test_date_pseudonym_is_consistent_across_formats():
    day = date.fromisoformat(pseudonymize_value("2021-03-04"))
    assert pseudonymize_value("2021-03-04T10:00") == f"{day}T10:00"
    assert pseudonymize_value("04.03.2021") == f"{day:%d.%m.%Y}"
    assert pseudonymize_value("3/4/2021") == f"{day.month}/{day.day}/{day.year}"
    assert pseudonymize_value("March 4, 2021") == f"{day:%B} {day.day}, {day.year}"


def test_pseudonymizes_accented_letters_in_email():
    pseudonym = pseudonymize_value("éñüé@mail.example")
    assert (
        pseudonym != "éñüé@mail.example" == pseudonymize_value(pseudonym, restore=True)
    )


def test_leaves_invalid_values_unchanged():
    text = "2023-02-29 1850-01-01 999.1.1.1 000-12-3456 DE00370400440532013000 version 2.0 in 1999"
    assert replace_pii(text, FeistelCipher(KEY)) == (text, [])


def test_corpus_round_trips_without_shuffle(spark, small_shop):
    rows = [*table(small_shop, "documents", "doc_id", "text"), *EDGE_CASE_ROWS]
    rows.append((-1, "9" * 200_000 + " a" * 200_000 + " 192.0.2.15"))
    pseudonymized_df = pseudonymize(documents(spark, rows), KEY)
    assert "Exchange" not in get_executed_plan(pseudonymized_df)
    originals = {row[1] or "" for row in rows}
    assert all(
        (row.text in originals) == (not row.spans) for row in pseudonymized_df.collect()
    )
    assert pseudonymized_df.filter("size(spans) > 0").count() > 5
    restored = (
        pseudonymize(pseudonymized_df, KEY, restore=True)
        .select("doc_id", "text")
        .collect()
    )
    assert sorted_rows(restored) == sorted_rows((row[0], row[1] or "") for row in rows)
    assert pseudonymize(documents(spark, []), KEY).count() == 0
