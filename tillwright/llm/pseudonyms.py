"""Replace personal identifiers and dates with keyed, format-preserving pseudonyms.

A pseudonym depends only on the key and the value, so it is consistent across documents and runs
without a lookup table or shuffle. Anyone with the key can reverse the mapping.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date
from itertools import starmap
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwright.llm.batches import map_batches
from tillwright.llm.feistel import FeistelCipher
from tillwright.llm.frames import DOC_KEY_FIELD, select_keyed_text

FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
MONTHS = (
    "January February March April May June July August September October November December"
).split()
# Valid values for each part of a US Social Security number, and for an IPv4 octet by digit count.
SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
NAME_ALPHABETS = (ascii_lowercase, digits, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _grouped_iban_pattern(length: int, countries: str) -> str:
    """Build a regex for IBANs written in groups of four characters.

    Only the country-specific length distinguishes the last group from a number that follows it.
    """
    n_groups, remainder = divmod(length - 4, 4)
    last_group = f" ?[A-Z0-9]{{{remainder}}}" if remainder else ""
    return rf"(?:{'|'.join(countries.split())})\d\d(?: [A-Z0-9]{{4}}){{{n_groups}}}{last_group}"


_GROUPED_IBAN = "|".join(starmap(_grouped_iban_pattern, IBAN_COUNTRIES.items()))
_MONTH = f"(?:{'|'.join(MONTHS)})"
_DATE = (
    r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}"
    rf"|\d\d? {_MONTH} \d{{4}}|{_MONTH} \d\d?, \d{{4}}"
)
_PHONE_DIGIT = r"\)?[ .-]?\(?\d"
# If several patterns match at the same position, the first one takes precedence.
PII_PATTERNS = {
    "email": r"[\wÀ-ÖØ-öø-ÿ.%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "iban": rf"(?=[A-Z][A-Z]\d\d)(?:[A-Z0-9]{{15,34}}|{_GROUPED_IBAN})",
    "date": _DATE,
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    rf"|\+\d(?:{_PHONE_DIGIT}){{7}}(?:(?! (?:{_DATE})){_PHONE_DIGIT}){{0,7}}",
}
_PII_NAMED_GROUPS = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in PII_PATTERNS.items()
)
_PII_REGEX = re.compile(
    rf"(?<!\w)(?:{_PII_NAMED_GROUPS})(?:(?!\w)|(?=T\d\d:))", re.ASCII
)
_RESULT_SCHEMA = f"{DOC_KEY_FIELD}, text string, spans array<struct<start: long, end: long, kind: string>>"


def pseudonymize(docs: DataFrame, key: bytes, *, restore: bool = False) -> DataFrame:
    """Return each row's `doc_id`, pseudonymized `text` and pseudonym `spans` in code points.

    * Card numbers keep their first digit and Luhn remainder. Valid numbers stay valid; mistyped
      ones are still sensitive, so they are also replaced and stay invalid.
    * IBANs and SSNs are replaced only if valid, and stay valid. IBANs keep their country code.
    * Dates are replaced only if valid and within 1900-2099, and keep their format.
    * Phone numbers keep their country code, IPv4 addresses the width of each octet, and email
      addresses their domain and punctuation. An international number has 8 to 15 digits, and
      the match stops before a date or a digit group that would exceed that limit.

    Separators do not affect a pseudonym. Set `restore` with the same key to recover the original
    values. Null text becomes an empty string, and text without PII is unchanged. Every row,
    including duplicates, is processed independently.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    cipher = FeistelCipher(key, restore)

    def pseudonymize_batch(batch: pa.RecordBatch) -> list:
        candidate_mask = pc.match_substring_regex(batch["text"], "[0-9@]").to_pylist()
        results = [
            replace_pii(text, cipher) if may_contain_pii else (text, [])
            for text, may_contain_pii in zip(
                batch["text"].to_pylist(), candidate_mask, strict=True
            )
        ]
        return [batch["doc"], *zip(*results, strict=True)]

    return map_batches(
        select_keyed_text(docs), pseudonymize_batch, _RESULT_SCHEMA
    ).select("doc.doc_id", "text", "spans")


def replace_pii(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[int, int, str]]]:
    """Return `text` with PII replaced, and the span of each pseudonym in the output."""
    spans, length_delta = [], 0

    def replace(match: re.Match) -> str:
        nonlocal length_delta
        pseudonym = _PERMUTERS_BY_KIND[match.lastgroup](match[0], cipher)
        if pseudonym is None:
            return match[0]
        start = match.start() + length_delta
        spans.append((start, start + len(pseudonym), match.lastgroup))
        length_delta += len(pseudonym) - len(match[0])
        return pseudonym

    return _PII_REGEX.sub(replace, text), spans


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    reversed_digits = list(map(int, reversed(number)))
    return (
        sum(reversed_digits[::2])
        + sum(LUHN_DOUBLED_DIGITS[digit] for digit in reversed_digits[1::2])
    ) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN. The input must have no spaces."""
    return int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97


def _replace_matches(value: str, pattern: str, replacements: Iterable) -> str:
    """Replace successive matches of `pattern` with `replacements`, preserving all other text."""
    remaining = iter(replacements)
    return re.sub(pattern, lambda _: str(next(remaining)), value)


def _permute_digits(number: str, cipher: FeistelCipher, tweak: str) -> str:
    return str(cipher.permute(int(number), 10 ** len(number), tweak)).zfill(len(number))


def _permute_card(value: str, cipher: FeistelCipher) -> str:
    number = re.sub(r"\D", "", value)
    remainder = luhn_remainder(number)
    payload = number[0] + _permute_digits(
        number[1:-1], cipher, f"card {number[0]} {remainder}"
    )
    return _replace_matches(
        value, r"\d", f"{payload}{(remainder - luhn_remainder(payload + '0')) % 10}"
    )


def _permute_iban(value: str, cipher: FeistelCipher) -> str | None:
    iban = value.replace(" ", "")
    if iban_remainder(iban) != 1:
        return None
    country, account = iban[:2], iban[4:]
    alphabets = [digits if symbol in digits else ascii_uppercase for symbol in account]
    account = "".join(cipher.permute_symbols(account, alphabets, f"iban {country}"))
    check_digits = 98 - iban_remainder(f"{country}00{account}")
    return _replace_matches(value, r"\w", f"{country}{check_digits:02}{account}")


def _permute_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = list(map(int, value.split("-")))
    if not all(part in allowed for part, allowed in zip(parts, SSN_PARTS, strict=True)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.permute_symbols(parts, SSN_PARTS, "ssn"))


def _permute_ip(value: str, cipher: FeistelCipher) -> str | None:
    octets = list(map(int, value.split(".")))
    ranges = [OCTET_RANGES[len(octet)] for octet in value.split(".")]
    if not all(octet in allowed for octet, allowed in zip(octets, ranges, strict=True)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, ranges, "ip")))


def _permute_phone(value: str, cipher: FeistelCipher) -> str:
    number = re.sub(r"\D", "", value)
    # Country codes 1 and 7 are one digit; otherwise the first two identify the country or region.
    prefix_len = (
        (1 if number[0] in "17" else 2) if value[0] == "+" else len(number) - 10
    )
    return _replace_matches(
        value,
        r"\d",
        number[:prefix_len] + _permute_digits(number[prefix_len:], cipher, "phone"),
    )


def _permute_email(value: str, cipher: FeistelCipher) -> str:
    local_part, domain = value.split("@")
    alphabets = [
        next((alphabet for alphabet in NAME_ALPHABETS if symbol in alphabet), symbol)
        for symbol in local_part.lower()
    ]
    permuted = cipher.permute_symbols(
        local_part.lower(), alphabets, f"email {domain.lower()}"
    )
    case_restored = (
        new.upper() if old.isupper() else new
        for old, new in zip(local_part, permuted, strict=True)
    )
    return f"{''.join(case_restored)}@{domain}"


def _permute_date(value: str, cipher: FeistelCipher) -> str | None:
    fields = re.findall(r"\w+", value)
    is_ambiguous_format = "/" in value and len(fields[0]) < 4
    month_first = fields[0] in MONTHS or (is_ambiguous_format and int(fields[0]) <= 12)
    field_order = (
        "ymd" if re.match(r"\d{4}", value) else "mdy" if month_first else "dmy"
    )
    year, month, day = (fields[field_order.index(part)] for part in "ymd")
    try:
        original_date = date(
            int(year),
            MONTHS.index(month) + 1 if month in MONTHS else int(month),
            int(day),
        )
    except ValueError:
        return None
    if not FIRST_DAY <= original_date.toordinal() <= LAST_DAY:
        return None

    def preserves_field_order(day_offset: int) -> bool:
        """Require day > 12 for D/M/Y dates, which would otherwise be parsed back as M/D/Y."""
        return (
            not is_ambiguous_format
            or month_first
            or date.fromordinal(FIRST_DAY + day_offset).day > 12
        )

    day_offset = cipher.permute(
        original_date.toordinal() - FIRST_DAY,
        LAST_DAY - FIRST_DAY + 1,
        "date",
        preserves_field_order,
    )
    new_date = date.fromordinal(FIRST_DAY + day_offset)
    is_zero_padded = day[0] == "0" if month in MONTHS else len(day) == len(month) == 2
    width = 2 if is_zero_padded else 1
    formatted_fields = {
        "y": new_date.year,
        "m": (
            MONTHS[new_date.month - 1]
            if month in MONTHS
            else f"{new_date.month:0{width}}"
        ),
        "d": f"{new_date.day:0{width}}",
    }
    return _replace_matches(value, r"\w+", map(formatted_fields.get, field_order))


_PERMUTERS_BY_KIND = {
    "email": _permute_email,
    "iban": _permute_iban,
    "date": _permute_date,
    "ip": _permute_ip,
    "ssn": _permute_ssn,
    "card": _permute_card,
    "phone": _permute_phone,
}
