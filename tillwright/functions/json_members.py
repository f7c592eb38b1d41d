"""Extract typed fields from a JSON object. Fields with a mismatched JSON type yield null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.schemas import DATE, FLAG, TEXT

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def parse_json_fields(col_name: str, field_names: Iterable[str]) -> Column:
    """Parse the given fields of a JSON string column into a struct for `get_json_field`.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array whose second element must hold the input's own hash, which it cannot forge.
    """
    field_ddl = ", ".join(f"{name} variant" for name in dict.fromkeys(field_names))
    checksum = F.xxhash64(col_name).cast(TEXT)
    wrapped = F.concat(
        F.lit("["), col_name, F.lit(',{"_seal":"'), checksum, F.lit('"}]')
    )
    entries = F.from_json(
        wrapped, f"array<struct<{field_ddl}, _seal string>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        return F.when(F.get(parsed, 1)["_seal"] == checksum, F.get(parsed, 0))

    return F.transform(F.array(entries), unwrap_if_valid)[0]


def get_json_field(parsed: Column, field_name: str, sql_type: str) -> Column:
    """Cast a parsed field to `sql_type`, returning null if its JSON type does not match.

    Text and dates require JSON strings, flags require booleans, and other types require numbers.
    """
    value = parsed[field_name]
    json_type = F.schema_of_variant(value)
    if sql_type in (TEXT, DATE):
        text = F.when(json_type == "STRING", value.try_cast(TEXT))
        return (
            text
            if sql_type == TEXT
            else F.regexp_substr(text, F.lit(_ISO_DATE)).try_cast(DATE)
        )
    type_matches = json_type.rlike(
        "^BOOLEAN" if sql_type == FLAG else "^(BIGINT|DECIMAL|DOUBLE)"
    )
    return F.when(type_matches, value.try_cast(sql_type))
