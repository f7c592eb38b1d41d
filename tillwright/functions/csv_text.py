"""Strict, regex-based parsing of CSV content stored in a string column.

Fields are comma-delimited and records end with LF or CRLF. Only double-quoted fields may contain
commas, line breaks or quotes (escaped by doubling). Spark's built-in CSV functions parse one
record at a time and repair malformed quoting, so they cannot validate an entire file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.cells import strip

# Possessive quantifiers ensure linear matching time and constant stack depth for any file size.
_FIELD = r'(?>(?:"[^"]*+")++|[^",\r\n]*+)'
_WELL_FORMED = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_RECORD = r'(?:"[^"]*+"|[^"\r\n]++)++'


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def is_well_formed(content: Column) -> Column:
    """Check that all quotes and line breaks follow the CSV syntax."""
    return content.rlike(_WELL_FORMED)


def records(content: Column) -> Column:
    """Parse a file into one `fields` array per record, skipping empty lines; null if malformed."""
    lines = F.regexp_extract_all(content, F.lit(_RECORD), 0)
    return F.when(is_well_formed(content), F.transform(lines, fields))


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def normalize_header(header: Column) -> Column:
    """Unquote, trim and lowercase the column names in a header's `fields` array."""
    return F.transform(header, lambda field: F.lower(strip(unquote(field))))


def is_valid_header(
    header: Column, allowed: Sequence[str], required: Sequence[str]
) -> Column:
    """Check that column names are unique, are all `allowed` and include all `required` names."""
    distinct_allowed = F.array_intersect(header, F.lit(list(allowed)))
    missing = F.array_except(F.lit(list(required)), header)
    return (F.size(distinct_allowed) == F.size(header)) & (F.size(missing) == 0)


def positions(header: Column, columns: Sequence[str]) -> Column:
    """Return a struct with each column's zero-based index in the header, or -1 if missing."""
    indices = [
        (F.array_position(header, name) - 1).cast("int").alias(name) for name in columns
    ]
    return F.struct(*indices)
