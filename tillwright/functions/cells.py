"""Column expressions that parse worksheet cell text into dates, numbers and boolean flags.

Each parser takes a column name and returns a single built-in expression. Invalid input yields
null instead of raising an error, regardless of the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separators U+001C to U+001F.
WHITESPACE = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        *range(0x1C, 0x21),
        *(0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)

# Years 1678 to 2261, the range supported by nanosecond timestamps in downstream tools.
_YEAR = r"167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01]"
_TIME = r"[ T](?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d"
_DAY = rf"({_YEAR})-(\d\d)-(\d\d)|(\d\d?)/(\d\d?)/({_YEAR})"
_PADDING = r"[\pZ\t-\r\x1c-\x1f\x85]*+"
_DATE = rf"^{_PADDING}(?:{_DAY})(?:{_TIME})?{_PADDING}\z"

_PLAIN_NUMBER = r"^\d++\.?\d*+\z"
# Matches a valid number in full, but drops the exponent of zero so that 0e99 fits any column.
_NUMBER = r"^(?=[+-]?(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d\d?)?\z)(?:[+-]?[0.]++(?=e)|.+)"


def quote_identifier(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _isolate_codegen(sql: str) -> Column:
    """Wrap a SQL expression so that Spark generates a separate Java method for it.

    Spark generates one method for all cells in a row, and the JVM does not JIT-compile methods
    over 8 KB, a limit that nine cells exceed. Repeating the expression triggers subexpression
    elimination, which moves it to its own method and still evaluates it only once.
    """
    return F.expr(f"greatest({sql}, {sql})")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace from `text`."""
    return F.btrim(text, F.lit(WHITESPACE))


def trim_to_null(col_name: str) -> Column:
    """Trim surrounding whitespace, returning null if the result is empty.

    Most cells begin and end with a visible ASCII character. Checking for that first is several
    times cheaper than trimming by a character set.
    """
    cell = quote_identifier(col_name)
    last_char = f"substr({cell}, -1)"
    return _isolate_codegen(
        f"""if({cell} >= '!' AND {cell} < '~' AND {last_char} >= '!' AND {last_char} < '~',
               {cell}, nullif(btrim({cell}, '{WHITESPACE}'), ''))"""
    )


def parse_date(col_name: str) -> Column:
    """Parse a `yyyy-MM-dd` or `M/d/yyyy` date, ignoring padding and any valid time of day."""
    iso_date = f"regexp_replace({quote_identifier(col_name)}, r'{_DATE}|(?s)^.*', '$1$6-$2$4-$3$5')"
    return F.expr(f"try_cast(nullif({iso_date}, '--') AS date)")


def extract_numeric_text(col_name: str) -> Column:
    """Extract a numeric literal without padding or commas, or null if the cell is not numeric.

    The result remains a string so that callers can distinguish numeric overflow from
    unparseable input.
    """
    cell = quote_identifier(col_name)
    cleaned = f"replace(replace(btrim({cell}, '{WHITESPACE}'), ','), 'E', 'e')"
    return _isolate_codegen(f"""if({cell} RLIKE r'{_PLAIN_NUMBER}',
               {cell}, nullif(regexp_extract({cleaned}, r'{_NUMBER}', 0), ''))""")


def extract_integer_text(col_name: str) -> Column:
    """Return an `extract_numeric_text` value if it is an integer, otherwise null.

    Counting digits instead of casting is exact at any length: a number is an integer if its
    exponent moves the decimal point past its last non-zero digit.
    """
    number = quote_identifier(col_name)
    mantissa = f"substring_index({number}, 'e', 1)"
    last_nonzero_pos = f"length(trim(TRAILING '0' FROM replace({mantissa}, '.')))"
    decimal_pos = f"length(substring_index({mantissa}, '.', 1))"
    exponent = (
        f"if(contains({number}, 'e'), int(substring_index({number}, 'e', -1)), 0)"
    )
    return F.expr(f"""CASE WHEN NOT (contains({number}, '.') OR contains({number}, 'e'))
                   OR {last_nonzero_pos} <= {decimal_pos} + {exponent}
                 THEN {number} END""")


def parse_decimal(col_name: str, sql_type: str) -> Column:
    """Cast an `extract_numeric_text` column, rounding half away from zero; null on overflow."""
    return F.expr(f"try_cast({quote_identifier(col_name)} AS {sql_type})")


def parse_integer(col_name: str) -> Column:
    """Cast an `extract_integer_text` column to a 32-bit integer; null on overflow."""
    return F.expr(
        f"try_cast(try_cast({quote_identifier(col_name)} AS decimal(10,0)) AS int)"
    )


def parse_flag(col_name: str) -> Column:
    """Return whether an `extract_integer_text` column equals 1. The result is never null."""
    return F.expr(f"try_cast({quote_identifier(col_name)} AS decimal(10,0)) <=> 1")
