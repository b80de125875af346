"""Strict parsers for staged string columns.

Each parser ignores leading and trailing spaces (U+0020 only) and returns null for invalid input,
so a malformed value never fails a job; the audits report these values. Input is validated by regex
before casting because Spark's casts would also accept tabs, exponents and partial dates.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Parser = Callable[[Column], Column]

_DATE_PATTERN = r"^ *\d{1,2}/\d{1,2}/(?!0000)\d{4} *\z"
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_AMOUNT_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+) *\z"


def parse_date(text: Column) -> Column:
    """Parse a month/day/year date with a four-digit year, such as 3/7/2020 or 03/07/2020."""
    trimmed = F.trim(text)
    year = F.substring_index(trimmed, "/", -1)
    month_day = F.replace(F.substring_index(trimmed, "/", 2), F.lit("/"), F.lit("-"))
    return F.when(
        text.rlike(_DATE_PATTERN), F.concat_ws("-", year, month_day).try_cast("date")
    )


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal amount to two decimal places, rounding half away from zero."""
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast("decimal(10,2)"))


def parse_money(text: Column, symbol: str = "£") -> Column:
    """Parse a price such as 'Â£1,250', stripping commas, the symbol and anything before it."""
    return parse_amount(F.replace(text_after(text, symbol), F.lit(",")))


def parse_flag(text: Column) -> Column:
    """Parse as CHAR(1): pad empty strings; return null if non-spaces would be truncated."""
    return F.when(stored_length(text) <= 1, F.rpad(text, 1, " "))


def parsed_columns(parsers: Mapping[str, Parser]) -> dict[str, Column]:
    """Build a `withColumns` mapping that applies each parser to its named column."""
    return {name: parser(F.col(name)) for name, parser in parsers.items()}


def is_unparseable(text: Column, parser: Parser) -> Column:
    """Check whether `parser` rejects a value that is non-null and non-empty after trimming."""
    return text.isNotNull() & (F.trim(text) != "") & parser(text).isNull()


def stored_length(text: Column) -> Column:
    """Return the column width needed to store the text, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def text_after(text: Column, delimiter: str) -> Column:
    """Return the text after the first single-character `delimiter`, or the full text if absent."""
    return F.substr(text, F.instr(text, delimiter) + 1)
