"""Cleaning and parsing of raw text. Malformed input yields null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, as_column
from ledgerloom.functions.money import MONEY

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_YEAR = r"(?!0000)\d{4}"
_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"

# Supported date formats, each mapped to the regex that the whole input must match.
DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
    "dd/MM/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "yyyyMMdd": rf"{_YEAR}\d\d\d\d",
    "d-MMM-yyyy": rf"\d\d?-[A-Za-z]{{3}}-{_YEAR}",
}


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a value is null, empty or only whitespace."""
    has_content = as_column(text).cast("string").rlike(r"\P{IsWhite_Space}")
    return ~F.coalesce(has_content, F.lit(False))


def parse_number(text: ColumnOrName) -> Column:
    """Parse stripped text as `MONEY`.

    Accepts ASCII digits with an optional sign, decimal point and exponent.
    """
    text = as_column(text)
    # Check the magnitude as a double first, so extreme exponents never reach decimal arithmetic.
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(magnitude < 1e-3, F.lit(0)).when(
        magnitude < 1e17, text.try_cast(MONEY)
    )
    return F.when(_matches_pattern(text, _DIGITS), text.try_cast(MONEY)).when(
        _matches_pattern(text, rf"{_DIGITS}[eE][+-]?\d+"), scientific
    )


def strip_currency_format(text: ColumnOrName) -> Column:
    """Normalize currency text for `parse_number`, e.g. ``($1,234.50)`` to ``-1234.50``."""
    cleaned = F.regexp_replace(text, r"[$,\p{IsWhite_Space}]", "")
    return F.regexp_replace(cleaned, r"\A\((.*)\)\z", "-$1")


def parse_date(text: ColumnOrName) -> Column:
    """Parse stripped text as a date in one of `DATE_FORMATS`, or return null if invalid."""
    candidates = [
        F.when(_matches_pattern(text, pattern), F.try_to_date(text, date_format))
        for date_format, pattern in DATE_FORMATS.items()
    ]
    return F.coalesce(*candidates)


def parse_year(text: ColumnOrName) -> Column:
    """Parse stripped text as a four-digit year, or return null if invalid."""
    return F.when(_matches_pattern(text, r"\d{4}"), as_column(text).try_cast("int"))


def _matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A{pattern}\z")
