"""Parses raw string columns into typed values, leniently or strictly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import null_to_zero
from ledgerloom.functions.text import (
    parse_date,
    parse_number,
    parse_year,
    strip,
    strip_currency_format,
)


def clean_amounts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Leniently coerce amount strings to money: anything that is not a plain number becomes 0.

    Currency formatting is not supported, so ``1,000`` also becomes 0. For each column,
    ``<name>_lost`` indicates whether a non-blank value was discarded.
    """
    stripped = df.withColumns({name: strip(name) for name in columns})
    parsed = stripped.withColumns({f"_{name}": parse_number(name) for name in columns})
    failure_flags = {
        f"{name}_lost": (F.coalesce(name, F.lit("")) != "") & F.col(f"_{name}").isNull()
        for name in columns
    }
    values = {name: null_to_zero(f"_{name}") for name in columns}
    return parsed.withColumns(failure_flags | values).select(
        *df.columns, *failure_flags
    )


def standardize_fields(
    df: DataFrame,
    dates: Sequence[str] = (),
    years: Sequence[str] = (),
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Strictly parse mixed-format dates, years and currency strings, replacing the raw columns.

    Blank and unparseable fields become null. Unparseable fields are also named in the new column
    ``unreadable``, a comma-separated list that is empty for a valid row.
    """
    parsers = {
        **dict.fromkeys(dates, parse_date),
        **dict.fromkeys(years, parse_year),
        **dict.fromkeys(amounts, parse_number),
    }
    # Each step is a separate projection, so that no value is cleaned or parsed twice.
    stripped = df.withColumns({name: strip(name) for name in parsers})
    normalized = stripped.withColumns(
        {f"_{name}_given": F.col(name) != "" for name in parsers}
        | {name: strip_currency_format(name) for name in amounts}
    )
    parsed = normalized.withColumns(
        {name: parse(name) for name, parse in parsers.items()}
    )
    failures = [
        F.when(F.col(f"_{name}_given") & F.col(name).isNull(), name) for name in parsers
    ]
    return parsed.select(*df.columns, F.concat_ws(",", *failures).alias("unreadable"))
