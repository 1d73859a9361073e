"""Checks declared table constraints that Parquet does not enforce. Each check returns findings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.frames import union_all
from ledgerloom.functions.lines import rule_violations
from ledgerloom.functions.text import is_blank
from ledgerloom.sources.schemas import TABLES


def check_required(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    row_id: str | None = None,
) -> DataFrame:
    """Count ``total_rows``, ``null_rows`` and whitespace-only ``blank_rows`` per group and column.

    If ``row_id`` is given, duplicate rows are counted once.
    """
    # A flag is null for a null value. Deduplication runs on the flags, not the raw strings.
    flags = [
        F.when(F.isnotnull(name), is_blank(name)).alias(f"_{name}") for name in columns
    ]
    flagged = (
        rows.select(*by, *flags, row_id).distinct()
        if row_id
        else rows.select(*by, *flags)
    )
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(F.col(f"_{name}").isNull()).alias("null_rows"),
            F.count_if(f"_{name}").alias("blank_rows"),
        )
        for name in columns
    ]
    group_counts = flagged.groupBy(*by).agg(F.array(*counts).alias("counts"))
    return group_counts.select(*by, F.inline_outer("counts"))


def check_unique(
    rows: DataFrame, keys: Sequence[str], key_name: str | None = None
) -> DataFrame:
    """Return duplicate key values, with composite keys joined by ``|``. Null keys are skipped."""
    return (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit(key_name or "|".join(keys)).alias("key_name"),
            F.concat_ws("|", *keys).alias("key_value"),
            "occurrences",
        )
    )


def check_table(rows: DataFrame, name: str) -> DataFrame:
    """Return one ``violation`` message per required column with nulls and per duplicate key."""
    spec = TABLES[name]
    null_counts = rows.agg(
        *(F.count_if(F.isnull(col)).alias(col) for col in spec.required_columns)
    )
    null_violations = (
        null_counts.unpivot([], spec.required_columns, "column_name", "null_rows")
        .filter(F.col("null_rows") > 0)
        .select(
            F.format_string(
                f"{name}: %s is null in %d rows", "column_name", "null_rows"
            )
        )
    )
    message = F.format_string(f"{name}: %s %s is repeated", "key_name", "key_value")
    key_violations = [
        check_unique(rows, keys).select(message) for keys in spec.unique_keys
    ]
    return union_all(df.toDF("violation") for df in [null_violations, *key_violations])


def check_line_rules(lines: DataFrame) -> DataFrame:
    """Return one row per journal line and documented rule that it violates."""
    rules = F.array(
        *(F.when(condition, name) for name, condition in rule_violations().items())
    )
    violations = lines.select(
        "txn_id", F.explode(rules).alias("rule_name"), "entity_id"
    )
    return violations.filter(F.col("rule_name").isNotNull())
