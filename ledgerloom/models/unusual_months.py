"""Scores each month by how far its posting mix deviates from the entity's baseline mix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.lines import gross_value
from ledgerloom.functions.money import null_to_zero, to_cents
from ledgerloom.functions.periods import ENTITY_PERIOD_KEYS, is_calendar_month
from ledgerloom.operators.portfolio import with_industry
from ledgerloom.sources.scratch import materialize

UNKNOWN_CATEGORY = "Not in the chart"

# A mix holds square roots of shares, so that small categories also affect the score. They are
# stored as integers scaled by _FIXED_POINT_SCALE, which makes their sums independent of row order.
_FIXED_POINT_SCALE = 10_000


def score_unusual_months(
    lines: DataFrame,
    accounts: DataFrame,
    entities: DataFrame,
    threshold: float = 3.5,
    industry_weight: float = 3.0,
) -> DataFrame:
    """Return an anomaly ``score`` and its top contributor per entity and calendar month with lines.

    A month's mix is the distribution of its line value across account categories. Each category's
    baseline mean and variance are estimated from the entity's *other* months (leave-one-out), so
    that an outlier cannot mask itself, plus an industry prior worth ``industry_weight`` months,
    which stabilizes entities with little history. Months with few lines get a larger variance.
    The score is the distance from the mean in standard deviations; a month above ``threshold`` is
    ``unusual``. ``category`` is the category that deviates most, and ``share`` and
    ``normal_share`` are its actual and expected shares of the value.
    """
    # There is at most one category per account in the chart.
    (categories,) = accounts.agg(F.collect_set("category")).first()
    categories = sorted({*categories, UNKNOWN_CATEGORY})
    mixes = materialize(
        with_industry(_compute_category_mixes(lines, accounts, categories), entities),
        "mixes",
    )

    # For n equal-value lines, the square root of a share has a sampling variance of 1 / (4n).
    sampling_var = _FIXED_POINT_SCALE**2 / (4 * F.col("equal_lines"))

    def squared_z_score(value: Column, baseline: Column) -> Column:
        return (value - baseline.mean) ** 2 / (
            baseline.square - baseline.mean**2 + sampling_var
        )

    score = F.sqrt(F.aggregate("departures", F.lit(0.0), lambda acc, x: acc + x))
    top_position = F.array_position("departures", F.array_max("departures")).cast("int")
    return (
        _with_baseline_mix(mixes, len(categories), industry_weight)
        .withColumn("departures", F.zip_with("mix", "normal", squared_z_score))
        .withColumns({"score": score, "main": top_position})
        .select(
            *ENTITY_PERIOD_KEYS,
            "industry",
            "line_count",
            "score",
            (F.col("score") > threshold).alias("unusual"),
            F.try_element_at(F.lit(categories), "main").alias("category"),
            ((F.try_element_at("mix", "main") / _FIXED_POINT_SCALE) ** 2).alias(
                "share"
            ),
            ((F.try_element_at("normal", "main").mean / _FIXED_POINT_SCALE) ** 2).alias(
                "normal_share"
            ),
        )
    )


def _with_baseline_mix(
    mixes: DataFrame, num_categories: int, industry_weight: float
) -> DataFrame:
    """Add ``normal``: the baseline ``mean`` and mean ``square`` of each category in the mix."""
    values = [F.col("mix")[index] for index in range(num_categories)]
    squares = [value * value for value in values]
    industry_stats = mixes.groupBy("industry").agg(
        F.array(*map(F.avg, values)).alias("peer_mean"),
        F.array(*map(F.avg, squares)).alias("peer_square"),
    )
    entity_window = Window.partitionBy("entity_id")
    entity_stats = {
        "other_months": F.count("*").over(entity_window) - 1,
        "own_sum": F.array(*(F.sum(value).over(entity_window) for value in values)),
        "own_squares": F.array(
            *(F.sum(square).over(entity_window) for square in squares)
        ),
    }

    def compute_baseline(stats: Column) -> Column:
        weight = F.col("other_months") + industry_weight
        mean = (stats.own_sum - stats.mix + industry_weight * stats.peer_mean) / weight
        square = (
            stats.own_squares - stats.mix**2 + industry_weight * stats.peer_square
        ) / weight
        return F.struct(mean.alias("mean"), square.alias("square"))

    category_stats = F.arrays_zip(
        "mix", "own_sum", "own_squares", "peer_mean", "peer_square"
    )
    return (
        mixes.withColumns(entity_stats)
        .join(materialize(industry_stats, "industry-mixes"), "industry")
        .withColumn("normal", F.transform(category_stats, compute_baseline))
    )


def _compute_category_mixes(
    lines: DataFrame, accounts: DataFrame, categories: list[str]
) -> DataFrame:
    position = F.array_position(
        F.lit(categories), F.coalesce("category", F.lit(UNKNOWN_CATEGORY))
    )

    def scaled_sqrt_share(index: int) -> Column:
        share = F.try_divide(
            F.sum(F.when(F.col("slot") == index, F.col("cents"))), F.sum("cents")
        )
        return null_to_zero(F.floor(F.sqrt(share) * _FIXED_POINT_SCALE))

    # Kish's effective sample size: lines of unequal value count as fewer equal-value lines.
    cents = F.col("cents").cast("decimal(19,0)")
    effective_size = F.coalesce(
        F.try_divide(F.sum("cents") ** 2, F.sum(cents * cents)), F.lit(1.0)
    )
    return (
        lines.filter(is_calendar_month())
        .join(accounts.select("account_code", "category"), "account_code", "left")
        .select(
            *ENTITY_PERIOD_KEYS,
            position.alias("slot"),
            to_cents(gross_value()).alias("cents"),
        )
        .groupBy(*ENTITY_PERIOD_KEYS)
        .agg(
            F.count("*").alias("line_count"),
            effective_size.alias("equal_lines"),
            F.array(*map(scaled_sqrt_share, range(1, len(categories) + 1))).alias(
                "mix"
            ),
        )
    )
