"""Forecasts each entity's monthly sales from its own trend and seasonality.

Spark aggregates each entity's history, which has at most one value per calendar month. Tasks then
fit a whole Arrow batch of entities at once, using robust ridge regression on a linear trend and
yearly Fourier terms.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.postings import get_latest_submissions

# Ridge penalties for the intercept, the trend and the sine and cosine of each harmonic. Higher
# harmonics are penalized more, so that two years of noise are not fitted as seasonality.
_SEASONAL_HARMONICS = np.array([1, 2, 3])
_PENALTIES = np.array([1e-6, 1.0, 0.5, 20.0, 40.0, 0.5, 20.0, 40.0])

# Downweight a month if its residual exceeds this fraction of the entity's mean absolute sales.
_OUTLIER_RESIDUAL = 0.15
_FIT_ITERATIONS = 3


def forecast_sales(measures: DataFrame, year: int, min_history: int = 12) -> DataFrame:
    """Return twelve monthly forecast rows for ``year`` per entity with enough history.

    Each row has ``forecast_sales``, ``actual_sales`` if submitted, and ``history_mean`` as a
    baseline. Data from ``year`` or later is excluded from training.
    """
    is_history = F.col("year") < year
    month_offset = (F.col("year") - year) * 12 + F.month("base_date") - 1
    point = F.struct(
        month_offset.alias("month"), F.col("sales").cast("double").alias("sales")
    )
    actual = F.when(F.col("year") == year, F.struct(F.month("base_date"), "sales"))
    entities = (
        get_latest_submissions(measures)
        .filter(F.col("sales").isNotNull())
        .groupBy("entity_id")
        .agg(
            F.sort_array(F.collect_list(F.when(is_history, point))).alias("history"),
            F.avg(F.when(is_history, F.col("sales")))
            .cast("double")
            .alias("history_mean"),
            F.map_from_entries(F.collect_list(actual)).alias("actuals"),
        )
        .filter(F.size("history") >= max(min_history, 1))
    )
    forecasts = F.arrow_udf(_forecast_batch, "array<double>")("history")
    month_no = F.col("pos") + 1
    return entities.select(
        "entity_id", "actuals", "history_mean", F.posexplode(forecasts)
    ).select(
        "entity_id",
        month_no.alias("month_no"),
        F.try_element_at("actuals", month_no).alias("actual_sales"),
        F.col("col").alias("forecast_sales"),
        "history_mean",
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Return one row comparing the total absolute errors of the forecasts and the history mean."""
    model_error = F.sum(F.abs(F.col("forecast_sales") - F.col("actual_sales")))
    baseline_error = F.sum(F.abs(F.col("history_mean") - F.col("actual_sales")))
    return forecasts.agg(
        F.count("actual_sales").alias("months_compared"),
        model_error.alias("absolute_error"),
        baseline_error.alias("baseline_error"),
        F.try_divide(model_error, baseline_error).alias("error_ratio"),
    )


def _forecast_batch(histories: pa.Array) -> pa.Array:
    lengths = histories.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    months, sales = (field.to_numpy() for field in histories.flatten().flatten())
    scale = np.maximum(np.add.reduceat(np.abs(sales), offsets) / lengths, 0.01)
    design = _build_design_matrix(months)
    target = sales / np.repeat(scale, lengths)

    weights = np.ones_like(target)
    for _ in range(_FIT_ITERATIONS):
        weighted = design * weights[:, None]
        gram = np.stack(
            [np.add.reduceat(weighted * col[:, None], offsets) for col in design.T], 1
        )
        moments = np.add.reduceat(weighted * target[:, None], offsets)
        coefs = np.linalg.solve(gram + np.diag(_PENALTIES), moments[..., None])[..., 0]
        residuals = np.abs(
            target - (design * np.repeat(coefs, lengths, axis=0)).sum(axis=1)
        )
        weights = _OUTLIER_RESIDUAL / np.maximum(residuals, _OUTLIER_RESIDUAL)

    forecasts = (coefs[:, None, :] * _build_design_matrix(np.arange(12))).sum(
        axis=2
    ) * scale[:, None]
    values = pa.array(forecasts.clip(min=0).round(2).ravel())
    return pa.FixedSizeListArray.from_arrays(values, 12).cast(pa.list_(pa.float64()))


def _build_design_matrix(months: np.ndarray) -> np.ndarray:
    """Build the design matrix for months given as offsets from January of the forecast year."""
    angles = 2 * np.pi / 12 * np.outer(months % 12, _SEASONAL_HARMONICS)
    return np.column_stack(
        [np.ones(len(months)), months / 12, np.sin(angles), np.cos(angles)]
    )


# Pickle the helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
