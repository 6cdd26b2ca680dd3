"""Numeric checks, integer arithmetic, error metrics and price formatting."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    call_function,
    col,
    expr,
    lit,
    try_divide,
    when,
)


def all_finite(col_names: Iterable[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. The result is never null."""
    return expr(
        " AND ".join(
            f"abs(coalesce({name}, double('inf'))) < double('inf')"
            for name in col_names
        )
    )


def is_finite(col_name: str) -> Column:
    return all_finite([col_name])


def finite_or(col_name: str, fallback: Column) -> Column:
    """Return the column's value if it is finite, otherwise ``fallback``."""
    return when(is_finite(col_name), col(col_name)).otherwise(fallback)


def floor_fraction(count: Column, numerator: Column | int, denominator: int) -> Column:
    """Compute ``floor(count * numerator / denominator)`` with integer arithmetic to avoid floating-point error."""
    return call_function("div", count * numerator, lit(denominator))


def ceil_fraction(count: Column, numerator: Column | int, denominator: int) -> Column:
    """Compute ``ceil(count * numerator / denominator)`` with integer arithmetic."""
    return call_function("div", count * numerator + (denominator - 1), lit(denominator))


def mean_absolute_error(prediction: Column | str, label_col: str) -> Column:
    """Return an aggregate expression for the mean absolute error (MAE) of ``prediction``."""
    return avg(
        F.abs(
            (col(prediction) if isinstance(prediction, str) else prediction)
            - col(label_col)
        )
    )


def normalized_mae_percent(prediction_col: str, label_col: str) -> Column:
    """Aggregate the MAE as a percentage of the mean label (a ratio of means), or null if the mean label is 0."""
    return try_divide(
        100 * mean_absolute_error(prediction_col, label_col), avg(label_col)
    )


def format_price(col_name: str) -> Column:
    """Format a price with two decimals, rounding half to even from its exact binary value.

    JVM formatters round from a double's shortest decimal representation, so some prices are off by a cent.
    This uses a Python UDF and is intended only for small, human-readable outputs.
    """

    @arrow_udf("string")
    def price_text(prices: pa.Array) -> pa.Array:
        return pa.array(
            [None if price is None else f"{price:.2f}" for price in prices.to_pylist()],
            pa.string(),
        )

    return price_text(col_name)
