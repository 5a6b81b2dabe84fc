"""Arithmetic on prices and scores. Null inputs and division by zero return null instead of raising an error."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpress.functions.columns import ColumnOrName, as_column


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def growth_rate(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return ``value / previous - 1``."""
    return F.try_divide(value, previous) - 1


def bar_return(
    open_price: ColumnOrName, close_price: ColumnOrName, scale: float = 1
) -> Column:
    """Return ``(close - open) / open`` as a fraction, or as a percentage with ``scale=100``."""
    fraction = F.try_divide(as_column(close_price) - as_column(open_price), open_price)
    return fraction if scale == 1 else fraction * scale


def price_range(
    high_price: ColumnOrName, low_price: ColumnOrName, open_price: ColumnOrName
) -> Column:
    """Return ``(high - low) / open``."""
    return F.try_divide(as_column(high_price) - as_column(low_price), open_price)


def binarize(value: ColumnOrName, threshold: float = 0.0) -> Column:
    """Return 1 if the value is strictly above the threshold and 0 otherwise, preserving nulls."""
    return (as_column(value) > threshold).cast("int")


def to_rounded_decimal(value: ColumnOrName) -> Column:
    """Cast to a decimal with 9 places, so that floating-point error in a mean cannot push it across a boundary."""
    return as_column(value).try_cast("decimal(26, 9)")


def histogram_bin(value: ColumnOrName, width: float) -> Column:
    """Return the value's bin index ``b``. Bins are centered on ``b * width`` and right-closed."""
    scaled_value = to_rounded_decimal(value) / F.lit(Decimal(str(width)))
    return F.ceil(scaled_value - F.lit(Decimal("0.5"))).try_cast("bigint")
