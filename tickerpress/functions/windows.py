"""Returns and rolling statistics over an ordered window. "Previous" is the preceding row; nulls are not skipped."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tickerpress.functions.columns import ColumnOrName, as_column
from tickerpress.functions.numbers import bar_return, growth_rate

WINDOW_SIZES = (3, 5)


def pct_change(value: ColumnOrName, window: WindowSpec) -> Column:
    """Compute ``value / previous - 1``."""
    return growth_rate(value, F.lag(value).over(window))


def high_to_high_return(high: ColumnOrName, window: WindowSpec) -> Column:
    """Compute ``(high - previous high) / previous high`` as a percentage."""
    return bar_return(F.lag(high).over(window), high, scale=100)


def momentum(value: ColumnOrName, window: WindowSpec) -> Column:
    """Compute ``value - previous``."""
    return as_column(value) - F.lag(value).over(window)


def _aggregate_full_window(
    agg_expr: Column, value: ColumnOrName, window: WindowSpec, size: int
) -> Column:
    frame = window.rowsBetween(1 - size, 0)
    return F.when(F.count(value).over(frame) == size, agg_expr.over(frame))


def rolling_mean(value: ColumnOrName, window: WindowSpec, size: int) -> Column:
    """Return the mean of the ``size`` rows ending at the current row, or null if any is missing or null."""
    return _aggregate_full_window(F.avg(value), value, window, size)


def rolling_volatility(value: ColumnOrName, window: WindowSpec, size: int) -> Column:
    """Return the sample standard deviation of the last ``size`` rows, or null if any is missing or null."""
    return _aggregate_full_window(F.stddev_samp(value), value, window, size)


def relative_volume(volume: ColumnOrName, window: WindowSpec, size: int) -> Column:
    """Return the volume divided by its :func:`rolling_mean`."""
    return F.try_divide(volume, rolling_mean(volume, window, size))
