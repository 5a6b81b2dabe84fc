"""Feature scaling fitted on training rows only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def robust_scale(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    is_train: str = "is_train",
) -> DataFrame:
    """Scale each feature to ``(value - median) / IQR``, dividing by 1 if the interquartile range is 0.

    Exact, interpolated quartiles are computed from each group's training rows. This holds the group's values in
    memory, which suits daily series; for intraday series, estimate the quartiles with ``percentile_approx``.
    """
    group_window = Window.partitionBy(*by)
    probabilities = F.lit([0.25, 0.5, 0.75])
    quartiles = {
        f"_quartiles_{name}": F.percentile(
            F.when(F.col(is_train), F.col(name)), probabilities
        ).over(group_window)
        for name in features
    }

    def scale_feature(name: str):
        q1, median, q3 = (F.get(f"_quartiles_{name}", index) for index in range(3))
        centered = F.col(name) - median
        return F.coalesce(F.try_divide(centered, q3 - q1), centered)

    return (
        df.withColumns(quartiles)
        .withColumns({name: scale_feature(name) for name in features})
        .drop(*quartiles)
    )
