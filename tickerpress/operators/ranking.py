"""Top-k reports, rankings and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpress.functions.columns import ColumnOrName, as_column
from tickerpress.functions.numbers import histogram_bin


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based row number in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the limit in every task
    before the shuffle, so a large group is never shuffled in full to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def with_rank(df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()) -> DataFrame:
    """Add the descending rank of ``value`` as ``place``. Ties share a rank and leave gaps; nulls get a null rank.

    Intended for result tables with one row per company or feature.
    """
    value = as_column(value)
    rank = F.rank().over(Window.partitionBy(*by).orderBy(value.desc_nulls_last()))
    return df.withColumn("place", F.when(value.isNotNull(), rank))


def count_top_features(summary_df: DataFrame, places: int = 10) -> DataFrame:
    """Count companies per ``top_feature`` and keep the features ranked in the top ``places``, including ties."""
    counts_df = summary_df.groupBy(F.col("top_feature").alias("feature")).agg(
        F.count("*").alias("n_companies")
    )
    return with_rank(counts_df.dropna(subset="feature"), "n_companies").where(
        F.col("place") <= places
    )


def histogram(
    df: DataFrame, value: ColumnOrName, width: float, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the row count ``n`` for each non-empty ``bin_no``. Bins are centered on multiples of ``width``."""
    return df.groupBy(*by, histogram_bin(value, width).alias("bin_no")).agg(
        F.count("*").alias("n")
    )
