"""Feature engineering for price series and the news sequence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerpress.functions import windows
from tickerpress.functions.columns import ColumnOrName
from tickerpress.functions.numbers import bar_return, price_range
from tickerpress.functions.sentiment import sentiment_impact
from tickerpress.functions.vectors import (
    EmbeddingFeature,
    count_missing,
    dimension,
    fill_missing_elements,
    resize_vector,
    lagged_name,
)
from tickerpress.functions.windows import WINDOW_SIZES
from tickerpress.operators.ordering import apply_series_window, with_lookback
from tickerpress.operators.reshape import fill_missing


def rolling_bar_features(
    bars: DataFrame,
    window_sizes: Sequence[int] = WINDOW_SIZES,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Compute each current bar's returns, plus rolling mean close, volatility and relative volume per window size."""

    def add_features(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return_exprs = {
            "close_return": windows.pct_change("close_price", window),
            "high_return_pct": windows.high_to_high_return("high_price", window),
        }
        rolling_exprs = {
            **{
                f"ma_{k}": windows.rolling_mean("close_price", window, k)
                for k in window_sizes
            },
            **{
                f"volatility_{k}": windows.rolling_volatility("close_return", window, k)
                for k in window_sizes
            },
            **{
                f"relative_volume_{k}": windows.relative_volume("volume", window, k)
                for k in window_sizes
            },
        }
        return rows.withColumns(return_exprs).withColumns(rolling_exprs)

    input_cols = ("high_price", "close_price", "volume")
    series = bars.select("symbol", "bar_time", *input_cols)
    return apply_series_window(
        series, "symbol", "bar_time", max(window_sizes), add_features, sized_like
    ).drop(*input_cols)


def daily_features(
    daily_bars: DataFrame, window_sizes: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Compute price and sentiment features from daily bars joined with same-day news. Undefined features are 0.

    Features include the same day's close, so they explain its ``direction`` rather than forecast it.
    """
    window = Window.partitionBy("symbol").orderBy("trade_date")
    day_range = price_range("high_price", "low_price", "open_price")
    features = {
        "sentiment_mean": F.col("sentiment_mean"),
        "sentiment_std": F.col("sentiment_std"),
        "sentiment_count": F.col("sentiment_count").cast("double"),
        "price_range": day_range,
        "price_change": bar_return("open_price", "close_price"),
    }
    for k in window_sizes:
        features |= {
            f"ma_{k}": windows.rolling_mean("close_price", window, k),
            f"volatility_{k}": windows.rolling_volatility("daily_return", window, k),
            f"volume_change_{k}": windows.relative_volume("volume", window, k),
            f"sentiment_ma_{k}": windows.rolling_mean("sentiment_mean", window, k),
            f"sentiment_volatility_{k}": windows.rolling_volatility(
                "sentiment_mean", window, k
            ),
        }
    features["sentiment_momentum"] = windows.momentum("sentiment_mean", window)
    features["sentiment_price_impact"] = sentiment_impact("sentiment_mean", day_range)
    raw = daily_bars.select(
        "symbol",
        "trade_date",
        "direction",
        *(expr.alias(name) for name, expr in features.items()),
    )
    return fill_missing(raw, list(features))


def add_lag_columns(
    df: DataFrame, row_number_col: str, lags: Sequence[tuple[str, int]]
) -> DataFrame:
    """Add a ``<column>_lag<offset>`` column for each (column, offset), null where the earlier row doesn't exist."""
    lags = [(name, offset) for name, offset in lags if offset]
    if not lags:
        return df

    def apply_lags(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumns(
            {
                lagged_name(name, offset): F.lag(name, offset).over(window)
                for name, offset in lags
            }
        )

    return with_lookback(
        df, row_number_col, max(offset for _, offset in lags), apply_lags
    )


class NewsSequence:
    """News ``rows`` numbered 1..N by ``row_no``, each with a scrape ID as the join key to its precomputed embedding.

    The narrow rows are numbered before embeddings are joined, so vectors never pass through a global sort. Rows
    without an embedding keep their position in the sequence.
    """

    def __init__(self, rows: DataFrame, scrape_id: str, encodings: DataFrame):
        self.rows = rows
        self._scrape_id = scrape_id
        self._encodings = encodings.withColumnRenamed("scrape_id", scrape_id)

    def _attach(self, *columns: ColumnOrName) -> DataFrame:
        deduplicated = self._encodings.select(self._scrape_id, *columns).dropDuplicates(
            [self._scrape_id]
        )
        return self.rows.join(deduplicated, self._scrape_id, "left")

    def with_embeddings(
        self, key_cols: Sequence[str], lags: Sequence[int]
    ) -> DataFrame:
        """Return ``key_cols``, the full ``embedding`` and an ``embedding_lag<k>`` column for each lag."""
        joined = self._attach("embedding").select("row_no", *key_cols, "embedding")
        return add_lag_columns(
            joined, "row_no", [("embedding", lag) for lag in lags]
        ).drop("row_no")

    def with_features(self, names: Sequence[str]) -> DataFrame:
        """Add the named features to the rows, null where missing. Only the requested dimensions are shuffled.

        Each name is either an embedding feature such as ``emb_70_lag1`` or an existing column.
        """
        requested = [
            EmbeddingFeature.parse(name)
            for name in dict.fromkeys(names)
            if name not in self.rows.columns
        ]
        dimension_exprs = {
            EmbeddingFeature(dim).name: dimension("embedding", dim)
            for dim, _ in requested
        }
        joined = self._attach(
            *(expr.alias(name) for name, expr in dimension_exprs.items())
        )
        lagged = add_lag_columns(
            joined,
            "row_no",
            [(EmbeddingFeature(dim).name, lag) for dim, lag in requested],
        )
        return lagged.select(
            *self.rows.columns, *(feature.name for feature in requested)
        )


def stacked_embeddings(width: int, lags: Sequence[int]) -> Column:
    """Concatenate the embeddings at the given lags into one vector, which may contain missing values."""
    return F.concat(
        *(resize_vector(lagged_name("embedding", lag), width) for lag in lags)
    )


def feature_vectors(
    lagged: DataFrame, keys: Sequence[str], width: int, lags: Sequence[int]
) -> DataFrame:
    """Build ``features`` from :func:`stacked_embeddings`. Missing values are set to 0 and counted in ``n_filled``."""
    stacked = lagged.select(*keys, stacked_embeddings(width, lags).alias("features"))
    return stacked.select(
        *keys,
        fill_missing_elements("features").alias("features"),
        count_missing("features").alias("n_filled"),
    )
