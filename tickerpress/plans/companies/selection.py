"""Cross-validated LASSO selection of the current and lagged embedding dimensions that explain company returns."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerpress.concurrency import load_concurrently
from tickerpress.functions.vectors import EMBEDDING_WIDTH, feature_names
from tickerpress.models.lasso import LassoFit, lasso_cv
from tickerpress.operators.features import NewsSequence, stacked_embeddings
from tickerpress.operators.joins import Lookup
from tickerpress.operators.panels import GRID_KEY
from tickerpress.operators.ranking import count_top_features
from tickerpress.plans.markets.bars import load_block_returns, load_minute_returns
from tickerpress.plans.news.embeddings import (
    BLOCK_LAGS,
    MINUTE_LAGS,
    load_block_sequence,
    load_minute_sequence,
)
from tickerpress.scratch import get_observed_metrics
from tickerpress.sources.outputs import Outputs

_log = logging.getLogger(__name__)


def fit_embedding_lasso(
    embeddings: DataFrame,
    returns: DataFrame,
    join_keys: Sequence[str],
    lags: Sequence[int],
    width: int,
) -> LassoFit:
    """Fit a LASSO of each company's return (``actual``) on ``width`` embedding dimensions at the given lags.

    Logs a warning if any embedding has more than ``width`` dimensions.
    """
    observation = Observation()
    observed = embeddings.observe(
        observation, F.max(F.array_size("embedding")).alias("longest")
    )
    vectors = observed.select(
        *join_keys, stacked_embeddings(width, lags).alias("features")
    )
    fit = lasso_cv(vectors, returns, join_keys, feature_names(width, lags), "actual")
    if (max_dim := get_observed_metrics(observation).get("longest") or 0) > width:
        _log.warning(
            "Embeddings have up to %d dimensions, but only %d are used. Set width to use all.",
            max_dim,
            width,
        )
    return fit


def fit_block_lasso(
    sequence: NewsSequence, returns: Lookup, width: int, scale: float = 1
) -> LassoFit:
    """Fit the 4-hour study's LASSO from its news sequence and the companies' non-null returns."""
    targets = returns.join_to(sequence.rows).withColumn(
        "actual", F.col("actual") * scale
    )
    return fit_embedding_lasso(
        sequence.with_embeddings(GRID_KEY, BLOCK_LAGS),
        targets,
        GRID_KEY,
        BLOCK_LAGS,
        width,
    )


def fit_minute_lasso(sequence: NewsSequence, returns: Lookup, width: int) -> LassoFit:
    """Fit the minute study's LASSO from its news sequence and the companies' non-null returns."""
    join_keys = ["scrape_id"]
    targets = returns.join_to(sequence.rows)
    return fit_embedding_lasso(
        sequence.with_embeddings(join_keys, MINUTE_LAGS),
        targets,
        join_keys,
        MINUTE_LAGS,
        width,
    )


def write_lasso_results(outputs: Outputs, name: str, fit: LassoFit) -> DataFrame:
    """Write a fit's summary, curves and coefficients, and return the summary."""
    return outputs.with_details(
        name, fit.summary(), curves=fit.curve(), coefficients=fit.coefficients()
    )


def _block_fit(
    spark: SparkSession, data_dir: str, width: int, scale: float = 1
) -> LassoFit:
    return fit_block_lasso(
        *load_concurrently(spark, data_dir, load_block_sequence, load_block_returns),
        width,
        scale,
    )


def _minute_fit(spark: SparkSession, data_dir: str, width: int) -> LassoFit:
    return fit_minute_lasso(
        *load_concurrently(spark, data_dir, load_minute_sequence, load_minute_returns),
        width,
    )


def lasso_study_4h(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = EMBEDDING_WIDTH,
    scale: float = 1,
) -> DataFrame:
    """Select the embedding features that explain each company's 4-hour return.

    One row per company with a return; errors are in-sample. Curves and coefficients are written as detail tables.
    Returns are fractions by default; pass ``scale=100`` to fit them as percentages.
    """
    fit = _block_fit(spark, data_dir, width, scale)
    return write_lasso_results(
        Outputs(spark, output_dir, data_dir), "lasso_study_4h", fit
    )


def lasso_study_minute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Select the embedding features that explain each company's return in the minute of publication.

    One row per company with a return; errors are in-sample. Curves and coefficients are written as detail tables.
    """
    fit = _minute_fit(spark, data_dir, width)
    return write_lasso_results(
        Outputs(spark, output_dir, data_dir), "lasso_study_minute", fit
    )


def lasso_cv_curve(
    spark: SparkSession, data_dir: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Return each company's 4-hour LASSO path with the cross-validation error used to choose the penalty.

    A flat curve means the feature selection is unreliable. Returns one row per company and step.
    """
    return _block_fit(spark, data_dir, width).curve()


def lasso_coefficients(
    spark: SparkSession, data_dir: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """List the features selected by each company's 4-hour LASSO, with their signed coefficients.

    Coefficients are on the original feature scale and, together with the intercept, fully define the model.
    """
    return _block_fit(spark, data_dir, width).coefficients()


def lasso_top_feature_votes(
    spark: SparkSession, data_dir: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Return the ten most common top features across companies in the minute study, including ties.

    A feature that ranks first for many companies is more likely to carry a real signal.
    """
    return count_top_features(_minute_fit(spark, data_dir, width).selection())
