"""Sentiment scores and classes."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpress.functions.columns import ColumnOrName, as_column
from tickerpress.functions.numbers import finite

NEUTRAL_BAND = 0.05
CLASSES = ("Positive", "Neutral", "Negative")

# Ordered to match the classifier's three outputs.
PROBABILITY_COLUMNS = ("positive_prob", "negative_prob", "neutral_prob")


def sentiment_class(
    score: ColumnOrName, band: float = NEUTRAL_BAND, null_as: str | None = None
) -> Column:
    """Classify a score as ``Positive`` above ``band``, ``Negative`` below ``-band``, or ``Neutral`` in ``[-band, band]``."""
    score = as_column(score)
    threshold = F.lit(Decimal(str(band)))
    return (
        F.when(score > threshold, "Positive")
        .when(score < -threshold, "Negative")
        .when(score.isNotNull(), "Neutral")
        .otherwise(null_as)
    )


def class_probabilities(logits: ColumnOrName) -> dict[str, Column]:
    """Return softmax probabilities keyed by column name; all are null unless there are exactly three finite logits.

    For numerical stability, each is the reciprocal of a sum of exponentiated differences, which stays within
    [0, 1] however large the logits are.
    """
    logit_columns = [
        finite(F.get(logits, position).cast("double"))
        for position in range(len(PROBABILITY_COLUMNS))
    ]
    has_expected_size = F.size(logits) == len(PROBABILITY_COLUMNS)
    return {
        name: F.when(
            has_expected_size,
            1 / sum(F.exp(logit - class_logit) for logit in logit_columns),
        )
        for name, class_logit in zip(PROBABILITY_COLUMNS, logit_columns)
    }


def sentiment_impact(sentiment: ColumnOrName, day_range: ColumnOrName) -> Column:
    """Return the interaction term: daily mean sentiment multiplied by the daily price range."""
    return as_column(sentiment) * as_column(day_range)
