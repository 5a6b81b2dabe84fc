"""Batch inference. Model calls dominate the cost, so texts are deduplicated before inference."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.functions.columns import ColumnOrName
from tickerpress.functions.sentiment import PROBABILITY_COLUMNS
from tickerpress.functions.text import text_hash
from tickerpress.models.text_models import MAX_TOKENS, TextModel
from tickerpress.operators.joins import join_lookup
from tickerpress.operators.sentiment import with_sentiment_scores


class ModelError(RuntimeError):
    """A supplied model cannot be loaded, or does not give what it declares."""


def model_output(
    text: ColumnOrName,
    model: TextModel,
    batch_size: int = 16,
    max_tokens: int = MAX_TOKENS,
) -> Column:
    """The model's ``array<float>`` for each text; a null text counts as empty.

    Texts of similar length are batched together, to save padding. Only the ``batch_size`` texts that the model is
    reading are held as Python strings. Output of the wrong width, or that is not finite, fails the job.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = model.load(max_tokens)
        for batch in batches:
            length_order = np.argsort(
                pc.utf8_length(batch).fill_null(0).to_numpy(), stable=True
            )
            vectors = np.empty((len(batch), model.width), np.float32)
            for start in range(0, len(batch), batch_size):
                indices = length_order[start : start + batch_size].tolist()
                output = np.asarray(
                    predict([batch[index].as_py() or "" for index in indices]),
                    np.float32,
                )
                if (
                    output.shape != (len(indices), model.width)
                    or not np.isfinite(output).all()
                ):
                    raise ValueError(
                        f"The model must give {model.width} finite numbers per text."
                    )
                vectors[indices] = output
            yield pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * model.width, vectors.ravel()
            )

    return F.arrow_udf(run, "array<float>")(text)


def validate_model(spark: SparkSession, model: TextModel) -> None:
    """Smoke-test the model on an executor, where its files must be available, so that the job fails fast."""
    try:
        spark.range(1, numPartitions=1).select(
            model_output(F.lit("trial"), model)
        ).collect()
    except PythonException as error:
        cause = str(error).strip().splitlines()[-1]
        raise ModelError(f"{model} cannot be loaded and run. {cause}") from error


def embed_text(
    df: DataFrame,
    text_col: str,
    model: TextModel,
    output_col: str = "embedding",
    keep_text: bool = True,
) -> DataFrame:
    """Add :func:`model_output` as a column, computed once per distinct text so duplicates get identical vectors.

    If ``keep_text`` is false, the text column is dropped before the vectors are joined back, to avoid shuffling it.
    """
    hashed_df = df.withColumn("_text_hash", text_hash(F.coalesce(text_col, F.lit(""))))
    distinct_texts = hashed_df.select("_text_hash", text_col).dropDuplicates(
        ["_text_hash"]
    )
    vectors = distinct_texts.select(
        "_text_hash", model_output(text_col, model).alias(output_col)
    )
    return join_lookup(
        hashed_df if keep_text else hashed_df.drop(text_col),
        vectors,
        ["_text_hash"],
        "left",
    ).drop("_text_hash")


def score_sentiment(df: DataFrame, text_col: str, classifier: TextModel) -> DataFrame:
    """Replace the text with ``has_text``, three class probabilities and ``sentiment_score`` (0 for null text)."""
    if classifier.width != len(PROBABILITY_COLUMNS):
        raise ValueError(
            "A sentiment classifier must give three logits: positive, negative and neutral."
        )
    flagged_df = df.withColumn("has_text", F.col(text_col).isNotNull())
    logits_df = embed_text(flagged_df, text_col, classifier, "_logits", keep_text=False)
    return with_sentiment_scores(logits_df, "_logits", F.col("has_text")).drop(
        "_logits"
    )
