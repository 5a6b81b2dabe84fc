"""Article sentiment: daily aggregates, classifier scoring, and agreement between scraper and classifier scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.functions.numbers import finite
from tickerpress.functions.sentiment import PROBABILITY_COLUMNS
from tickerpress.models.inference import score_sentiment
from tickerpress.models.text_models import STAND_IN_CLASSIFIER, TextModel
from tickerpress.operators.metrics import regression_metrics
from tickerpress.operators.sentiment import daily_statistics, with_sentiment_scores
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import load_table


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scraper's sentiment into a mean, sample standard deviation and count per publish date.

    This is the news input to the daily studies. Duplicates are counted, and undefined statistics default to 0.
    """
    return daily_statistics(load_table(spark, data_dir, "scraped_articles"))


def _load_precomputed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scraped = load_table(spark, data_dir, "scraped_articles").withColumn(
        "has_text", F.col("article_text").isNotNull()
    )
    logits = load_table(spark, data_dir, "article_encodings").select(
        "scrape_id", "logits"
    )
    joined = scraped.join(logits.dropDuplicates(["scrape_id"]), "scrape_id", "left")
    return with_sentiment_scores(joined, "logits", F.col("has_text"))


def sentiment_from_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each scraped row's precomputed logits into probabilities and a sentiment score.

    The score is the positive minus the negative probability. A row without full text scores 0, and one without
    three finite logits scores null.
    """
    scored = _load_precomputed_scores(spark, data_dir)
    return scored.select(
        "scrape_id", "publish_date", *PROBABILITY_COLUMNS, "sentiment_score"
    )


def sentiment_score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the classifier's and the scraper's scores for each outlet.

    Shows whether the two are interchangeable. The scraper's score is treated as ground truth.
    """
    scored = (
        _load_precomputed_scores(spark, data_dir)
        .where("has_text")
        .withColumn("sentiment", finite("sentiment"))
    )
    return regression_metrics(scored, ["source_title"], "sentiment", "sentiment_score")


def article_sentiment_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifier: TextModel = STAND_IN_CLASSIFIER,
) -> DataFrame:
    """Score every scraped row's full text with a three-class model, and export the dates and scores as CSV.

    The default classifier is an untrained placeholder.
    """
    outputs = Outputs(spark, output_dir, data_dir)
    texts = load_table(spark, data_dir, "scraped_articles").select(
        "scrape_id", "publish_date", "article_text"
    )
    scores = outputs.table(
        "article_sentiment", score_sentiment(texts, "article_text", classifier)
    )
    outputs.export(
        "dated_sentiment_csv",
        scores.select(F.col("publish_date").alias("date"), "sentiment_score"),
    )
    return scores
