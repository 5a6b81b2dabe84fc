"""Reports built from the fitted company models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.concurrency import (
    load_concurrently,
    map_concurrently,
    run_concurrently,
)
from tickerpress.functions.vectors import EMBEDDING_WIDTH
from tickerpress.operators import triggers
from tickerpress.operators.features import NewsSequence
from tickerpress.operators.joins import Lookup
from tickerpress.operators.ranking import with_rank
from tickerpress.operators.reshape import melt_metrics
from tickerpress.plans.companies.direction import (
    MINUTE_FEATURES,
    build_minute_direction_study,
)
from tickerpress.plans.companies.selection import fit_block_lasso, fit_minute_lasso
from tickerpress.plans.markets.bars import load_block_returns, load_minute_returns
from tickerpress.plans.news.embeddings import load_minute_sequence
from tickerpress.plans.news.triggers import find_triggers, load_articles_in_sequence
from tickerpress.scratch import materialize
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import stop_list


def write_trigger_report(
    outputs: Outputs,
    summary: DataFrame,
    articles: DataFrame,
    sequence: NewsSequence,
    stop_words: Lookup,
) -> DataFrame:
    """Compute triggers once per distinct ``top_feature`` in a LASSO summary and write the results per company."""
    top_features = summary.select(
        "symbol", F.col("top_feature").alias("feature")
    ).dropna()
    companies = Lookup(top_features, ["feature"], features=F.collect_set("feature"))
    matches = find_triggers(articles, sequence, sorted(companies.measured["features"]))
    trigger_articles, words = map_concurrently(
        outputs.spark,
        materialize,
        [matches.articles(), matches.word_totals(stop_words)],
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    feature_stats = (
        matches.blocks()
        .groupBy("feature")
        .agg(F.count("*").cast("int").alias("n_blocks"))
        .join(triggers.count_by_sentiment_class(trigger_articles), "feature", "left")
        .join(
            triggers.top_words(words)
            .groupBy("feature")
            .agg(ranked_words.alias("top_words")),
            "feature",
            "left",
        )
        .fillna(0)
        .withColumn("top_words", F.coalesce("top_words", F.array()))
    )
    return outputs.with_details(
        "company_trigger_report",
        companies.join_to(feature_stats).select(
            "symbol", F.col("feature").alias("top_feature"), *feature_stats.columns[1:]
        ),
        articles=companies.join_to(trigger_articles),
        words=companies.join_to(words),
        sentiment=companies.join_to(triggers.sentiment_histogram(trigger_articles)),
    )


def company_trigger_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Report the trigger articles for each company's top 4-hour feature, with their sentiment and most frequent words.

    The articles help interpret an embedding dimension. Returns one row per company with a top feature; the articles,
    word counts and sentiment histogram are written as detail tables.
    """
    outputs = Outputs(spark, output_dir, data_dir)
    stop_words = stop_list(spark, data_dir)
    (articles, sequence), returns = load_concurrently(
        spark, data_dir, load_articles_in_sequence, load_block_returns
    )
    summary = outputs.table(
        "lasso_selection_4h", fit_block_lasso(sequence, returns, width).selection()
    )
    return write_trigger_report(outputs, summary, articles, sequence, stop_words)


def company_leaderboard(
    spark: SparkSession, data_dir: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Rank companies on each metric of the minute study, comparing coefficients by absolute value.

    Provides the data for the comparison charts. Returns one row per metric and company; ties share a rank.
    """
    sequence, returns = load_concurrently(
        spark, data_dir, load_minute_sequence, load_minute_returns
    )

    def compute_selection_metrics() -> DataFrame:
        summary = fit_minute_lasso(sequence, returns, width).summary()
        return melt_metrics(summary, "symbol", ["r2", "lambda_min", "top_coefficient"])

    def compute_direction_metrics() -> DataFrame:
        results = build_minute_direction_study(
            sequence, returns, MINUTE_FEATURES
        ).results()
        return melt_metrics(results, "symbol", ["accuracy", "auc"])

    selection, direction = run_concurrently(
        spark, compute_selection_metrics, compute_direction_metrics
    )
    value = F.col("metric_value")
    rank_key = F.when(F.col("metric") == "top_coefficient", F.abs(value)).otherwise(
        value
    )
    return with_rank(
        selection.unionByName(direction).select("metric", "symbol", value),
        rank_key,
        ["metric"],
    )
