"""Resumable end-to-end pipeline for the 4-hour study, from raw tables to written results."""

import json
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.concurrency import map_concurrently
from tickerpress.functions.vectors import (
    EMBEDDING_WIDTH,
    EmbeddingFeature,
    dimension,
    lagged_name,
)
from tickerpress.operators.articles import dedup_articles
from tickerpress.operators.bars import block_bars, current_bars
from tickerpress.operators.features import NewsSequence
from tickerpress.operators.grid import block_grid
from tickerpress.operators.ordering import number_rows
from tickerpress.operators.panels import (
    GRID_KEY,
    bar_high_returns,
    block_panel,
    block_prices,
    high_return_panel,
)
from tickerpress.plans.companies.direction import DirectionStudy
from tickerpress.plans.companies.regression import (
    BLOCK_FEATURES,
    write_regression_results,
)
from tickerpress.plans.companies.reports import write_trigger_report
from tickerpress.plans.companies.selection import (
    write_lasso_results,
    fit_embedding_lasso,
)
from tickerpress.plans.news.corpus import GRID_FIELDS
from tickerpress.plans.news.embeddings import BLOCK_LAGS, STORED_LAGS, block_sequence
from tickerpress.scratch import new_scratch_path
from tickerpress.sources import filesystem
from tickerpress.sources.files import is_committed
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import (
    load_table,
    stop_list,
    get_table_path,
    tracked_companies,
)

# Stages in execution order, each mapped to its upstream dependencies.
STAGES = {
    "article_dedup": (),
    "article_block_grid": ("article_dedup",),
    "bars_resample_4h": (),
    "news_price_panel_4h": ("article_block_grid", "bars_resample_4h"),
    "lagged_embeddings_4h": ("article_block_grid",),
    "panel_high_returns": ("article_block_grid", "bars_resample_4h"),
    "lasso_study_4h": ("news_price_panel_4h", "lagged_embeddings_4h"),
    "return_regression_study": (
        "article_block_grid",
        "lagged_embeddings_4h",
        "panel_high_returns",
    ),
    "direction_study_4h": (
        "article_block_grid",
        "lagged_embeddings_4h",
        "panel_high_returns",
    ),
}
REPORT = "company_trigger_report"

_INPUTS = (
    "scraped_articles",
    "article_encodings",
    "company_bars",
    "tracked_symbols",
    "stop_words",
)


class _Stages:
    """One method per stage, named after its output table. All input schemas are validated on construction."""

    def __init__(
        self, outputs: Outputs, data_dir: str, width: int, features: Sequence[str]
    ):
        spark = outputs.spark
        self.outputs = outputs
        self.width = width
        self.features = list(features)
        self._dimensions = [
            EmbeddingFeature.parse(name) for name in features if name != "block_no"
        ]
        self._lags = sorted(
            {*STORED_LAGS, *(feature.lag for feature in self._dimensions)} - {0}
        )
        self.scraped = load_table(spark, data_dir, "scraped_articles")
        self.encodings = load_table(spark, data_dir, "article_encodings")
        self.bars = load_table(spark, data_dir, "company_bars")
        self.companies = tracked_companies(spark, data_dir)
        self.stop_words = stop_list(spark, data_dir)
        self._inputs = filesystem.fingerprint(
            spark, [get_table_path(data_dir, name) for name in _INPUTS]
        )

    def _made_from(self, stage: str) -> str:
        """Serialize the input file fingerprint and the parameter that the stage depends on as JSON."""
        parameters = {
            "lagged_embeddings_4h": self._lags,
            **dict.fromkeys(["lasso_study_4h", REPORT], self.width),
            **dict.fromkeys(
                ["return_regression_study", "direction_study_4h"], self.features
            ),
        }
        return json.dumps({"inputs": self._inputs, "parameter": parameters.get(stage)})

    def _marker(self, stage: str) -> str:
        return f"{self.outputs.path(stage)}/_STAGE_FINISHED"

    def is_finished(self, stage: str) -> bool:
        spark = self.outputs.spark
        marker_path = self._marker(stage)
        is_written = is_committed(
            spark, self.outputs.path(stage)
        ) and filesystem.exists(spark, marker_path)
        return is_written and filesystem.read_text(
            spark, marker_path
        ) == self._made_from(stage)

    def run(self, stage: str) -> None:
        getattr(self, stage)()
        filesystem.publish_text(
            self.outputs.spark, self._marker(stage), self._made_from(stage)
        )

    def read(self, stage: str) -> DataFrame:
        return self.outputs.spark.read.parquet(self.outputs.path(stage))

    def _company_bars(self) -> DataFrame:
        return self.companies.keep(self.read("bars_resample_4h"))

    @cached_property
    def _sequence(self) -> NewsSequence:
        grid = self.read("article_block_grid").select(
            *GRID_KEY, "block_no", "first_scrape_id"
        )
        return block_sequence(number_rows(grid, GRID_KEY, "row_no"), self.encodings)

    def _high_return_rows(self) -> DataFrame:
        feature_cols = [
            dimension(lagged_name("embedding", feature.lag), feature.dimension).alias(
                feature.name
            )
            for feature in self._dimensions
        ]
        block_numbers = self.read("article_block_grid").select(*GRID_KEY, "block_no")
        features = (
            self.read("lagged_embeddings_4h")
            .select(*GRID_KEY, *feature_cols)
            .join(block_numbers, list(GRID_KEY))
        )
        returns = self.read("panel_high_returns").select(
            "symbol", *GRID_KEY, F.col("bar_high_return").alias("actual")
        )
        return (
            returns.dropna(subset="actual")
            .join(features, list(GRID_KEY))
            .select(*returns.columns, *self.features)
        )

    def article_dedup(self) -> None:
        self.outputs.table("article_dedup", dedup_articles(self.scraped))

    def article_block_grid(self) -> None:
        articles = self.read("article_dedup").select("article_no", *GRID_FIELDS)
        self.outputs.table("article_block_grid", block_grid(articles).drop("row_no"))

    def bars_resample_4h(self) -> None:
        self.outputs.table("bars_resample_4h", block_bars(current_bars(self.bars)))

    def news_price_panel_4h(self) -> None:
        panel = block_panel(
            self.read("article_block_grid"),
            block_prices(self._company_bars(), self.companies),
        )
        self.outputs.table("news_price_panel_4h", panel)

    def lagged_embeddings_4h(self) -> None:
        self.outputs.table(
            "lagged_embeddings_4h", self._sequence.with_embeddings(GRID_KEY, self._lags)
        )

    def panel_high_returns(self) -> None:
        highs = bar_high_returns(self._company_bars())
        panel = high_return_panel(
            self.read("article_block_grid"), highs, self.companies
        )
        self.outputs.table("panel_high_returns", panel)

    def lasso_study_4h(self) -> None:
        panel = self.read("news_price_panel_4h").withColumnRenamed(
            "bar_return", "actual"
        )
        fit = fit_embedding_lasso(
            self.read("lagged_embeddings_4h"), panel, GRID_KEY, BLOCK_LAGS, self.width
        )
        write_lasso_results(self.outputs, "lasso_study_4h", fit)

    def return_regression_study(self) -> None:
        write_regression_results(self.outputs, self._high_return_rows(), self.features)

    def direction_study_4h(self) -> None:
        study = DirectionStudy(self._high_return_rows(), GRID_KEY, self.features)
        study.deliver(self.outputs, "direction_study_4h", self.companies)

    def company_trigger_report(self) -> None:
        summary = self.read("lasso_study_4h")
        articles = self.read("article_dedup")
        write_trigger_report(
            self.outputs, summary, articles, self._sequence, self.stop_words
        )


def run_company_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    stop_after: int | None = None,
    width: int = EMBEDDING_WIDTH,
    features: Sequence[str] = BLOCK_FEATURES,
) -> DataFrame:
    """Run the 4-hour study in ``output_dir``, resuming any earlier run on the same input.

    A stage is complete once all its tables are committed. It is reused unless an input file's path, size or
    modification time has changed, one of its parameters has changed, or an upstream stage must rerun. Independent
    stages run concurrently. ``stop_after`` ends the run after that stage number; a full run ends with the trigger
    report. ``width`` is the embedding size, and ``features`` are the inputs to the regression and boosted trees.
    Returns each stage's row count and whether it was reused.
    """
    outputs = Outputs(spark, output_dir, data_dir)
    stages = _Stages(outputs, data_dir, width, features)
    selected = list(STAGES)[:stop_after]
    reused = set()
    for stage in selected:
        if stages.is_finished(stage) and reused.issuperset(STAGES[stage]):
            reused.add(stage)

    completed = set(reused)
    while ready := [
        stage
        for stage in selected
        if stage not in completed and completed.issuperset(STAGES[stage])
    ]:
        map_concurrently(spark, stages.run, ready)
        completed.update(ready)
    if stop_after is None and (reused != completed or not stages.is_finished(REPORT)):
        stages.run(REPORT)

    counts = map_concurrently(spark, lambda stage: stages.read(stage).count(), selected)
    log = [
        (number, stage, count, stage in reused)
        for number, (stage, count) in enumerate(zip(selected, counts), 1)
    ]
    return spark.createDataFrame(
        log, "stage_no int, stage string, row_count bigint, reused boolean"
    )


def company_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after: int = 4,
    width: int = EMBEDDING_WIDTH,
    features: Sequence[str] = BLOCK_FEATURES,
) -> DataFrame:
    """Run the 4-hour study through stage ``pause_after`` (the news-price panel by default), then resume it.

    Returns the result of the second :func:`run_company_study` call, which shows the stages reused from stored tables.
    Uses a new, empty scratch directory if ``output_dir`` is not set.
    """
    run_dir = output_dir or new_scratch_path(spark, "study")
    run_company_study(spark, data_dir, run_dir, pause_after, width, features)
    return run_company_study(spark, data_dir, run_dir, None, width, features)
