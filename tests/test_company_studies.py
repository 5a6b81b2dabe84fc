"""Test the company studies on edge-case data against brute-force results derived from the reference SQL."""

import math
import shutil
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    JobResults,
    assert_same_rows,
    make_input_table,
    pairwise_auc,
    run_duckdb_query,
    run_reference_query,
    collect_tuples,
    write_inputs,
)
from tickerpress import plans
from tickerpress.plans.companies import study
from tickerpress.plans.companies.regression import BLOCK_FEATURES
from tickerpress.plans.news.triggers import CHOSEN_FEATURES
from tickerpress.plans.statements import load_statement
from tickerpress.sources.tables import SchemaError

KEY = ["block_start", "article_no"]
JOBS = [
    "return_regression_study",
    "row_return_regression",
    "regression_predictions",
    "panel_random_split",
    "panel_block_folds",
    *(
        name
        for name in plans.__all__
        if name.startswith(("company_", "lasso_", "direction_"))
    ),
]


@pytest.fixture(scope="module")
def jobs(spark, odd_dir, tmp_path_factory):
    return JobResults(spark, odd_dir, tmp_path_factory.mktemp("studies"), sorted(JOBS))


def assert_optimal(
    summary: pd.DataFrame, coefficients: pd.DataFrame, rows: pd.DataFrame
) -> None:
    assert set(summary.symbol) == set(rows.symbol) and len(coefficients)
    for model in summary.itertuples():
        symbol_rows = rows[rows.symbol == model.symbol]
        symbol_coefs = coefficients[coefficients.symbol == model.symbol]
        x = np.stack(symbol_rows.features)
        y = symbol_rows.bar_return.to_numpy()
        beta = np.zeros(192)
        beta[symbol_coefs.feature_no - 1] = symbol_coefs.coefficient
        z = (x - x.mean(axis=0)) / x.std(axis=0)
        residuals = y - x @ beta - np.mean(y - x @ beta)
        gradient = z.T @ residuals / len(y) / model.lambda_min
        assert np.abs(gradient).max() < 1 + 1e-6 and np.allclose(
            gradient[beta != 0], np.sign(beta[beta != 0])
        )
        expected = (
            len(y),
            np.abs(z.T @ y).max() / len(y),
            np.mean(residuals**2),
            np.abs(residuals).mean(),
        )
        assert (model.n_rows, model.lambda_max, model.mse, model.mae) == pytest.approx(
            expected
        )
        assert model.selected == ", ".join(
            symbol_coefs.sort_values("feature_no").feature
        )


def test_4h_lasso_satisfies_optimality_conditions(jobs, odd_dir):
    rows = run_reference_query("news_price_panel_4h", odd_dir).merge(
        run_reference_query("article_feature_vectors", odd_dir)
    )
    summary = jobs.frame("lasso_study_4h")
    assert_optimal(
        summary, jobs.frame("lasso_coefficients"), rows.dropna(subset="bar_return")
    )
    assert_same_rows(
        jobs.table("lasso_coefficients"), jobs.detail("lasso_study_4h", "coefficients")
    )
    assert_same_rows(
        jobs.table("lasso_cv_curve"), jobs.detail("lasso_study_4h", "curves")
    )
    chosen_lambdas = {
        row.symbol: row.lambda_value
        for row in jobs.rows("lasso_cv_curve")
        if row.is_chosen
    }
    assert chosen_lambdas == pytest.approx(
        dict(zip(summary.symbol, summary.lambda_min))
    )


def load_high_return_rows(data_dir: str, target: str) -> pd.DataFrame:
    features = run_reference_query("feature_values", data_dir).pivot(
        index=KEY, columns="feature", values="activation"
    )
    rows = run_reference_query("panel_high_returns", data_dir).merge(
        run_reference_query("article_block_grid", data_dir), on=KEY
    )
    return rows.join(features[list(CHOSEN_FEATURES)], on=KEY).dropna(subset=target)


@pytest.mark.parametrize(
    ("job", "target"),
    [
        ("return_regression_study", "bar_high_return"),
        ("row_return_regression", "row_high_return"),
    ],
)
def test_regression_matches_numpy(jobs, odd_dir, job, target):
    models = {row.symbol: row for row in jobs.rows(job)}
    complete_rows = load_high_return_rows(odd_dir, target).dropna(
        subset=list(BLOCK_FEATURES)
    )
    assert models.keys() == set(complete_rows.symbol)
    for symbol, group in complete_rows.groupby("symbol"):
        x = np.column_stack([np.ones(len(group)), group[list(BLOCK_FEATURES)]])
        beta = np.linalg.lstsq(x, group[target])[0]
        assert models[symbol][1:] == pytest.approx(
            (len(group), *beta, np.corrcoef(x @ beta, group[target])[0, 1] ** 2)
        )


def test_regression_summary_is_labeled_in_sample(jobs):
    summary = jobs.detail("return_regression_study", "r_squared")
    assert_same_rows(
        summary.select([0, 1]),
        jobs.table("return_regression_study").select(["symbol", "r_squared"]),
    )
    assert set(summary["measured_on"].to_pylist()) == {"in-sample"}


def test_regression_predictions_keep_incomplete_rows(jobs, odd_dir):
    expected = load_high_return_rows(odd_dir, "bar_high_return")
    rows = jobs.frame("regression_predictions").merge(
        expected, "outer", ["symbol", *KEY]
    )
    assert np.allclose(rows.actual, rows.bar_high_return)
    assert (
        rows.predicted.isna() == rows[list(BLOCK_FEATURES)].isna().any(axis=1)
    ).all()
    assert np.allclose(
        (rows.actual - rows.predicted).groupby(rows.symbol).sum(), 0, atol=1e-8
    )
    assert (
        rows.company_label == rows.symbol + rows.r_squared.map(" (R²={:.2f})".format)
    ).all()


def test_4h_metrics_and_curves_match_predictions(jobs, odd_dir):
    expected = load_high_return_rows(odd_dir, "bar_high_return")
    rows = jobs.frame("direction_predictions_4h").merge(
        expected, "outer", ["symbol", *KEY]
    )
    assert (rows.direction == (rows.bar_high_return > 0)).all()
    assert (rows.predicted == (rows.up_probability > 0.5)).all()
    curves = jobs.frame("direction_stopping_curve").sort_values("round_no")
    results = {row.symbol: row for row in jobs.rows("direction_study_4h")}
    assert results.keys() == set(rows.symbol)
    for symbol, group in rows.groupby("symbol"):
        result = results[symbol]
        test_rows = group[group.row_use == "test"]
        curve = curves[curves.symbol == symbol]
        confusion = Counter(zip(test_rows.predicted, test_rows.direction))
        assert result[1:5] == (
            len(group),
            group.direction.sum(),
            math.ceil(0.7 * len(group)),
            len(test_rows),
        )
        assert (result.tp, result.fp, result.tn, result.fn) == (
            confusion[1, 1],
            confusion[1, 0],
            confusion[0, 0],
            confusion[0, 1],
        )
        error_rates = (group.predicted != group.direction).groupby(group.row_use).mean()
        expected_scores = (
            1 - error_rates["test"],
            pairwise_auc(test_rows.direction, test_rows.up_probability),
        )
        assert (result.accuracy, result.auc) == pytest.approx(
            expected_scores, abs=5.01e-4
        )
        assert curve.round_no.tolist() == list(
            range(1, min(100, result.best_round + 10) + 1)
        )
        (best,) = curve[curve.is_best].itertuples()
        assert best.round_no == result.best_round == curve.validation_error.argmin() + 1
        assert (best.fit_error, best.validation_error) == pytest.approx(
            (error_rates["fit"], error_rates["validation"])
        )
    assert_same_rows(
        jobs.table("direction_roc_curve_4h"),
        jobs.detail("direction_study_4h", "roc_curves"),
    )
    assert jobs.detail("direction_study_4h", "skipped").to_pylist() == [
        {"symbol": "NONE", "n_rows": 0}
    ]


def test_leaderboard_ranks_both_minute_studies(jobs):
    merged = jobs.frame("lasso_study_minute").merge(
        jobs.frame("direction_study_minute"), on="symbol"
    )
    values = merged.set_index("symbol").sort_index()
    leaderboard = jobs.frame("company_leaderboard").set_index("symbol").sort_index()
    assert set(leaderboard.metric) == {
        "r2",
        "lambda_min",
        "top_coefficient",
        "accuracy",
        "auc",
    }
    for metric, group in leaderboard.groupby("metric"):
        scores = values[metric].abs() if metric == "top_coefficient" else values[metric]
        assert np.allclose(group.metric_value, values[metric], equal_nan=True)
        assert np.allclose(
            group.place, scores.rank(method="min", ascending=False), equal_nan=True
        )


def test_trigger_report_summarizes_each_top_feature(spark, small_dir, tmp_path):
    report = plans.company_trigger_report(spark, small_dir, tmp_path).collect()
    selection = pd.read_parquet(tmp_path / "lasso_selection_4h").dropna(
        subset="top_feature"
    )
    assert report and {row[:2] for row in report} == set(
        zip(selection.symbol, selection.top_feature)
    )
    top_activations = run_reference_query("top_activations", small_dir)
    articles = run_reference_query("article_block_grid", small_dir).query(
        "article_no > 0"
    )
    top_terms = (
        plans.trigger_top_terms(spark, small_dir, sorted(set(selection.top_feature)))
        .orderBy("place")
        .toPandas()
    )
    report_articles, counts, bins = (
        pd.read_parquet(tmp_path / f"company_trigger_report_{name}")
        for name in ("articles", "words", "sentiment")
    )
    for row in report:
        blocks = set(
            top_activations[top_activations.feature == row.top_feature].block_start
        )
        matched = articles[articles.block_start.isin(blocks)]
        n_positive = (matched.sentiment > 0.05).sum()
        n_negative = (matched.sentiment < -0.05).sum()
        assert row[2:7] == (
            len(blocks),
            len(matched),
            n_positive,
            len(matched) - n_positive - n_negative,
            n_negative,
        )
        assert (
            row.top_words
            == top_terms[top_terms.feature == row.top_feature].word.tolist()
        )
        assert sorted(
            report_articles[report_articles.symbol == row.symbol].article_no
        ) == sorted(matched.article_no)
        classes = (
            bins[bins.symbol == row.symbol].groupby("sentiment_class").n_articles.sum()
        )
        assert (
            classes.sum(),
            classes.get("Positive", 0),
            classes.get("Negative", 0),
        ) == (len(matched), n_positive, n_negative)
        ranked = counts[(counts.symbol == row.symbol) & (counts.n > 1)].sort_values(
            ["n", "word"], ascending=[0, 1]
        )
        assert ranked.word.tolist()[:100] == row.top_words


def test_splits_and_folds_cover_exactly_the_rows_with_a_return(spark, jobs, odd_dir):
    panel = run_reference_query("news_price_panel_4h", odd_dir).dropna(
        subset="bar_return"
    )
    split = jobs.frame("panel_random_split").merge(panel, "outer", ["symbol", *KEY])
    assert (
        len(split) == len(panel) and (split.direction == (split.bar_return > 0)).all()
    )
    for _, stratum in split.groupby(["symbol", "direction"]):
        assert set(stratum.stratum_rows) == {len(stratum)}
        assert (
            {stratum.is_train.sum()}
            == set(stratum.stratum_train_rows)
            == {math.ceil(0.7 * len(stratum))}
        )

    rows = jobs.frame("panel_block_folds").merge(panel, "outer", ["symbol", *KEY])
    assert (
        len(rows) == len(panel)
        and (rows.groupby(["symbol", "block_start"]).fold.nunique() == 1).all()
    )
    for _, blocks in rows.drop_duplicates(["symbol", "block_start"]).groupby("symbol"):
        assert set(blocks.n_blocks) == {len(blocks)} and set(blocks.fold) == {
            1,
            2,
            3,
            4,
            5,
        }
        assert np.ptp(blocks.fold.value_counts()) <= 1
    assert collect_tuples(plans.panel_block_folds(spark, odd_dir, seed=1)) != jobs.rows(
        "panel_block_folds"
    )


@pytest.fixture
def finished_run(jobs):
    return jobs.folder / "company_study_run", jobs.rows("company_study_run")


def test_resumed_run_matches_standalone_jobs(jobs, odd_dir, finished_run):
    run_dir, log = finished_run
    assert [row.reused for row in log] == [True] * 4 + [False] * 5
    for row in log:
        expected = (
            jobs.table(row.stage)
            if row.stage in JOBS
            else run_duckdb_query(load_statement(row.stage), odd_dir)
        )
        actual = pq.read_table(run_dir / row.stage)
        assert actual.num_rows == row.row_count
        assert_same_rows(actual, expected)
    assert_same_rows(
        pq.read_table(run_dir / study.REPORT), jobs.table("company_trigger_report")
    )


def test_partial_write_reruns_stage_and_downstream_stages(
    spark, odd_dir, finished_run, tmp_path
):
    run_dir, log = finished_run
    assert all(
        row.reused for row in plans.run_company_study(spark, odd_dir, run_dir).collect()
    )

    shutil.copytree(
        run_dir, tmp_path / "run", ignore=shutil.ignore_patterns("bars_resample_4h")
    )
    (tmp_path / "run" / "bars_resample_4h").mkdir()
    pq.write_table(
        pq.read_table(run_dir / "bars_resample_4h")[:3],
        tmp_path / "run/bars_resample_4h/part-0.parquet",
    )
    rerun_log = (
        plans.run_company_study(spark, odd_dir, tmp_path / "run", stop_after=5)
        .orderBy("stage_no")
        .collect()
    )
    assert [row.reused for row in rerun_log] == [True, True, False, False, True]
    assert [row.row_count for row in rerun_log] == [row.row_count for row in log[:5]]


def test_stages_are_not_reused_when_input_changes(spark, finished_run, tmp_path):
    shutil.copytree(finished_run[0], tmp_path / "run")
    other_dir = write_inputs(tmp_path / "other", generate_edge_case_tables(seed=8))
    assert (
        not plans.run_company_study(spark, other_dir, tmp_path / "run", stop_after=1)
        .first()
        .reused
    )


def test_schemas_are_validated_before_any_stage_runs(spark, odd_dir, tmp_path):
    shutil.copytree(
        odd_dir,
        tmp_path / "in",
        ignore=shutil.ignore_patterns("article_encodings.parquet"),
    )
    spark.range(1).toDF("scrape_id").write.parquet(
        f"{tmp_path}/in/article_encodings.parquet"
    )
    with pytest.raises(SchemaError, match="embedding"):
        plans.run_company_study(spark, f"{tmp_path}/in", tmp_path / "run")
    assert not (tmp_path / "run").exists()


def test_input_change_with_same_file_size_is_detected(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", {})
    path = tmp_path / "in/scraped_articles.parquet/part-0.parquet"
    sizes = set()
    for sentiment in (0.5, -0.5):
        row = {"scrape_id": 1, "article_text": "a", "sentiment": sentiment}
        pq.write_table(make_input_table("scraped_articles", [row]), path)
        sizes.add(path.stat().st_size)
        assert (
            not plans.run_company_study(spark, data_dir, tmp_path / "run", stop_after=1)
            .first()
            .reused
        )
    assert len(sizes) == 1 and pd.read_parquet(
        tmp_path / "run/article_dedup"
    ).sentiment.tolist() == [-0.5]


def test_changing_width_and_features_reruns_only_model_stages(
    spark, odd_dir, finished_run, tmp_path, caplog
):
    shutil.copytree(finished_run[0], tmp_path / "run")
    log = plans.company_study_run(
        spark, odd_dir, tmp_path / "run", width=4, features=["emb_2_lag5"]
    )
    assert [row.reused for row in sorted(log.collect())] == [True] * 6 + [False] * 3
    assert pd.read_parquet(tmp_path / "run/return_regression_study").columns[
        3:-1
    ].tolist() == ["coef_emb_2_lag5"]
    assert (
        pd.read_parquet(tmp_path / "run/lasso_study_4h_coefficients").feature_no <= 8
    ).all()
    assert "but only 4 are used" in caplog.text
