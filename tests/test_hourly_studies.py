"""Tests for jobs that read hourly price downloads. Articles and vendor responses are synthetic."""

import json
from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import JobResults, run_reference_query, write_inputs
from tests.tiny_model import write_tiny_model
from tickerpress import plans
from tickerpress.cli import main
from tickerpress.models.text_models import MAX_TOKENS, STAND_IN_ENCODER, HashedWords

HEADER = "date,1. open,2. high,3. low,4. close,5. volume"
FETCHED_AT = datetime(2024, 2, 1)


def make_download(download_id: int, symbol: str, *lines: str) -> tuple:
    return download_id, symbol, FETCHED_AT, "\n".join([HEADER, *lines])


def make_article(scrape_id: int, day: int, publish_time: str, text: str) -> dict:
    return {
        "scrape_id": scrape_id,
        "publish_date": date(2024, 1, day),
        "publish_time": publish_time,
        "article_text": text,
    }


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory) -> JobResults:
    tables = {
        "tracked_symbols": [
            (symbol, "company", symbol) for symbol in ("A.B", "a.b", "GONE")
        ],
        "scraped_articles": [
            make_article(1, 2, "09:30:00", "later"),
            make_article(2, 2, "09:00:00", "earlier"),
        ],
        "price_downloads": [
            make_download(
                1,
                "A.B",
                "2024-01-02 09:00:00,1,1,1,1,1",
                "2024-01-02 10:00:00,11,14,9,12,5",
                "broken",
            ),
            make_download(
                2,
                "A.B",
                "2024-01-02 09:00:00,10,11,8,11,2",
                "2024-01-03 09:00:00,1,1,1,1,1",
            ),
            make_download(3, "a.b", "2024-01-02 13:00:00,4,4,2,2,9"),
            (4, "GONE", FETCHED_AT, "rate limit reached"),
            make_download(5, "UNTRACKED", "2024-01-02 05:00:00,1,1,1,1,1"),
        ],
    }
    data_dir = write_inputs(tmp_path_factory.mktemp("in"), tables)
    job_names = ["hourly_news_panel", "raw_news_study"]
    return JobResults(
        spark,
        data_dir,
        tmp_path_factory.mktemp("out"),
        [*job_names, "wide_bars_to_blocks"],
    )


def test_panel_distinguishes_no_trades_from_closed_market(worked):
    prices = {
        (row.symbol, row.block_start.hour, row.article_no): row[7:]
        for row in worked.rows("hourly_news_panel")
    }
    assert len(prices) == 2 * 7
    assert (
        prices["A.B", 8, 1]
        == prices["A.B", 8, 2]
        == (10, 14, 8, 12, 7, pytest.approx(0.2))
    )
    assert prices["a.b", 12, 0] == (4, 4, 2, 2, 9, -0.5)
    assert (
        prices["a.b", 8, 1] == prices["A.B", 12, 0] == (None, None, None, None, 0, None)
    )
    assert prices["A.B", 4, 0] == (None,) * 6


def test_panel_is_written_in_wide_format_and_time_order(worked):
    wide_panel = worked.written("hourly_news_panel", "hourly_news_panel")
    suffixes = ("open", "high", "low", "close", "volume", "return")
    assert wide_panel.column_names[6:] == [
        f"{symbol}_{suffix}" for symbol in ("A.B", "a.b") for suffix in suffixes
    ]
    assert wide_panel["block_no"].to_pylist() == [1, 2, 3, 3, 4, 5, 6]
    assert wide_panel["article_no"].to_pylist() == [0, 0, 1, 2, 0, 0, 0]
    assert wide_panel["a.b_volume"].to_pylist() == [None, None, 0, 0, 9, None, None]


def test_wide_panel_is_unchanged_when_symbols_exceed_max_constants(
    spark, worked, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickerpress.operators.symbols.MAX_CONSTANTS", 1)
    plans.hourly_news_panel(spark, worked.data_dir, tmp_path)
    expected = worked.written("hourly_news_panel", "hourly_news_panel")
    assert (
        pq.read_table(tmp_path / "hourly_news_panel").to_pylist()
        == expected.to_pylist()
    )


@pytest.mark.parametrize("job", ["hourly_news_panel", "wide_bars_to_blocks"])
def test_reports_missing_bars_failed_downloads_and_rejected_lines(worked, job):
    assert set(worked.frame(job).symbol) == {"A.B", "a.b"}
    assert worked.detail(job, "companies_without_bars")["symbol"].to_pylist() == [
        "GONE"
    ]
    assert worked.detail(job, "failed_downloads")["download_id"].to_pylist() == [4]
    assert worked.detail(job, "rejected_lines")["line"].to_pylist() == ["broken"]


def test_constant_returns_yield_null_lambda_and_r2(worked):
    rows = [(*row[:4], row.lambda_min, row.r2) for row in worked.rows("raw_news_study")]
    assert rows == [("A.B", 2, 0, 192, None, None), ("a.b", 1, 0, 192, None, None)]
    assert worked.detail("raw_news_study", "skipped")["symbol"].to_pylist() == ["GONE"]


def test_study_fits_on_current_and_lagged_embeddings(spark, small_dir, tmp_path):
    results = JobResults(spark, small_dir, tmp_path, ["raw_news_study"])
    texts = (
        run_reference_query("article_dedup", small_dir).sort_values("article_no").text
    )
    vectors = np.vstack(
        [np.zeros(96), STAND_IN_ENCODER.load(MAX_TOKENS)(texts).astype(np.float32)]
    )
    key_cols = ["block_start", "article_no"]
    grid = (
        run_reference_query("article_block_grid", small_dir)
        .sort_values(key_cols)[key_cols]
        .assign(row=lambda df: range(len(df)))
    )
    features = np.hstack(
        [vectors[grid.article_no], vectors[grid.article_no.shift(fill_value=0)]]
    )
    panel = (
        run_reference_query("hourly_news_panel", small_dir)
        .dropna(subset="bar_return")
        .merge(grid, on=key_cols)
    )
    coefficients = results.detail("raw_news_study", "coefficients").to_pandas()

    assert [row.symbol for row in results.rows("raw_news_study")] == sorted(
        set(panel.symbol)
    )
    for row in results.rows("raw_news_study"):
        symbol_rows = panel[panel.symbol == row.symbol]
        symbol_coefs = coefficients[coefficients.symbol == row.symbol]
        x = features[symbol_rows.row]
        y = symbol_rows.bar_return.to_numpy()
        x_nonconstant = x[:, x.std(axis=0) > 1e-12]
        covariances = (
            (x_nonconstant - x_nonconstant.mean(axis=0)).T
            @ (y - y.mean())
            / x_nonconstant.std(axis=0)
            / len(y)
        )
        residuals = (
            y - x[:, symbol_coefs.feature_no - 1] @ symbol_coefs.coefficient.to_numpy()
        )
        expected = (
            len(y),
            y.var(),
            np.abs(covariances).max(initial=0),
            residuals.var(),
        )
        assert (
            row.n_rows,
            row.return_variance,
            row.lambda_max,
            row.mse,
        ) == pytest.approx(expected, rel=1e-5)
        assert row.r2 == (
            pytest.approx(1 - row.mse / y.var(), abs=1e-9)
            if row.return_variance
            else None
        )


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write inputs where the share price rises 1% for each occurrence of "one" in that day's article."""
    return_pct_by_day = {day: day * day % 7 for day in range(1, 29)}
    lines = (
        f"2024-01-{day:02d} 10:00:00,100,110,90,{100 + n},5"
        for day, n in return_pct_by_day.items()
    )
    tables = {
        "tracked_symbols": [("ABC", "company", "Abc")],
        "scraped_articles": [
            make_article(day, day, "09:00:00", f"{day} {'one ' * n}")
            for day, n in return_pct_by_day.items()
        ],
        "price_downloads": [make_download(1, "ABC", *lines)],
    }
    return write_inputs(tmp_path_factory.mktemp("planted"), tables)


def test_cli_runs_custom_encoder_and_overwrites_previous_output(
    spark, planted_dir, tmp_path
):
    out_dir = f"{tmp_path}/out"
    assert (
        plans.raw_news_study(spark, planted_dir, out_dir, HashedWords(768))
        .first()
        .n_features
        == 1536
    )
    main(
        [
            "run",
            "raw_news_study",
            planted_dir,
            out_dir,
            "--set",
            f"encoder={json.dumps(write_tiny_model(tmp_path, 1))}",
        ]
    )
    (summary,) = pd.read_parquet(f"{out_dir}/raw_news_study").itertuples()
    assert (summary.n_features, summary.top_feature) == (2, "emb_1")
    assert summary.top_coefficient == pytest.approx(0.01, rel=0.01)
    assert (
        pd.read_parquet(f"{out_dir}/raw_news_study_articles")
        .embedding.map(len)
        .tolist()
        == [1] * 28
    )
    assert pd.read_parquet(f"{out_dir}/raw_news_study_panel").ABC_return.count() == 28


def test_study_fails_fast_when_encoder_cannot_be_loaded(
    spark, planted_dir, tmp_path, capsys
):
    encoder = json.dumps(
        write_tiny_model(tmp_path, 1) | {"model_path": f"{tmp_path}/absent.onnx"}
    )
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "raw_news_study",
                planted_dir,
                f"{tmp_path}/out",
                "--set",
                f"encoder={encoder}",
            ]
        )
    message = capsys.readouterr().err.splitlines()[-1]
    assert (
        "cannot be loaded" in message
        and "absent.onnx" in message.split("cannot be loaded")[1]
    )
    assert not (tmp_path / "out").exists()
