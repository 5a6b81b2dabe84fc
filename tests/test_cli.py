"""Tests for the command-line interface."""

import json

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import make_input_table
from tests.tiny_model import write_tiny_model
from tickerpress import plans
from tickerpress.cli import main


def test_list_describes_every_job_in_a_sentence(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == plans.__all__
    assert all(line.endswith(".") for line in lines)


def test_import_then_run_and_stream(spark, tmp_path, capsys):
    (tmp_path / "scraped.csv").write_text(
        "Publish date,Sentiment\n2024-01-01,0.25\n2024-01-01,0.5\n,\n"
    )
    main(["import", "scraped_articles", str(tmp_path), f"{tmp_path}/in"])
    main(["run", "daily_sentiment", f"{tmp_path}/in", f"{tmp_path}/out"])
    assert pd.read_parquet(
        tmp_path / "out" / "daily_sentiment"
    ).sentiment_mean.tolist() == [0.375]
    main(["stream", "daily_sentiment", f"{tmp_path}/in", f"{tmp_path}/live"])
    assert capsys.readouterr().out.count("0.375") == 2


def test_passes_parameters_to_job(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "lagged_embeddings_minute",
            odd_dir,
            str(tmp_path),
            "--set",
            "lags=[2]",
            "--show",
            "0",
        ]
    )
    assert (
        pd.read_parquet(tmp_path / "lagged_embeddings_minute").columns[-1]
        == "embedding_lag2"
    )


def test_rejects_unknown_parameter(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            ["run", "headline_search", str(tmp_path), str(tmp_path), "--set", "limt=3"]
        )
    assert "it has: groups, limit" in capsys.readouterr().err


def test_end_to_end_from_raw_files_and_custom_model_to_panel_and_lasso(
    spark, tmp_path, caplog
):
    """The synthetic stock price rises by one percent for each "one" in the day's article."""
    word_counts = {f"2024-01-{day:02d}": day * day % 7 for day in range(1, 29)}
    news = [
        "When,Publish time,Article_Text",
        *(f"{day},09:00:00,{day} {'one ' * n}" for day, n in word_counts.items()),
    ]
    prices = ["date,1. open,2. high,3. low,4. close,5. volume"]
    prices += [
        f"{day} 10:00:00,100,110,90,{100 + n},5" for day, n in word_counts.items()
    ]
    for name, lines in {
        "news/all.csv": news,
        "news/readme.txt": ["hello"],
        "prices/ABC.csv": prices,
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/out"
    encoder, classifier = (
        json.dumps(write_tiny_model(tmp_path, width)) for width in (1, 3)
    )

    main(
        [
            "import",
            "scraped_articles",
            f"{tmp_path}/news",
            data_dir,
            "--set",
            'field_map={"publish_date": "When"}',
        ]
    )
    assert "1 files or lines were not imported" in caplog.text
    main(["import", "price_downloads", f"{tmp_path}/prices", data_dir])
    pq.write_table(
        make_input_table("tracked_symbols", [("ABC", "company", "Abc")]),
        f"{data_dir}/tracked_symbols.parquet",
    )
    main(["run", "downloads_to_company_bars", data_dir, data_dir])
    main(
        [
            "run",
            "encode_articles",
            data_dir,
            data_dir,
            "--set",
            f"encoder={encoder}",
            "--set",
            f"classifier={classifier}",
        ]
    )
    main(["run", "news_price_panel_4h", data_dir, output_dir])
    main(["run", "lasso_study_4h", data_dir, output_dir, "--set", "width=1"])

    panel = pd.read_parquet(f"{output_dir}/news_price_panel_4h")
    assert len(panel) == 6 * len(word_counts) and (
        100 * panel.bar_return.dropna()
    ).round().tolist() == list(word_counts.values())
    (summary,) = pd.read_parquet(f"{output_dir}/lasso_study_4h").itertuples()
    assert (summary.top_feature, summary.top_coefficient) == (
        "emb_1",
        pytest.approx(0.01, rel=0.01),
    )


def test_rejects_model_config_that_is_not_a_json_object(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "embed_all_articles",
                str(tmp_path),
                str(tmp_path),
                "--set",
                "encoder=bert",
            ]
        )
    assert "model_path" in capsys.readouterr().err
