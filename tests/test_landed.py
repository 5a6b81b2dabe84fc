"""Ingestion of landing files. All file contents, including the malformed lines, are synthetic."""

import os
from datetime import date, datetime

import pytest

from tests.support import recorded_plans, settings, collect_tuples
from tickerpress import plans
from tickerpress.sources import landed
from tickerpress.sources.price_files import import_price_feeds
from tickerpress.sources.tables import SchemaError, load_table


def write_landing_files(landing_dir, files: dict[str, str]) -> str:
    for mtime_hours, (name, content) in enumerate(files.items()):
        path = landing_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
        os.utime(path, (mtime_hours * 3600, mtime_hours * 3600))
    return str(landing_dir)


def collect_with_file_names(df) -> list[tuple]:
    return [(path.rsplit("/", 1)[1], *rest) for path, *rest in collect_tuples(df)]


def test_speech_files_preserve_headers_line_order_and_extra_fields(spark, tmp_path):
    files = {
        "a (1).csv": '\ufeffwho,said\r\nX,"two\nlines"\r\n,b\r\nY,one, two\r\n',
        "b.csv": "flex-auto\nc\n",
    }
    assert collect_with_file_names(
        landed.speech_files(spark, write_landing_files(tmp_path, files)).rows
    ) == [
        ("a (1).csv", 1, [("who", "X"), ("said", "two\nlines")]),
        ("a (1).csv", 2, [("who", None), ("said", "b")]),
        ("a (1).csv", 3, [("who", "Y"), ("said", "one"), (None, " two")]),
        ("b.csv", 1, [("flex-auto", "c")]),
    ]


def test_unreadable_speech_files_are_reported(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "landed", {"a.csv": "said\nhello", "b.pdf": "%PDF", "c.txt": "x\ny"}
    )
    landed.speech_files(spark, landing_dir).rows.write.parquet(
        f"{tmp_path}/speech_rows.parquet"
    )
    plans.speech_documents(spark, str(tmp_path), tmp_path / "out")
    report_df = spark.read.parquet(f"{tmp_path}/out/unreadable_speech_files").drop(
        "doc_id"
    )
    assert collect_with_file_names(report_df) == [
        ("b.pdf", "no extracted pages"),
        ("c.txt", "unsupported file type"),
    ]


def test_article_files_accept_different_header_spellings_and_order(spark, tmp_path):
    files = {
        "1 [a]+%.csv": '\ufeffSentiment,Publish date,Article_Text\r\n0.5,2024-01-01,"a ""b""\nc\\"\r\n,,\r\n1,,x,y\r\n',
        "2.csv": "Publish_date,Publish_time,Extra\nnever,09:00:00,x\n",
        "3.xlsx": "?",
    }
    valid_df, rejected_df = landed.article_files(
        spark, write_landing_files(tmp_path, files)
    )
    assert collect_tuples(valid_df) == [
        (1, date(2024, 1, 1), None, None, 'a "b"\nc\\', None, None, 0.5),
        (2, *[None] * 7),
        (4, None, "09:00:00", *[None] * 5),
    ]
    assert collect_with_file_names(rejected_df) == [
        ("1 [a]+%.csv", "1,,x,y", "wrong number of fields"),
        ("3.xlsx", None, "unsupported file type"),
    ]


def test_full_fund_symbol_is_parsed_from_file_name(spark, tmp_path):
    header = "Local Date,Close,Open,High,Low,Volume\n"
    files = {
        name: f"{header}2024-01-02,1,,,,\n"
        for name in ("BRK.A.csv", "BRK.B.csv", "x_y.csv")
    }
    files["abc_cleaned.csv"] = f"{header}2024-01-01,2,1,3,0.5,700.0\n2024-01-01,x,,,,\n"
    rows = collect_tuples(
        landed.fund_files(spark, write_landing_files(tmp_path, files)).rows
    )
    assert [row[1] for row in rows] == ["BRK.A", "BRK.B", "ABC", "ABC", "X_Y"]
    assert rows[2:4] == [
        (3, "ABC", date(2024, 1, 1), 1, 3, 0.5, 2, 700),
        (4, "ABC", date(2024, 1, 1), *[None] * 5),
    ]


def test_line_order_is_preserved_when_file_spans_partitions(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path,
        {
            "a.csv": "Date,Close\n"
            + "".join(f"2024-01-01,{n}\n" for n in range(1, 3001))
        },
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        df = landed.fund_files(spark, landing_dir).rows
    assert collect_tuples(df.select("line_id", "close_price")) == [
        (n, n) for n in range(1, 3001)
    ]


def test_bar_files_apply_column_mapping_and_time_zone(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path, {"all.csv": "t,Ticker,1. open,last\n2024-07-01T14:30:00.5Z,abc,1,2\n"}
    )
    with pytest.raises(
        SchemaError, match="all.csv has no header for time and close_price"
    ):
        landed.bar_files(spark, landing_dir)
    bars_df = landed.bar_files(
        spark, landing_dir, {"time": "t", "close_price": "last"}, "America/New_York"
    ).rows
    assert collect_tuples(bars_df) == [
        (1, "abc", datetime(2024, 7, 1, 10, 30, 0, 500_000), 1, None, None, 2, None)
    ]


def test_imported_quotes_preserve_local_date(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path,
        {"^idx.csv": "Date,Close\n2024-03-01 00:00:00+09:00,10\n2024-03-04,11\n"},
    )
    quotes_df = landed.quote_files(spark, landing_dir).rows.select(
        "symbol", "quote_time", "close_price"
    )
    assert collect_tuples(quotes_df) == [
        ("^IDX", "2024-03-01 00:00:00", 10),
        ("^IDX", "2024-03-04 00:00:00", 11),
    ]


def test_embedding_columns_are_read_by_prefix_in_numeric_order(spark, tmp_path):
    dimensions = [str(dimension) for dimension in sorted(range(1, 769), key=str)]
    files = {
        "a.csv": f"text,v_{',v_'.join(dimensions)}\nfirst,{','.join(dimensions)}\n",
        "b.csv": "v_2,scrape_id,v_1,v_1_lag1,logit_1\nx,70,0.5,9,2\n",
    }
    landing_dir = write_landing_files(tmp_path, files)
    encodings_df = landed.encoding_files(spark, landing_dir, "v_").rows
    assert collect_tuples(encodings_df) == [
        (1, [*range(1, 769)], None),
        (70, [0.5, None], [2]),
    ]
    with pytest.raises(SchemaError, match="no column emb_1"):
        landed.encoding_files(spark, landing_dir)


def test_saved_responses_are_numbered_in_fetch_order(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path, {"monday/B.X.csv": "old", "friday/B.X.csv": "new", "fr_1.json": "{}"}
    )
    downloads_df, rejected_df = landed.download_files(spark, landing_dir)
    assert collect_tuples(downloads_df) == [
        (1, "B.X", datetime(1970, 1, 1, 0), "old"),
        (2, "B.X", datetime(1970, 1, 1, 1), "new"),
    ]
    assert collect_with_file_names(rejected_df) == [
        ("fr_1.json", None, "unsupported file type")
    ]
    assert collect_tuples(landed.response_files(spark, landing_dir).rows) == [
        (1, "fr", datetime(1970, 1, 1, 2), 200, "{}")
    ]


def test_invalid_files_and_lines_are_rejected_without_failing_the_import(
    spark, tmp_path
):
    files = {
        "symbol=a%2Fb+/1.csv": '\ufeffwhen,Close,Vol\r\n2024-01-01 00:00:00Z,NaN,1\r\n\r\n"no, ""time""",2,2\r\n',
        "symbol=a%2Fb+/2.csv": 'Vol,"when",Close\n3,2024-01-02\n4,"2024-01-03 00:00:00,x","4"\n',
        "symbol=c/1.csv": "when,Close\n2024-01-01 00:00:00,5\n",
    }
    landing_dirs = {"daily_quotes": write_landing_files(tmp_path / "landed", files)}
    data_dir = f"{tmp_path}/data"
    imported_df = import_price_feeds(
        spark,
        landing_dirs,
        data_dir,
        {"daily_quotes": {"time": "when", "volume": "Vol"}},
    )
    assert collect_tuples(
        imported_df.select("symbol", "line_no", "bar_time", "close_price", "volume")
    ) == [
        ("a/b+", 1, datetime(2024, 1, 1), None, 1),
        ("a/b+", 4, datetime(2024, 1, 3), 4, 4),
    ]
    assert collect_tuples(
        load_table(spark, data_dir, "daily_quotes").select("quote_id", "volume")
    ) == [(1, 1), (4, 4)]
    assert collect_with_file_names(
        spark.read.parquet(f"{data_dir}/daily_quotes_rejected.parquet")
    ) == [
        ("1.csv", '"no, ""time""",2,2', "invalid time"),
        ("2.csv", "3,2024-01-02", "wrong number of fields"),
        ("1.csv", None, "no header for volume"),
    ]


def test_line_numbering_avoids_global_sort_of_lines(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path, {"a.csv": "Date,Close,Article_Text\n2024-01-01,1,x\n"}
    )
    with recorded_plans(spark) as query_plans:
        landed.fund_files(spark, landing_dir).rows.toArrow()
        landed.article_files(spark, landing_dir).rows.toArrow()
    sort_plans = [plan for plan in query_plans if "Exchange rangepartitioning" in plan]
    assert sort_plans and not [
        plan for plan in sort_plans if "FileScan" in plan or ",position#" in plan
    ]


def test_directory_without_price_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        landed.bar_files(spark, write_landing_files(tmp_path, {"prices.xlsx": "?"}))


@pytest.mark.parametrize("header", ["emb_1,emb_3", "emb_0,emb_1", "emb_1,emb_01"])
def test_embedding_dimensions_must_be_consecutive_from_one(spark, tmp_path, header):
    with pytest.raises(SchemaError, match="without gaps"):
        landed.encoding_files(
            spark, write_landing_files(tmp_path, {"a.csv": f"{header}\n1,2\n"})
        )


def test_import_encodings_counts_missing_values(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "landed",
        {"a.csv": 'scrape_id,text,d2,d1\n7,"a\nb",,0.5\n8,,,\nnine,,1,1\n'},
    )
    assert collect_tuples(
        landed.import_encodings(spark, landing_dir, tmp_path, "d")
    ) == [(7, 2, [0.5, None], 1), (8, 2, None, 2)]
    assert collect_tuples(load_table(spark, tmp_path, "article_encodings")) == [
        (7, [0.5, None], None),
        (8, None, None),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/article_encodings_rejected.parquet")
    assert collect_with_file_names(rejected_df) == [
        ("a.csv", "nine", "invalid scrape_id")
    ]
