"""Tests for numbering articles by time and full text, where the full text enters the sort only as a tiebreaker."""

import random
from datetime import date

from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    make_input_df,
    recorded_plans,
    settings,
    collect_tuples,
)
from tickerpress.operators import articles
from tickerpress.operators.articles import dedup_articles

BOILERPLATE = "Subscribe to read on. " * 10


def test_sort_includes_full_text_only_for_ties_on_time_and_prefix(spark, monkeypatch):
    texts = [f"{i} {BOILERPLATE}" for i in range(50)] + [
        BOILERPLATE + suffix for suffix in ("b", "a", "", "c")
    ]
    rows = [
        {"scrape_id": scrape_id, "article_text": text}
        for scrape_id, text in enumerate(texts)
    ]
    rows[-1] |= {"publish_date": date(2024, 1, 1), "publish_time": "00:00:00"}
    sort_input_rows = []
    original_number_rows = articles.number_rows

    def number_rows_spy(df, *args, **kwargs):
        sort_input_rows.extend(df.collect())
        return original_number_rows(df, *args, **kwargs)

    monkeypatch.setattr(articles, "number_rows", number_rows_spy)
    scraped_df = make_input_df(spark, "scraped_articles", rows).checkpoint()
    with recorded_plans(spark) as physical_plans:
        numbered_rows = collect_tuples(dedup_articles(scraped_df, ["first_scrape_id"]))
    assert [scrape_id for _, scrape_id in numbered_rows] == [
        53,
        *sorted(range(53), key=texts.__getitem__),
    ]
    full_text_ids = [
        row.first_scrape_id
        for row in sort_input_rows
        if any(len(str(value)) > 64 for value in row)
    ]
    assert (
        sorted(full_text_ids) == [50, 51, 52]
        and "substring(coalesce(article_text" in physical_plans[0]
    )


def test_texts_with_common_prefix_are_distributed_across_partitions(spark):
    texts = [
        f"{BOILERPLATE}{i:04d}" for i in random.Random(1).sample(range(2000), 2000)
    ]
    scraped_df = make_input_df(
        spark,
        "scraped_articles",
        [{"scrape_id": n, "article_text": t} for n, t in enumerate(texts)],
    )
    with settings(spark, LARGE_SCALE_CONF):
        numbered_df = dedup_articles(scraped_df, ["first_scrape_id"])
    assert [texts[scrape_id] for _, scrape_id in collect_tuples(numbered_df)] == sorted(
        texts
    )
    assert (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 500
    )
