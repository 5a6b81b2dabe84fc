"""End-to-end tests on a small synthetic news and price dataset, with hand-calculated expected values."""

import json
from datetime import date, datetime

import pytest

from tests.support import JobResults, collect_tuples, write_inputs
from tickerpress import plans

D1, D2, D3, D4, D5 = (date(2024, 1, day) for day in range(1, 6))
STEEL_ARTICLE = "Steel tariffs, steel quotas and the tariffs!"


def at(hour: int, minute: int = 0, second: int = 0) -> datetime:
    return datetime(2024, 1, 1, hour, minute, second)


def make_quote(
    quote_id: int, symbol: str, day: date, close_price: float | None
) -> dict:
    return {
        "quote_id": quote_id,
        "symbol": symbol,
        "quote_time": f"{day} 00:00:00+09:00",
        "close_price": close_price,
    }


HEADLINES = [
    {
        "title": "TARIFF hits",
        "description": "stocks",
        "publishedAt": "2024-01-01T08:00:00Z",
    },
    {"title": "tariff talk only", "publishedAt": "2024-01-01T11:00:00Z"},
    {"title": "undated tariffs on stocks"},
    {"title": "10% on Stocks", "publishedAt": "2024-01-01T09:00:00Z"},
    {
        "title": "tar",
        "description": "iff stocks",
        "publishedAt": "2024-01-01T10:00:00Z",
    },
]
TABLES = {
    "scraped_articles": [
        (1, D1, "09:00:00", "One", STEEL_ARTICLE, None, "A", 0.5),
        (2, D1, "09:00:30", "Two", "Steel prices don't fall", None, "B", 0.05),
        (3, D1, "13:00:00", "Three", None, "Markets don't move", "A", -0.25),
        (4, D1, "15:00:00", "Reprint", STEEL_ARTICLE, None, "B", 0.1),
        (5, D1, "01:00:00", "Night", "early", None, "A", None),
        (6, D3, "01:00:00", None, None, None, None, 0.4),
        (7,),
    ],
    "article_encodings": [
        (1, [1.0]),
        (2, [2.0]),
        (2, [2.0]),
        (3, [3.0]),
        (4, [4.0]),
        (5, [0.5]),
    ],
    "company_bars": [
        (1, "ABC", datetime(2023, 12, 31, 22), 8, 8, 8, 8),
        (2, "ABC", at(9, 0, 10), 10, 10, 10, 10),
        (3, "ABC", at(13, 30), 10, 12, 10, 11),
        (4, "ABC", at(21), 0, 6, 0, 6),
    ],
    "fund_bars": [
        (1, "F", D1, None, 11, 9, 9, 10),
        (2, "F", D1, 10, 12, 8, 10, 20),
        (3, "F", D2, 10, 15, 10, 15, 60),
        (4, "F", D3, 15, 15, 12, float("nan"), None),
        (5, "F", D4, 16, 16, 12, 12, 30),
        (6, "F", D5, 12, 12, 12, 12, 1),
        (7, "F", None, 1, 1, 1, 1, 1),
    ],
    "daily_quotes": [
        *(
            make_quote(n, "S1", *quote)
            for n, quote in enumerate(
                [(D1, 100), (D2, 90), (D2, 110), (D3, None), (D4, 99)]
            )
        ),
        *(
            make_quote(n, "S2", *quote)
            for n, quote in enumerate([(D1, 0), (D2, 50), (D3, 55)], 10)
        ),
        make_quote(20, "X", D1, 5),
    ],
    "news_responses": [
        (n, lang, at(12), 200, json.dumps({"articles": HEADLINES}))
        for n, lang in enumerate("ab")
    ],
    "tracked_symbols": [
        ("ABC", "company", "A"),
        ("NONE", "company", "N"),
        *((f"S{n}", "sector", "Oil") for n in "12"),
    ],
    "stop_words": [("the",), ("and",), ("don't",)],
    "search_phrases": [
        ("a", "policy", "Tariff"),
        ("a", "policy", "10%"),
        ("a", "market", "stock"),
        ("b", "policy", "t"),
    ],
}

# Ordered (block, article) rows of the grid. Article 0 is a placeholder; the reprint is deduplicated into article 2.
BLOCK_GRID = [
    (at(0), 1),
    (at(4), 0),
    (at(8), 2),
    (at(8), 3),
    (at(12), 4),
    (at(16), 0),
    (at(20), 0),
]
NO_BAR = (None, None, None)
HIGHS = [
    NO_BAR,
    NO_BAR,
    (10, 25, None),
    (10, 25, 0),
    (12, 20, 20),
    NO_BAR,
    (6, -50, None),
]
FIRST_DAY_STATS = (0.1, 0.095**0.5, 4)
EXPECTED = {
    "fund_daily_bars": [
        ("F", D1, 10, 12, 8, 10, 30, 0, 0),
        ("F", D2, 10, 15, 10, 15, 60, 0.5, 1),
        ("F", D3, 15, 15, 12, None, 0, 0, 0),
        ("F", D4, 16, 16, 12, 12, 30, -0.2, 0),
        ("F", D5, 12, 12, 12, 12, 1, 0, 0),
    ],
    "fund_daily_features": [
        ("F", D1, 0, *FIRST_DAY_STATS, 0.4, 0, *[0] * 10, 0, 0.04),
        ("F", D2, 1, *FIRST_DAY_STATS, 0.5, 0.5, *[0] * 10, 0, 0.05),
        (
            "F",
            D3,
            0,
            0.4,
            0,
            1,
            0.2,
            0,
            0,
            (1 / 12) ** 0.5,
            0,
            0.2,
            0.03**0.5,
            *[0] * 5,
            0.3,
            0.08,
        ),
        (
            "F",
            D4,
            0,
            0.4,
            0,
            1,
            0.25,
            -0.25,
            0,
            0.13**0.5,
            1,
            0.3,
            0.03**0.5,
            *[0] * 5,
            0,
            0.1,
        ),
    ],
    "panel_high_returns": [("ABC", *row, *high) for row, high in zip(BLOCK_GRID, HIGHS)]
    + [("NONE", *row, *NO_BAR) for row in BLOCK_GRID],
    "return_coverage": [
        ("ABC", "4h", 7, 3, True, False),
        ("ABC", "minute", 6, 2, True, False),
        ("NONE", "4h", 7, 0, False, False),
        ("NONE", "minute", 6, 0, False, False),
    ],
    "corpus_profile": [(7, 5, 4.4, 60, 20, 20)],
    "quote_daily_returns": [
        ("S1", D1, "sector", "Oil", 100, None),
        ("S1", D2, "sector", "Oil", 110, 0.1),
        ("S1", D4, "sector", "Oil", 99, -0.1),
        ("S2", D1, "sector", "Oil", 0, None),
        ("S2", D2, "sector", "Oil", 50, None),
        ("S2", D3, "sector", "Oil", 55, 0.1),
        ("X", D1, None, None, 5, None),
    ],
    "sector_return_panel": [
        ("S1", D2, "Oil", 0.1),
        ("S1", D4, "Oil", -0.1),
        ("S2", D3, "Oil", 0.1),
    ],
    "sector_sentiment_correlation": [("Oil", 2, 3, 0.1 / 3, -0.5)],
    "headline_search": [
        ("a", 1, 4, at(9), "10% on Stocks"),
        ("a", 2, 1, at(8), "TARIFF hits"),
        ("a", 3, 3, None, "undated tariffs on stocks"),
    ],
    "lagged_embeddings_4h": [
        (*BLOCK_GRID[0], [0.5], None, None),
        (*BLOCK_GRID[1], None, [0.5], None),
        (*BLOCK_GRID[2], [1], None, None),
        (*BLOCK_GRID[3], [2], [1], None),
        (*BLOCK_GRID[4], [3], [2], None),
        (*BLOCK_GRID[5], None, [3], [0.5]),
        (*BLOCK_GRID[6], None, None, None),
    ],
    "lagged_embeddings_minute": [
        (1, at(9), [1], None),
        (2, at(9, 0, 30), [2], None),
        (3, at(13), [3], None),
        (4, at(15), [4], None),
        (5, at(1), [0.5], None),
        (6, datetime(2024, 1, 3, 1), None, [0.5]),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(scope="module")
def jobs(spark, data_dir, tmp_path_factory):
    return JobResults(
        spark,
        data_dir,
        tmp_path_factory.mktemp("results"),
        [*EXPECTED, "article_feature_vectors"],
    )


def collect_detail_rows(jobs, job_name: str, detail_name: str) -> list[tuple]:
    return sorted(
        tuple(row.values()) for row in jobs.detail(job_name, detail_name).to_pylist()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_values(jobs, name):
    expected = [
        tuple(pytest.approx(x) if isinstance(x, (int, float)) else x for x in row)
        for row in EXPECTED[name]
    ]
    assert [tuple(row) for row in jobs.rows(name)] == expected


def test_corpus_profile_detail_tables(jobs):
    assert collect_detail_rows(jobs, "corpus_profile", "classes") == [(7, 3, 1, 1, 2)]
    assert collect_detail_rows(jobs, "corpus_profile", "lengths") == [(0, 3), (10, 2)]
    by_minute = collect_detail_rows(jobs, "corpus_profile", "classes_by_minute")
    assert len(by_minute) == 5 and by_minute[:2] == [
        (at(1), 1, 0, 0, 0, 1),
        (at(9), 2, 1, 1, 0, 0),
    ]


def test_feature_names_match_vector_positions(jobs):
    names = dict(collect_detail_rows(jobs, "article_feature_vectors", "names"))
    assert len(names) == 192
    assert [names[n] for n in (1, 96, 97, 192)] == [
        "emb_1",
        "emb_96",
        "emb_1_lag1",
        "emb_96_lag1",
    ]


def test_top_activations_include_placeholders_for_lagged_features(spark, data_dir):
    top_row_indices = {"emb_1": [4, 3, 2, 0], "emb_1_lag1": [5, 4, 3, 1]}
    assert collect_tuples(plans.top_activations(spark, data_dir, width=1)) == [
        (feature, rank, *BLOCK_GRID[index], value)
        for feature, indices in top_row_indices.items()
        for rank, (index, value) in enumerate(zip(indices, [3, 2, 1, 0.5]), 1)
    ]


def test_trigger_articles_include_all_articles_in_top_activation_blocks(
    spark, data_dir
):
    assert collect_tuples(
        plans.trigger_articles(spark, data_dir, ["emb_1_lag1"]).drop("feature")
    ) == [
        (2, at(8), "One", STEEL_ARTICLE, "A; B", 0.3),
        (3, at(8), "Two", "Steel prices don't fall", "B", 0.05),
        (4, at(12), "Three", "Markets don't move", "A", -0.25),
    ]


def test_trigger_terms_strip_apostrophes_before_stop_word_removal(spark, data_dir):
    terms_df = plans.trigger_top_terms(spark, data_dir, ["emb_1"]).drop("feature")
    assert collect_tuples(terms_df, "place") == [
        ("steel", 3, 1),
        ("dont", 2, 2),
        ("tariffs", 2, 3),
    ]


def test_trigger_sentiment_bins_are_right_closed(spark, data_dir):
    bins_df = plans.trigger_sentiment_histogram(spark, data_dir, ["emb_1"]).drop(
        "feature"
    )
    assert collect_tuples(bins_df) == [
        (None, "Neutral", 1),
        (-3, "Negative", 1),
        (0, "Neutral", 1),
        (3, "Positive", 1),
    ]
