"""Small, seeded input tables with edge-case rows and key skew (a third of each table shares one hot key).

All data is synthetic, including the deliberately corrupted payloads and texts.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta

COMPANIES = ["HOT", "B_2.X", "CALM", "NONE"]

# New York skips 02:00 to 03:00 on 10 March 2024 (DST transition), and two dates have no news at all.
DATES = [date(2024, 3, day) for day in (4, 5, 6, 9, 10, 11, 12, 13, 14, 15)]
HOT_DATE = date(2024, 3, 10)
FETCHED_AT = datetime(2024, 3, 16)

_WORDS = (
    "tariffs Tariff duties planning generously news the The and don't North-South café 2025 $5 ÉTÉ 关税 "
    'markets market rallied http://x.example/a <b>bold</b> a<b "quoted" back\\slash, non\u00a0breaking 😀😀😀'
).split(" ")


def _random_sentence(rng: random.Random, max_words: int = 14) -> str:
    return "".join(
        rng.choice(_WORDS) + rng.choice("      \t\n")
        for _ in range(rng.randint(0, max_words))
    )


def _maybe_edge_case(rng: random.Random, value, *edge_cases):
    return rng.choice([None, *edge_cases]) if rng.random() < 0.1 else value


def _skewed_choice(rng: random.Random, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _random_ohlcv(rng: random.Random) -> tuple:
    prices = (
        _maybe_edge_case(rng, rng.randint(360, 440) / 4, math.nan, math.inf, 0.0)
        for _ in range(4)
    )
    return *prices, _maybe_edge_case(rng, rng.randint(1, 9) * 100, 0, 5_000_000_000)


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 25
    rng.shuffle(rows)
    return rows


def _articles(rng: random.Random) -> list:
    texts = [_random_sentence(rng, 30) for _ in range(250)] + [
        "",
        " ",
        "NA",
        "Same",
        "same",
        "é",
        "e\u0301",
        "a\r\nb\r",
    ]
    rows = [(-5, *[None] * 7)]
    for i in range(330):
        day = _skewed_choice(rng, HOT_DATE, DATES)
        hour_minute = f"{2 if day == HOT_DATE else rng.choice([3, 4, 9, 13, 23]):02d}:{rng.choice([0, 30, 59]):02d}"
        rows.append(
            (
                2**40 + 7 * i,
                _maybe_edge_case(rng, day),
                _maybe_edge_case(
                    rng,
                    f"{hour_minute}:{rng.choice([0, 59]):02d}",
                    "24:00:00",
                    "9:30:00",
                    "09:30:00\n",
                    "",
                    "noon",
                ),
                _maybe_edge_case(rng, _random_sentence(rng, 4), ""),
                _maybe_edge_case(rng, _skewed_choice(rng, "Members only.", texts)),
                _maybe_edge_case(rng, rng.choice(texts)),
                _maybe_edge_case(
                    rng,
                    _skewed_choice(
                        rng,
                        "Wire",
                        ["wire", "Wire ", "Époque", "财经", "ｚ", "😀", "Solo"],
                    ),
                    "",
                ),
                _maybe_edge_case(
                    rng,
                    rng.choice([rng.randint(-64, 64) / 64] * 9 + [0.0, -0.0]),
                    math.nan,
                    -math.inf,
                    0.05,
                ),
            )
        )
    return rows


def _encodings(rng: random.Random, articles: list) -> list:
    rows = []
    for scrape_id in [1, *(row[0] for row in articles if rng.random() < 0.95)]:
        vector = [rng.randint(-40, 40) / 16 for _ in range(96)]
        corrupted_vector = [
            _maybe_edge_case(rng, value, math.nan, math.inf, -math.inf)
            for value in vector
        ]
        logits = _maybe_edge_case(
            rng,
            vector[:3],
            [900.0, 899.0, -900.0],
            [1.0, None, 2.0],
            [math.nan, 0.0, 0.0],
            vector[:4],
        )
        rows.append(
            (
                scrape_id,
                _maybe_edge_case(
                    rng,
                    vector,
                    corrupted_vector,
                    corrupted_vector,
                    vector[:50],
                    vector + [9.0],
                    [],
                ),
                logits,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_bars(rng: random.Random) -> list:
    rows = []
    for bar_id in range(2600):
        day = _skewed_choice(rng, HOT_DATE, [*DATES, date(2024, 3, 7)])
        time_of_day = time(
            rng.choice([2, 3, 4, 9, 13, 23]),
            rng.choice([0, 30, 59]),
            rng.choice([0, 0, 20, 59]),
        )
        timestamp = datetime.combine(day, time_of_day) + timedelta(
            microseconds=rng.choice([0, 0, 0, 1, 999_999])
        )
        symbol = _skewed_choice(rng, "HOT", ["B_2.X", "CALM", "hot", "OTHER"])
        rows.append(
            (bar_id, symbol, _maybe_edge_case(rng, timestamp), *_random_ohlcv(rng))
        )
    return _add_duplicates(
        rng,
        [
            *rows,
            (
                9000,
                "ONCE",
                datetime(1969, 12, 31, 23, 59, 59),
                1.0,
                2.0,
                1.0,
                2.0,
                None,
            ),
        ],
    )


def _generate_downloads(rng: random.Random) -> list:
    headers = [
        "date,1. open,2. high,3. low,4. close,5. volume",
        "Datetime,Close,High,Low,Open,Volume",
    ]
    rows = []
    for download_id in range(60):
        lines = [
            _maybe_edge_case(rng, rng.choice(headers), "date,price", headers[1].lower())
            or ""
        ]
        for _ in range(rng.randint(0, 12)):
            timestamp = f"{rng.choice(DATES)} {rng.choice([2, 3, 4]):02d}:00:00{rng.choice(['', '-05:00'])}"
            fields = [
                _maybe_edge_case(
                    rng,
                    timestamp,
                    "2024-02-30 10:00:00",
                    "2024-03-01 24:00:00",
                    " " + timestamp,
                ),
                *(
                    _maybe_edge_case(
                        rng,
                        str(rng.randint(-9, 999) / 8),
                        "NaN",
                        "1e3",
                        " 1",
                        ".5",
                        "7",
                    )
                    for _ in range(4)
                ),
                _maybe_edge_case(
                    rng,
                    str(rng.randint(0, 999)),
                    "1.0",
                    "-",
                    "9223372036854775808",
                    "1,2",
                ),
            ]
            lines.append(
                _maybe_edge_case(
                    rng, ",".join(field or "" for field in fields), timestamp + ",1"
                )
                or ""
            )
        payload = _maybe_edge_case(
            rng, rng.choice(["\n", "\r\n"]).join([*lines, ""]), "", '{"error": "none"}'
        )
        rows.append(
            (
                download_id,
                _skewed_choice(rng, "HOT", ["B_2.X", "CALM", "OTHER"]),
                FETCHED_AT,
                payload,
            )
        )
    return rows


def _generate_quotes(rng: random.Random) -> list:
    rows = []
    for quote_id in range(160):
        timestamp = (
            f"{rng.choice(DATES)} 00:00:00{rng.choice(['+09:00', '-05:00', ''])}"
        )
        symbol = _skewed_choice(
            rng, "^ONE", ["^TWO", "001.X", "ENERGY1", "ENERGY2", "TECH", "OTHER"]
        )
        rows.append(
            (
                quote_id,
                symbol,
                _maybe_edge_case(
                    rng, timestamp, "n/a", "2024-13-01 00:00:00", "2024-03-04"
                ),
                *_random_ohlcv(rng),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_fund_rows(rng: random.Random) -> list:
    days = [*DATES, date(2024, 3, 7), date(2024, 3, 8)]
    rows = [
        (
            n,
            _skewed_choice(rng, "BIG", ["F1", "F2"]),
            _maybe_edge_case(rng, rng.choice(days)),
            *_random_ohlcv(rng),
        )
        for n in range(90)
    ]
    constant_price_rows = [
        (100 + n, "FLAT", day, 5.0, 5.0, 5.0, 5.0, 0) for n, day in enumerate(DATES)
    ]
    return [
        *rows,
        *constant_price_rows,
        (200, "NEW", DATES[0], *_random_ohlcv(rng)),
        (201, "UNDATED", None, *_random_ohlcv(rng)),
    ]


def _generate_responses(rng: random.Random) -> list:
    rows = []
    for response_id in range(45):
        articles = [
            {
                "source": _maybe_edge_case(rng, {"id": None, "name": "Wire"}, {}),
                "title": _maybe_edge_case(rng, _random_sentence(rng, 8), "!!! 123"),
                "description": _maybe_edge_case(rng, _random_sentence(rng, 5)),
                "content": _maybe_edge_case(rng, "a 5% swing", "a 50 swing"),
                "publishedAt": _maybe_edge_case(
                    rng,
                    f"{rng.choice(DATES)}T02:30:00Z",
                    "2024-02-30T00:00:00Z",
                    "yesterday",
                ),
            }
            for _ in range(rng.randint(0, 6))
        ]
        payload = json.dumps(
            {"status": "ok", "articles": articles}, ensure_ascii=rng.random() < 0.5
        )
        malformed_payloads = [
            payload[:-1],
            payload + " x",
            f"[{payload}]",
            '{"articles": null}',
            '{"articles": [null]}',
            None,
        ]
        payload = (
            malformed_payloads[response_id - 1]
            if 1 <= response_id <= len(malformed_payloads)
            else payload
        )
        rows.append(
            (
                response_id,
                _skewed_choice(rng, "en", ["fr", "zh"]),
                FETCHED_AT,
                _maybe_edge_case(rng, 200, 503),
                payload,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_speech_rows(rng: random.Random) -> list:
    row_counts = {
        "long.csv": 600,
        "RollCall (1).csv": 9,
        "rollcall none.csv": 4,
        "Roll_Call.csv": 5,
        "rollcall.pdf": 3,
    }
    rows = [
        ("blank.csv", 1, None),
        ("blank.csv", 2, []),
        ("tag.pdf", 1, [("page", "<a\nb> <c\rd> <<e> f")]),
    ]
    for path, row_count in {
        **row_counts,
        "notes.docx": 2,
        "upper.CSV": 2,
        "é.pdf": 4,
    }.items():
        column_names = (
            ["speaker", "text"]
            if "none" in path
            else ["speaker", "flex-auto", "flex-auto"]
        )
        for row_no in range(1, row_count + 1):
            cells = [
                _maybe_edge_case(
                    rng, (name, _maybe_edge_case(rng, _random_sentence(rng, 4), ""))
                )
                for name in column_names
            ]
            rows.append((path, row_no, _maybe_edge_case(rng, cells)))
    return _add_duplicates(rng, rows)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    articles = _articles(rng)
    symbols_by_kind = {
        "company": {symbol: f"{symbol} Inc" for symbol in COMPANIES},
        "index": {
            "^ONE": "A & B. 500",
            "^TWO": "Été 40",
            "001.X": "été 40",
            "^MUTE": "Mute",
        },
        "sector": {
            "ENERGY1": "Energy",
            "ENERGY2": "Energy",
            "TECH": "Tech",
            "GONE": "Retail",
        },
    }
    return {
        "scraped_articles": articles,
        "article_encodings": _encodings(rng, articles),
        "company_bars": _generate_bars(rng),
        "price_downloads": _generate_downloads(rng),
        "daily_quotes": _generate_quotes(rng),
        "fund_bars": _generate_fund_rows(rng),
        "news_responses": _generate_responses(rng),
        "speech_rows": _generate_speech_rows(rng),
        "tracked_symbols": [
            (symbol, kind, name)
            for kind, names in symbols_by_kind.items()
            for symbol, name in names.items()
        ],
        "stop_words": [("the",), ("and",), ("don't",), ("a",)],
        "search_phrases": [
            ("en", "policy", "TARIFF"),
            ("en", "policy", "duties"),
            ("en", "market", "5% Swing"),
            ("fr", "policy", "été"),
            ("fr", "market", "Market"),
            ("zh", "policy", "关税"),
        ],
    }
