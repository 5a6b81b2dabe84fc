"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import evaluate_expression, settings
from tickerpress.functions import (
    formats,
    numbers,
    sentiment,
    statistics,
    text,
    times,
    vectors,
    windows,
)


def test_time_blocks_are_left_closed(spark):
    timestamps = [
        datetime(2024, 1, 1, 3, 59, 59),
        datetime(2024, 1, 1, 4),
        datetime(2024, 1, 1, 23, 59, 59),
        None,
    ]
    keys = [
        "2024-01-01 00:00–04:00",
        "2024-01-01 04:00–08:00",
        "2024-01-01 20:00–00:00",
        None,
    ]
    assert (
        evaluate_expression(spark, times.time_block("x"), "timestamp_ntz", timestamps)
        == keys
    )
    six_hour_labels = evaluate_expression(
        spark, times.interval_label("x", 6), "timestamp_ntz", timestamps[1:3]
    )
    assert six_hour_labels == ["00:00–06:00", "18:00–00:00"]
    assert evaluate_expression(
        spark, times.parse_time_block("x"), "string", keys[2:3]
    ) == [(date(2024, 1, 1), "20:00–00:00")]
    with pytest.raises(ValueError, match="divide a day"):
        times.block_start("x", 5)


def test_publish_timestamp_requires_strict_time_format(spark):
    time_strings = [
        "02:30:00",
        "2:30:00",
        "24:00:00",
        "02:60:00",
        "02:30:00 ",
        "02:30:00\n",
        "٠٢:30:00",
        "",
        None,
    ]
    published = times.publish_timestamp(F.lit("2024-03-10"), "x")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate_expression(spark, published, "string", time_strings) == [
            datetime(2024, 3, 10, 2, 30),
            *[None] * 8,
        ]
    assert evaluate_expression(
        spark, times.publish_timestamp("x"), "string", ["2024-03-10", "?"]
    ) == [datetime(2024, 3, 10), None]


def test_parse_timestamp_ntz_ignores_timezone_offset(spark):
    texts = [
        "2024-03-01 00:00:00+09:00",
        "2024-03-01 00:00:00",
        "2024-02-30 00:00:00",
        "2024-03-01",
    ]
    assert (
        evaluate_expression(spark, times.parse_timestamp_ntz("x"), "string", texts)
        == [datetime(2024, 3, 1)] * 2 + [None] * 2
    )


def test_utc_timestamps_convert_to_market_timezone(spark):
    utc_times = [datetime(2024, 1, 1, 12), datetime(2024, 7, 1, 12)]
    local_times = evaluate_expression(
        spark,
        times.utc_to_local_timestamp("x", "America/New_York"),
        "timestamp_ntz",
        utc_times,
    )
    assert [timestamp.hour for timestamp in local_times] == [7, 8]


def test_invalid_numeric_inputs_return_null(spark):
    assert evaluate_expression(
        spark, numbers.bar_return("x", F.lit(11.0), 100), "double", [10.0, 0.0, None]
    ) == [10, None, None]
    assert evaluate_expression(
        spark, numbers.finite("x"), "double", [1.0, math.nan, math.inf, -math.inf]
    ) == [1, *[None] * 3]
    assert evaluate_expression(
        spark, numbers.binarize("x"), "double", [0.1, 0.0, -0.1, None]
    ) == [1, 0, 0, None]


def test_histogram_bins_are_right_closed_despite_rounding_error(spark):
    values = [0.05, 0.05 + 1e-16, 0.050001, -0.05, 0.15, 0.35, None]
    assert evaluate_expression(
        spark, numbers.histogram_bin("x", 0.1), "double", values
    ) == [0, 0, 1, -1, 1, 3, None]
    assert evaluate_expression(
        spark, numbers.histogram_bin("x", 10), "int", [0, 5, 6, 15, 16]
    ) == [0, 0, 1, 1, 2]


def test_neutral_sentiment_bounds_are_inclusive(spark):
    classes = evaluate_expression(
        spark,
        sentiment.sentiment_class("x"),
        "double",
        [0.051, 0.05, -0.05, -0.051, None],
    )
    assert classes == ["Positive", "Neutral", "Neutral", "Negative", None]
    assert evaluate_expression(
        spark, sentiment.sentiment_class("x", null_as="Neutral"), "double", [None]
    ) == ["Neutral"]


def test_softmax_is_shift_invariant_and_requires_three_finite_logits(spark):
    logits = [
        [1.0, 0.0, -1.0],
        [901.0, 900.0, 899.0],
        [-3e38, 3e38, 0.0],
        [1.0, 2.0],
        [1.0, None, 2.0],
        None,
    ]
    probabilities = F.array(*sentiment.class_probabilities("x").values())
    baseline, shifted, extreme, *invalid = evaluate_expression(
        spark, probabilities, "array<float>", logits
    )
    total = math.e + 1 + 1 / math.e
    assert (
        baseline
        == shifted
        == pytest.approx([math.e / total, 1 / total, 1 / math.e / total])
    )
    assert extreme == [0, 1, 0]
    assert invalid == [[None] * 3] * 3


def test_cleaning_rules_differ_by_text_type(spark):
    sample = ["North-South 2025 http://a.example\u00a0 <i>Don't</i> pay $5 — “now”"]
    assert evaluate_expression(spark, text.clean_headline("x"), "string", sample) == [
        "northsouth  <i>dont<i> pay $  now"
    ]
    transcript = evaluate_expression(
        spark, text.clean_transcript("x"), "string", sample
    )
    assert transcript == ["north south http a example don t pay $ now"]
    expected_tokens = ["northsouth", "httpaexample\u00a0", "idonti", "pay", "“now”"]
    assert evaluate_expression(spark, text.tokenize_body("x"), "string", sample) == [
        expected_tokens
    ]
    assert evaluate_expression(
        spark, text.word_count("x"), "string", [" a\x0bb\u00a0c  d\n", "", None]
    ) == [3, 0, None]


def test_vectors_are_truncated_padded_and_filled(spark):
    rows = [
        [1.0, 2.0, 3.0],
        [1.0, 2.0, 3.0, 4.0],
        [1.0],
        [None, math.nan, 3.0],
        [-math.inf, 2.0, 3.0],
        None,
    ]
    resized = vectors.resize_vector("x", 3)
    expected = [[1, 2, 3], [1, 2, 3], [1, 0, 0], [0, 0, 3], [0, 2, 3], [0, 0, 0]]
    assert (
        evaluate_expression(
            spark, vectors.fill_missing_elements(resized), "array<float>", rows
        )
        == expected
    )
    assert evaluate_expression(
        spark, vectors.count_missing(resized), "array<float>", rows
    ) == [0, 0, 2, 2, 1, 3]


def test_term_counts_convert_to_mllib_vector(spark):
    vector = vectors.sparse_ml_vector(F.lit(4), "x.indices", "x.counts")
    (actual,) = evaluate_expression(
        spark,
        vector,
        "struct<indices: array<int>, counts: array<bigint>>",
        [([0, 2], [3, 1])],
    )
    assert actual.toArray().tolist() == [3, 0, 1, 0]


def test_feature_names_encode_dimension_and_lag():
    assert vectors.feature_names(2, [0, 5]) == [
        "emb_1",
        "emb_2",
        "emb_1_lag5",
        "emb_2_lag5",
    ]
    assert vectors.EmbeddingFeature.parse("emb_70_lag1") == (70, 1)
    with pytest.raises(ValueError, match="emb_0"):
        vectors.EmbeddingFeature.parse("emb_0")


def test_incomplete_window_frames_return_null(spark):
    window = Window.orderBy("index")
    means = evaluate_expression(
        spark,
        windows.rolling_mean("x", window, 3),
        "double",
        [1.0, 2.0, 3.0, None, 5.0],
    )
    assert means == [None, None, 2, None, None]
    assert evaluate_expression(
        spark, windows.rolling_volatility("x", window, 3), "double", [0.1] * 3
    ) == [None, None, 0]
    assert evaluate_expression(
        spark, windows.high_to_high_return("x", window), "double", [10.0, 10.0, 11.0]
    ) == [None, 0, 10]


@pytest.mark.parametrize("chance", [Fraction(1, 2), Fraction(1, 4)])
def test_binomial_tail_matches_exact_sum(spark, chance):
    cases = [(k, n) for n in (0, 1, 2, 10, 21, 45) for k in range(n + 2)] + [
        (k, 1500) for k in (1, 380, 750, 790, 900)
    ]
    exact = [
        sum(
            math.comb(n, i) * chance**i * (1 - chance) ** (n - i)
            for i in range(k, n + 1)
        )
        for k, n in cases
    ]
    tails = evaluate_expression(
        spark,
        statistics.binomial_tail("x.k", "x.n", float(chance)),
        "struct<k: int, n: int>",
        cases,
    )
    assert tails == pytest.approx([float(value) for value in exact], rel=1e-11, abs=0)


def test_binomial_tail_handles_a_billion_trials(spark):
    cases = [(500_000_001, 1_000_000_001)]
    tails = evaluate_expression(
        spark,
        statistics.binomial_tail("x.k", "x.n"),
        "struct<k: bigint, n: bigint>",
        cases,
    )
    assert tails == pytest.approx([0.5], rel=1e-4)


def test_report_formats(spark):
    cases = {
        1.0: "1.0000",
        0.0546875: "0.0547",
        0.03125 + 1e-16: "0.0312",
        0.96875 - 1e-15: "0.9688",
        0.0001: "0.0001",
        1.225e-5: "1.22e-05",
        9.999e-7: "1.00e-06",
        3e-120: "3.00e-120",
        0.0: "0.00e+00",
        None: None,
    }
    assert evaluate_expression(
        spark, formats.format_p_value("x"), "double", list(cases)
    ) == list(cases.values())
    labels = evaluate_expression(
        spark,
        formats.format_fit_label(F.lit("A"), "x"),
        "double",
        [0.1, 0.125, 1e-9, None],
    )
    assert labels == ["A (R²=0.10)", "A (R²=0.13)", "A (R²=0.00)", "A (R²=NA)"]
