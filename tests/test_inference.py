"""Batch inference with the placeholder models, a user-supplied model, and an ONNX model."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    evaluate_expression,
    measure_peak_memory,
    settings,
    run_duckdb_query,
    run_reference_query,
    collect_tuples,
    write_inputs,
    read_csv_output,
)
from tests.tiny_model import write_tiny_model
from tickerpress import plans
from tickerpress.models.inference import embed_text, model_output
from tickerpress.models.text_models import (
    MAX_TOKENS,
    STAND_IN_ENCODER,
    HashedWords,
    OnnxTransformer,
)
from tickerpress.plans.statements import load_statement


def make_stub_model(width: int, predict_fn):
    class Model:
        def load(self, max_tokens):
            return lambda texts: [predict_fn(text) for text in texts]

    Model.width = width
    return Model()


def alone(text: str | None) -> np.ndarray:
    return STAND_IN_ENCODER.load(MAX_TOKENS)([text or ""])[0].astype(np.float32)


def test_batch_embeddings_match_single_text_inference(spark, odd_dir, tmp_path):
    with settings(spark, LARGE_SCALE_CONF):
        embedded_df = plans.embed_all_articles(spark, odd_dir, tmp_path)
    expected = run_duckdb_query(load_statement("scraped_rows"), odd_dir).select(
        ["scrape_id", "published_at", "text"]
    )
    assert_same_rows(embedded_df.drop("embedding"), expected)
    rows_by_id = {row.scrape_id: row for row in embedded_df.collect()}
    assert all(
        np.array_equal(row.embedding, alone(row.text)) for row in rows_by_id.values()
    )
    assert len({tuple(row.embedding) for row in rows_by_id.values()}) > 100

    exported = read_csv_output(tmp_path / "embedded_copies_csv").set_index("scrape_id")
    assert {"body_partial", "source_title"} < set(exported.columns)
    assert np.allclose(
        exported.loc[list(rows_by_id), "emb_1":"emb_96"],
        [row.embedding for row in rows_by_id.values()],
    )


def test_deduplicated_articles_are_embedded_with_custom_encoder(
    spark, odd_dir, tmp_path
):
    embedded_df = plans.embed_unique_articles(
        spark, odd_dir, tmp_path, make_stub_model(2, lambda text: [len(text), 1])
    )
    expected = run_duckdb_query(load_statement("article_dedup"), odd_dir).drop_columns(
        ["first_scrape_id", "copies"]
    )
    assert_same_rows(embedded_df.drop("embedding"), expected)
    assert all(row.embedding == [len(row.text), 1] for row in embedded_df.collect())
    assert list(read_csv_output(tmp_path / "embedded_articles_csv").columns[-3:]) == [
        "sources",
        "emb_1",
        "emb_2",
    ]


def test_sentiment_scoring_uses_full_text_only(spark, odd_dir, tmp_path):
    classifier = make_stub_model(3, lambda text: [np.log(1 + len(text)), 0, 0])
    scores = plans.article_sentiment_scoring(
        spark, odd_dir, tmp_path, classifier
    ).toPandas()
    scores = scores.merge(
        run_reference_query("scraped_rows", odd_dir), "outer", "scrape_id"
    )
    text_length = scores.article_text.str.len()
    assert (scores.has_text == text_length.notna()).all()
    assert np.allclose(
        scores.sentiment_score, (text_length / (text_length + 3)).fillna(0), atol=1e-6
    )
    assert np.allclose(
        scores.positive_prob + scores.negative_prob + scores.neutral_prob,
        scores.has_text,
    )
    exported = read_csv_output(tmp_path / "dated_sentiment_csv")
    assert list(exported.columns) == ["date", "sentiment_score"] and len(
        exported
    ) == len(scores)
    with pytest.raises(ValueError, match="three logits"):
        plans.article_sentiment_scoring(spark, odd_dir, classifier=STAND_IN_ENCODER)


def test_custom_model_encodings_can_be_used_as_input(spark, tmp_path):
    rows = [
        {"scrape_id": 1, "article_text": "abc"},
        {"scrape_id": 2, "body_partial": "ab"},
        {"scrape_id": 3},
    ]
    data_dir = write_inputs(tmp_path, {"scraped_articles": rows})
    encoder = make_stub_model(1, lambda text: [len(text)])
    classifier = make_stub_model(3, lambda text: [len(text)] * 3)
    encodings_df = plans.encode_articles(spark, data_dir, data_dir, encoder, classifier)
    assert collect_tuples(encodings_df) == [
        (1, [3], [3, 3, 3]),
        (2, [2], None),
        (3, [0], None),
    ]
    assert [
        row[2] for row in collect_tuples(plans.sentiment_from_logits(spark, data_dir))
    ] == [1 / 3, 0, 0]


def test_placeholder_model_cannot_overwrite_input(spark, tmp_path):
    data_dir = write_inputs(tmp_path, {})
    for model_kwargs in (
        {},
        {"encoder": make_stub_model(1, len)},
        {"classifier": make_stub_model(3, len)},
    ):
        with pytest.raises(ValueError, match="stand-in"):
            plans.encode_articles(
                spark, data_dir, f"file:{data_dir}/./", **model_kwargs
            )


def test_each_distinct_text_is_encoded_once(spark):
    call_count = spark.sparkContext.accumulator(0)
    texts_df = spark.createDataFrame(
        list(enumerate(["a"] * 50 + ["b", "", None])), "id int, text string"
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            embed_text(
                texts_df,
                "text",
                make_stub_model(1, lambda text: call_count.add(1) or [0]),
            ).count()
            == 53
        )
    assert call_count.value == 3


def test_placeholder_model_is_batch_size_invariant_and_truncates_at_token_limit(spark):
    texts = ["w " * 512, "w " * 512 + "beyond", "w " * 511 + "within", "", None]
    unbatched, batched = (
        evaluate_expression(
            spark, model_output("x", HashedWords(8), size), "string", texts
        )
        for size in (1, 16)
    )
    assert (
        unbatched == batched
        and unbatched[0] == unbatched[1] != unbatched[2]
        and unbatched[3] == unbatched[4]
    )


def capture_udf_function(model, batch_size: int = 16):
    with mock.patch("pyspark.sql.functions.arrow_udf") as mock_udf:
        model_output("text", model, batch_size)
    return mock_udf.call_args.args[0]


def test_udf_materializes_only_the_current_inference_batch():
    texts = ["\N{EURO SIGN}" + "word " * (1000 + i % 97) for i in range(4000)]
    batch = pa.array(texts)
    udf_fn = capture_udf_function(make_stub_model(1, lambda text: [len(text)]))
    outputs = []
    assert (
        measure_peak_memory(lambda: outputs.extend(udf_fn([batch, batch])))
        < batch.nbytes / 10
    )
    assert pa.concat_arrays(outputs).to_pylist() == [[len(text)] for text in texts] * 2


def test_texts_are_sorted_by_character_length_before_batching():
    model = mock.Mock(width=1)
    predict = model.load.return_value
    predict.side_effect = lambda texts: [[len(text)] for text in texts]
    (vectors,) = capture_udf_function(model, batch_size=2)(
        [pa.array(["abc", "éé", None, "ab", "", "a"])]
    )
    assert [call.args[0] for call in predict.call_args_list] == [
        ["", ""],
        ["a", "éé"],
        ["ab", "abc"],
    ]
    assert vectors.to_pylist() == [[3], [2], [0], [2], [0], [1]]


@pytest.mark.parametrize("output", [[1.0], [1.0, float("nan")]])
def test_invalid_model_output_fails_the_job(spark, output):
    with pytest.raises(PythonException, match="2 finite numbers"):
        evaluate_expression(
            spark,
            model_output("x", make_stub_model(2, lambda text: output)),
            "string",
            ["a"],
        )


def test_onnx_model_truncates_pads_and_uses_first_token_pooling(spark, tmp_path):
    model = OnnxTransformer(**write_tiny_model(tmp_path, width=1))
    texts_df = spark.createDataFrame(
        [("one",), ("two one two",), ("one " * 600,)], ["text"]
    ).coalesce(1)
    assert [
        row[0] for row in texts_df.select(model_output("text", model)).collect()
    ] == [[1], [5], [512]]
