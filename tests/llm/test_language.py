"""Test language identification against a reference naive Bayes classifier on unhashed n-grams."""

import math
import random
from collections import Counter

import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tickerpress.llm import language
from tickerpress.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)

SYLLABLES = {"aa": "ba ko ri su", "bb": "ba ko zé ñu", "cc": "日 本 語 ko"}
RNG = random.Random(1)
TRAINING_ROWS = [
    (n, generate_text(RNG, 30, SYLLABLES[lang]), lang)
    for n, lang in enumerate(["aa", "aa", "bb", "cc"] * 10)
]


def grams(text: str) -> Counter:
    padded = " " + "".join(f"{word} " for word in regex.findall(r"\pL+", text.lower()))
    return Counter(
        padded[i : i + n] for n in (1, 2, 3, 4) for i in range(len(padded) - n + 1)
    )


def predict_naive_bayes(text: str) -> tuple[str, float]:
    counts = {
        lang: sum(
            (
                grams(train_text)
                for _, train_text, label in TRAINING_ROWS
                if label == lang
            ),
            Counter(),
        )
        for lang in SYLLABLES
    }
    vocab = set().union(*counts.values())
    known_grams = {gram: n for gram, n in grams(text).items() if gram in vocab}
    logits = {
        lang: math.log(sum(label == lang for *_, label in TRAINING_ROWS))
        + sum(
            n
            * math.log(
                (lang_counts[gram] + 0.1) / (lang_counts.total() + 0.1 * len(vocab))
            )
            for gram, n in known_grams.items()
        )
        / 4
        for lang, lang_counts in counts.items()
    }
    best_lang = max(logits, key=logits.get)
    posterior = 1 / sum(
        math.exp(logit - logits[best_lang]) for logit in logits.values()
    )
    return best_lang, posterior * sum(known_grams.values()) / grams(text).total()


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [(None, None, "xx"), (100, "123", "yy"), (101, "unlabelled", None)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language, "_MAX_TASK_CELLS", 1)
        return train_language_model(
            add_conflicting_columns(
                documents(spark, TRAINING_ROWS + ignored_rows)
            ).coalesce(2),
            bits=22,
        )


def test_predictions_and_scores_match_naive_bayes(spark, model):
    texts = [
        "b",
        "ko",
        "Bako!",
        "ZÉ ba",
        "語",
        "ba 本 ri",
        "привет",
        generate_text(RNG, 100_000, SYLLABLES["bb"]),
    ]
    assert model.languages == list(SYLLABLES)
    for row in identify_language(
        documents(spark, enumerate(texts)).coalesce(1), model
    ).collect():
        lang, score = predict_naive_bayes(row.text)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-5))


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
        "lang_pred",
    )
    result = identify_language(docs.coalesce(1), model)
    assert (
        result.columns == docs.columns
        and result.count() == 2 * len(EDGE_CASE_TEXTS)
        and conflicting_columns_preserved(result)
    )
    for row in result.collect():
        has_letter = bool(regex.search(r"\pL", row.text or ""))
        assert (row.lang_pred != "und") == has_letter and 0 <= row.score <= has_letter


def test_filter_drops_unknown_scripts_and_preserves_all_columns(spark, model):
    docs = add_conflicting_columns(
        documents(spark, enumerate([TRAINING_ROWS[0][1], "привет мир", "42", None]))
    )
    filtered = filter_by_language_score(docs, model)
    assert (
        filtered.columns == docs.columns
        and [row.doc_id for row in filtered.collect()] == [0]
        and conflicting_columns_preserved(filtered)
    )


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "mm")])
    assert {
        row[-2:]
        for row in identify_language(docs, train_language_model(docs)).collect()
    } == {("mm", 0.5)}


def test_untrained_model_predicts_undetermined_and_only_drops_texts_without_letters(
    spark,
):
    docs = documents(spark, [(1, "words"), (2, "42")])
    untrained = train_language_model(docs)
    assert {row[-2:] for row in identify_language(docs, untrained).collect()} == {
        ("und", 0)
    }
    assert [
        row.doc_id for row in filter_by_language_score(docs, untrained).collect()
    ] == [1]


def test_oversized_model_shrinks_to_match_model_with_fewer_buckets(spark, monkeypatch):
    monkeypatch.setattr(language, "_MAX_MODEL_CELLS", 2 << 8)
    merged, expected = (
        train_language_model(documents(spark, TRAINING_ROWS), bits=bits)
        for bits in (12, 7)
    )
    assert (merged.bits, merged.languages) == (7, list(SYLLABLES))
    assert (merged.log_probabilities == expected.log_probabilities).all()
    assert (merged.log_priors == expected.log_priors).all()


def test_raises_when_size_limit_cannot_fit_two_buckets(spark, monkeypatch):
    monkeypatch.setattr(language, "_MAX_MODEL_CELLS", 5)
    with pytest.raises(ValueError, match="3 languages"):
        train_language_model(documents(spark, TRAINING_ROWS), bits=8)
