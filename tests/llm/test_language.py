"""Tests for language identification accuracy on held-out sample data and synthetic languages."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.language import build_codewords, train_language_model
from tests.llm.texts import TextGenerator, make_documents_df, read_rows
from tests.support import assert_same_rows


def make_language_generator(language_id: int, seed: int) -> TextGenerator:
    rng = random.Random(language_id)
    return TextGenerator(
        seed, [rng.choice("bdfgklmnprst") + rng.choice("aeiouäö") for _ in range(20)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_language_generator(n % 12, n).prose(60), f"l{n % 12}")
        for n in range(480)
    ]
    return train_language_model(spark.createDataFrame(rows, ["doc_id", "text", "lang"]))


def predict_languages(spark, model, texts: list[str]) -> list:
    return (
        model.predict(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 50])
def test_codewords_meet_minimum_hamming_distance(languages):
    codewords = build_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        ~np.eye(languages, dtype=bool)
    ]
    assert distances.min() >= codewords.shape[1] / 4
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        queries.language_id(spark, sample_dir)
        .filter("held_out")
        .join(documents_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.95


def test_identifies_twelve_languages_despite_inverted_classifiers(spark, model):
    texts = [make_language_generator(n % 12, 1000 + n).prose(30) for n in range(120)]
    signs = np.where(np.arange(len(model.weights)) < 3, -1, 1).astype(np.float32)[
        :, None
    ]
    for candidate in (model, replace(model, weights=model.weights * signs)):
        predictions = predict_languages(spark, candidate, texts)
        assert (
            np.mean([row.lang_pred == f"l{row.doc_id % 12}" for row in predictions])
            >= 0.97
        )


def test_mixed_and_unseen_languages_are_ambiguous(spark, model):
    l1_text = make_language_generator(1, 5).prose(200)
    l2_text = make_language_generator(2, 5).prose(200)
    monolingual, mixed, unseen = predict_languages(
        spark, model, [l1_text, f"{l1_text} {l2_text}", "大雪 " * 50]
    )
    assert (monolingual.ambiguous, mixed.ambiguous, unseen.ambiguous) == (
        False,
        True,
        True,
    )
    assert {mixed.lang_pred, mixed.runner_up} == {"l1", "l2"}


def test_prediction_is_independent_of_adjacent_rows(spark, model):
    documents_df = make_documents_df(
        spark, enumerate(["ka", "lo", "ka", "", "ka"])
    ).coalesce(1)
    assert (
        model.predict(documents_df)
        .filter("doc_id % 2 = 0")
        .select("score")
        .distinct()
        .count()
        == 1
    )


def test_single_language_model_always_predicts_that_language(spark):
    documents_df = make_documents_df(spark, [(1, "never labelled"), (2, "labelled")])
    predictions_df = (
        train_language_model(documents_df)
        .predict(documents_df)
        .select("lang_pred", "score")
    )
    assert_same_rows(predictions_df, [("aa", 1.0)] * 2)


def test_only_texts_without_letters_are_undetermined(spark, data_dir):
    expected = [
        (
            doc_id,
            doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 0,
            not any(map(str.isalpha, text or "")),
            True,
        )
        for doc_id, text in read_rows(data_dir)
    ]
    select_exprs = "doc_id", "held_out", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
    assert_same_rows(
        queries.language_id(spark, data_dir).selectExpr(*select_exprs), expected
    )
