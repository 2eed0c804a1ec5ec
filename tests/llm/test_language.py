import zlib

import numpy as np
import pytest

from kerbheat.llm.language import (
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)
from kerbheat.llm.queries import language_predictions
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_passed_through,
    make_documents_with_ids,
    make_edge_case_documents,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

EXAMPLES = [
    {"doc_id": n, "text": generate_text(n, 60, lang), "lang": lang}
    for n, lang in enumerate(sorted(SYLLABLES))
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(table(spark, EXAMPLES), ridge=0.1)


def cosine_similarity(left: str, right: str) -> float:
    left, right = (
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in (f" {left.lower()} ", f" {right.lower()} ")
    )
    return len(left & right) / (len(left) * len(right)) ** 0.5


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, model
):
    texts = [
        generate_text(9, 40, "de"),
        generate_text(9, 3, "ru").upper(),
        generate_text(9, 30) + generate_text(9, 9, "de"),
        "a",
    ]
    train_texts = [example["text"] for example in EXAMPLES]
    gram, test_kernel = (
        np.array(
            [
                [cosine_similarity(text, example) for example in train_texts]
                for text in split
            ]
        )
        for split in (train_texts, texts)
    )
    expected_scores = test_kernel @ np.linalg.inv(gram + 0.1 * np.eye(len(train_texts)))
    predictions_df = identify_languages(
        table(spark, make_documents_with_ids(texts)), model
    )
    predictions = sorted(
        collect_rows(predictions_df.select("doc_id", "lang_pred", "score"))
    )
    assert [lang for _, lang, _ in predictions] == [
        model.languages[best] for best in expected_scores.argmax(axis=1)
    ]
    assert [score for *_, score in predictions] == pytest.approx(
        expected_scores.max(axis=1), abs=1e-5
    )


def test_identifies_held_out_documents(spark, medium_dir):
    true_langs = {doc_id: lang for doc_id, _, lang, *_ in read_rows(medium_dir)}
    predictions = collect_rows(language_predictions(spark, medium_dir))
    assert_same_rows(
        [row[:2] for row in predictions],
        [(n, zlib.crc32(str(n).encode()) % 4 == 2) for n in true_langs],
    )
    assert (
        np.mean(
            [
                lang == true_langs[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.98
    )


def test_held_out_labels_do_not_leak_and_edge_cases_get_predictions(spark, tmp_path):
    held_out_ids = [n for n in range(100, 130) if zlib.crc32(str(n).encode()) % 4 == 2]
    docs = make_edge_case_documents() + [
        (n, "qqq zzz", "secret", "a", 7) for n in held_out_ids
    ]
    predictions = collect_rows(
        language_predictions(spark, write_corpus(tmp_path, documents=docs))
    )
    assert len(predictions) == len(docs) and all(
        0 <= score <= 1 and held_out is not None
        for _, held_out, _, score in predictions
    )
    assert {lang for _, _, lang, _ in predictions} <= {"en", "de", "ru", "und"}
    assert sorted(doc_id for doc_id, _, lang, _ in predictions if lang == "und") == [
        5,
        6,
        7,
        8,
        9,
        10,
    ]


def test_long_text_is_not_truncated(spark, model):
    text = "the " * 30_000 + generate_text(1, 500, "ru")
    assert collect_rows(
        identify_languages(table(spark, make_documents_with_ids([text])), model).select(
            "lang_pred"
        )
    ) == [("ru",)]


def test_filter_drops_documents_with_no_identified_language(spark, model):
    unknown_script = "日本語の文章" * 9 + "はひふへほまみむめも"
    docs = with_conflicting_columns(
        table(
            spark,
            make_documents_with_ids(
                [generate_text(7, 50), unknown_script, "1 2", None]
            ),
        )
    )
    filtered_df = filter_identified_languages(docs, model, min_score=0.05)
    assert collect_rows(filtered_df.select("doc_id")) == [(0,)]
    assert_columns_passed_through(filtered_df)
    assert_columns_passed_through(identify_languages(docs, model), "lang_pred", "score")


def test_model_fitted_without_labels_predicts_undetermined(spark, tmp_path):
    docs = table(spark, make_documents_with_ids(["some text", "123"]))
    empty_model = fit_language_model(docs)
    assert set(
        collect_rows(identify_languages(docs, empty_model).select("lang_pred", "score"))
    ) == {("und", 0.0)}
    assert collect_rows(
        filter_identified_languages(docs, empty_model).select("doc_id")
    ) == [(0,)]
    assert language_predictions(spark, write_corpus(tmp_path)).isEmpty()
