"""Tests for language identification on held-out texts in synthetic languages."""

from itertools import permutations

import numpy as np
import pytest

from ledgerloom.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    SYLLABLES,
    collect_multiset,
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TO_GREEK = str.maketrans("kaiutmnr", "καιυτμνρ")
TO_CYRILLIC = str.maketrans("kaiutmnr", "каиутмнр")


@pytest.fixture(scope="module")
def labelled(spark):
    examples = [
        (generate_text(n, 80, language), language)
        for n in range(40)
        for language in SYLLABLES
    ]
    examples += [(generate_text(n, 80).translate(TO_GREEK), "ka") for n in range(20)]
    examples += [
        (generate_text(99, 80, "sz"), "öl"),
        (None, "ka"),
        ("123", "none"),
        ("no label", None),
    ]
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    return with_conflicting_columns(
        create_df(spark, LABELLED_SCHEMA, [*rows, rows[0], (None, "a", "x")])
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_identifies_held_out_texts_of_varying_length(spark, model):
    cases = [
        (language, n_words)
        for language in SYLLABLES
        for n_words in (3, 20, 300, 100_000)
    ]
    rows = [
        (n, generate_text(1000 + n, size, language))
        for n, (language, size) in enumerate(cases)
    ]
    predictions = (
        identify_languages(create_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [language for language, _ in cases]
    assert all(0 < row.score <= 1 and not row.rejected for row in predictions)


def test_each_script_of_a_language_has_its_own_centroid(model):
    assert set(model.languages) == set(SYLLABLES)
    for text in (generate_text(500, 300), generate_text(500, 300).translate(TO_GREEK)):
        language, score, _ = model.predict(text, tolerance=0.6)
        assert language == "ka" and score > 0.95


def test_prediction_uses_end_of_long_text(model):
    assert (
        model.predict("ka " * 20_000 + generate_text(1, 50_000, "sz"), tolerance=0.6)[0]
        == "sz"
    )


@pytest.mark.parametrize("opening, rest", list(permutations(SYLLABLES, 2)))
def test_predicts_majority_language_for_long_mixed_text(model, opening, rest):
    text = f"{generate_text(1, 12_000, opening)} {generate_text(2, 36_000, rest)}"
    assert model.predict(text, tolerance=0.6)[0] == rest


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    unknown_texts = [
        generate_text(7, 60).translate(TO_CYRILLIC),
        "fox hop oxo flop pooh hoof off loop fool " * 9,
    ]
    rows = list(
        enumerate([*unknown_texts, None, "", "12 + 3 = 15 😀", generate_text(8, 60)])
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, rows[-1], (None, "kaki")]), "rejected"
    )
    predictions = {row.doc_id: row for row in identify_languages(docs, model).collect()}
    assert all(
        predictions[n].rejected and predictions[n].lang_pred in SYLLABLES
        for n in (0, 1)
    )
    assert {tuple(predictions[n])[1:] for n in (2, 3, 4)} == {("und", 0.0, True)}
    filtered_df = drop_unidentified(docs, model)
    assert collect_multiset(filtered_df, "doc_id", "rejected") == {
        (5, "extra"): 2,
        (None, "extra"): 1,
    }


def test_small_sample_includes_rare_language_regardless_of_partitioning(spark):
    rows = [(n, generate_text(n, 20), "ka") for n in range(2000)]
    docs = create_df(
        spark,
        LABELLED_SCHEMA,
        rows + [(-n, generate_text(n, 20, "sz"), "sz") for n in range(1, 6)],
    )
    first_model, second_model = (
        train_language_model(docs.repartition(n), max_examples=20) for n in (1, 5)
    )
    assert set(first_model.languages) == {"ka", "sz"}
    assert np.array_equal(first_model.centroids, second_model.centroids)


def test_empty_training_set_yields_undetermined_language(spark):
    model = train_language_model(create_df(spark, LABELLED_SCHEMA, []))
    result = identify_languages(
        create_documents_df(spark, [(1, "words"), (2, None)]), model
    )
    assert sorted(collect_multiset(result)) == [
        (1, "und", 0.0, False),
        (2, "und", 0.0, True),
    ]
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
