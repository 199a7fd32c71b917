import numpy as np
import pytest

from cartlore.llm.language import train_language_model
from cartlore.llm.training import calibrate_threshold
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    doc_frame,
    generate_text,
    with_clashing_columns,
)
from tests.support.frames import make_frame


def train_model(spark, rows):
    docs_df = make_frame(spark, "doc_id long, text string, lang string", rows)
    return train_language_model(
        with_clashing_columns(docs_df), max_texts=100, n_steps=300
    )


def predict_languages(spark, model, texts):
    predictions_df = doc_frame(spark, enumerate(texts)).select(
        "doc_id", model.identify()
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    langs = ["ka"] * 2_000 + ["ul"] * 60 + ["zh"] * 6
    rows = [(n, generate_text(n, 60, lang), lang) for n, lang in enumerate(langs)]
    invalid_rows = [
        (-1, None, "xx"),
        (-2, "12 34", "yy"),
        (-3, "no label", None),
        (None, "no id", "zz"),
    ]
    return train_model(spark, rows + invalid_rows + rows[:5])


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    langs = list(SYLLABLES) * 50
    predictions = predict_languages(
        spark, model, [generate_text(-n, 12, lang) for n, lang in enumerate(langs, 1)]
    )
    assert model.languages.tolist() == list(SYLLABLES)
    assert [prediction.lang for prediction in predictions] == langs
    assert np.mean([prediction.rejected for prediction in predictions]) < 0.05


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(1, 100_000, "ka") + " " + generate_text(2, 400_000, "ul").upper()
    )
    assert predict_languages(spark, model, [text])[0].lang == "ul"


def test_rejects_unknown_script(spark, model):
    (prediction,) = predict_languages(
        spark, model, ["αυτό είναι ένα κείμενο σε άλλη γραφή"]
    )
    assert prediction.rejected
    assert prediction.lang in SYLLABLES


def test_only_texts_without_letters_are_undetermined(spark, model):
    non_alpha_texts = [None, "", " \n\t", "12 + 3", "\N{COMBINING ACUTE ACCENT}"]
    assert set(predict_languages(spark, model, non_alpha_texts)) == {("und", 0.0, True)}
    predictions = predict_languages(
        spark,
        model,
        [text for _, text in EDGE_CASE_ROWS if text not in non_alpha_texts],
    )
    assert all(
        prediction.lang in SYLLABLES and 0 < prediction.score <= 1
        for prediction in predictions
    )
    assert predict_languages(spark, model, []) == []


@pytest.mark.parametrize(("rows", "lang"), [([], "und"), ([(1, "word", "en")], "en")])
def test_trains_on_empty_or_single_language_input(spark, rows, lang):
    assert (
        predict_languages(spark, train_model(spark, rows), ["some text"])[0].lang
        == lang
    )


def test_calibrates_threshold_where_precision_drops_below_target():
    scores, n_correct, n_incorrect = np.array(
        [[0.9, 0.7, 0.5, 0.3], [99, 19, 8, 1], [1, 1, 2, 9]]
    )
    thresholds = [
        calibrate_threshold(scores, n_correct, n_incorrect, p)
        for p in (0.999, 0.9, 0.5, 0.01)
    ]
    assert thresholds == pytest.approx([0.95, 0.6, 0.4, 0.15])
