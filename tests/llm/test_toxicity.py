"""The insults and target groups in these tests are synthetic."""

import random

import pytest

from cartlore.llm.toxicity import train_toxicity_model
from cartlore.llm.training import sample_labelled_documents
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    doc_frame,
    generate_text,
)
from tests.support.frames import make_frame, explain_plan, collect_rows

INSULTS = ["vile", "rotten", "dim"]
PRAISE = ["kind", "clever", "fine"]
GROUPS = ["martians", "elves", "gnomes"]
THINGS = ["printers", "roads", "cakes"]


def label_frame(spark, labels):
    return make_frame(spark, "doc_id long, toxic int", labels)


def predict_scores(spark, model, texts):
    scored_df = doc_frame(spark, enumerate(texts)).select("doc_id", model.score())
    return [score for _, score in sorted(scored_df.collect())]


def held_out_accuracy(spark, texts, labels):
    n_train = 3 * len(texts) // 4
    train_labels_df = label_frame(spark, enumerate(labels[:n_train]))
    model = train_toxicity_model(doc_frame(spark, enumerate(texts)), train_labels_df)
    scores = predict_scores(spark, model, texts[n_train:])
    n_correct = sum(
        (score >= 0.3) == label for score, label in zip(scores, labels[n_train:])
    )
    return model, n_correct / len(scores)


@pytest.fixture(scope="module")
def insult_model(spark):
    labels = [int(n % 8 == 0) for n in range(800)]
    texts = [
        f"{generate_text(n, 80)} {INSULTS[n % 3] * is_toxic}"
        for n, is_toxic in enumerate(labels)
    ]
    return held_out_accuracy(spark, texts, labels)


def test_detects_single_insult_at_end_of_long_text(spark, insult_model):
    model, accuracy = insult_model
    assert accuracy >= 0.99
    clean_score, toxic_score = predict_scores(
        spark, model, [LONG_TEXT, LONG_TEXT + "ROTTEN!"]
    )
    assert clean_score < 0.3 <= toxic_score


def test_learns_word_pairs_when_unigrams_are_uninformative(spark):
    rng, texts, labels = random.Random(1), [], []
    for n in range(800):
        is_insult = rng.random() < 0.5
        is_group = rng.random() < 0.5
        pair = map(
            rng.choice,
            (INSULTS if is_insult else PRAISE, GROUPS if is_group else THINGS),
        )
        texts.append(" ".join([*pair, generate_text(n, 3)]))
        labels.append(int(is_insult == is_group))
    assert held_out_accuracy(spark, texts, labels)[1] >= 0.95


def test_learns_pairs_of_infrequent_words_in_full_length_texts(spark):
    rng, texts, labels = random.Random(1), [], []
    for _ in range(2400):
        is_insult = rng.random() < 0.5
        is_group = rng.random() < 0.5
        pair = map(
            rng.choice,
            (INSULTS if is_insult else PRAISE, GROUPS if is_group else THINGS),
        )
        # Hundreds of filler words have a higher document frequency than any word in a pair.
        filler = (f"w{word_id}" for word_id in rng.sample(range(600), 250))
        texts.append(" ".join([*pair, *filler]))
        labels.append(int(is_insult == is_group))
    assert held_out_accuracy(spark, texts, labels)[1] >= 0.95


def test_learns_rare_insult_from_three_examples(spark):
    insults = [*INSULTS * 15, *["blorf"] * 3]
    texts = [
        f"{generate_text(n, 80)} {word}" for n, word in enumerate(insults + [""] * 352)
    ]
    labels_df = label_frame(
        spark, [(n, int(n < len(insults))) for n in range(len(texts))]
    )
    model = train_toxicity_model(doc_frame(spark, enumerate(texts)), labels_df)
    held_out_texts = [generate_text(n, 80) for n in range(1000, 1020)]
    assert max(predict_scores(spark, model, held_out_texts)) < 0.3
    assert (
        min(predict_scores(spark, model, [f"{text} blorf" for text in held_out_texts]))
        >= 0.3
    )


def test_drop_toxic_preserves_edge_case_rows_and_columns_without_shuffle(
    spark, insult_model
):
    filtered_df = insult_model[0].drop_toxic(
        doc_frame(spark, [*EDGE_CASE_ROWS, (1, "vile, dim")]), 0.3
    )
    assert filtered_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert "Exchange" not in explain_plan(filtered_df)
    assert sorted(
        collect_rows(filtered_df, "doc_id", "text").elements(), key=str
    ) == sorted(EDGE_CASE_ROWS, key=str)


@pytest.mark.parametrize(
    "labels",
    [[], [(9001, 0), (9004, 0), (9004, 0), (None, 1), (9005, None)]],
    ids=["none", "odd"],
)
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    model = train_toxicity_model(
        doc_frame(spark, EDGE_CASE_ROWS), label_frame(spark, labels)
    )
    assert all(
        0 < score < 0.3 for score in predict_scores(spark, model, ["vile", "", None])
    )


def test_sample_respects_limits_regardless_of_partitioning(spark):
    rows = [(n, LONG_TEXT + str(n) if n % 50 == 0 else f"{n:010}") for n in range(150)]
    labels_df = make_frame(
        spark, "doc_id long, label int", [(n, n % 2) for n in range(150)]
    )
    first, second = (
        collect_rows(
            sample_labelled_documents(
                doc_frame(spark, input_rows), labels_df, max_texts=140, max_bytes=1_005
            )
        )
        for input_rows in (rows, rows[::-1] + rows[1:40])
    )
    assert first == second
    assert first.total() == 100
