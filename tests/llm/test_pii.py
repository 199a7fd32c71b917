"""All addresses, numbers and credentials in these tests are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlore.llm.pii.boosting import fit_trees
from cartlore.llm.pii.model import train_pii_model
from cartlore.llm.pii.starter import generate_synthetic_annotations
from tests.llm.corpus import EDGE_CASE_ROWS, doc_frame
from tests.support.frames import explain_plan, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@b.c x_y @ . + - ( ) 1 25 256 000 1.2.3.4 +49 4111111111111111 555-0100 é ٣".split(),
    *" \n\N{SHOPPING TROLLEY}",
]
REDACTION_CASES = {
    "Mail ann@mail.example.org, é 10.0.0.1.": "Mail [EMAIL], é [IP].",
    "+1 (555) 555-0100@host.example": "[PHONE]",
    "4111 1111 1111 1111 12/29": "[CARD] 12/29",
    "ann [at] example [dot] org wrote": "[EMAIL] wrote",
    "Please call 030 5550100 today": "Please call [PHONE] today",
    "See invoice 030 5550100 today": "See invoice 030 5550100 today",
    "She was born on 03.04.1985.": "She was born on [BIRTH_DATE].",
    "It was published 03.04.1985.": "It was published 03.04.1985.",
    "use password=00c0ffee00c0ffee12 here": "use password=[SECRET] here",
    "see commit 00c0ffee00c0ffee12 here": "see commit 00c0ffee00c0ffee12 here",
    "SSN 000-12-3456\n": "SSN [ID_NUMBER]\n",
    "Version 2.0, at 12:30:45, from 1990-2005": "Version 2.0, at 12:30:45, from 1990-2005",
}


def is_valid(kind, value):
    digits = [int(char) for char in reversed(value) if char in "0123456789"]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def certain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def evaluate_column(spark, column, texts):
    rows = (
        doc_frame(spark, enumerate(texts))
        .repartition(2)
        .select("doc_id", column)
        .collect()
    )
    return [value for _, value in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_synthetic_annotations(spark))


def test_certain_spans_equal_valid_leftmost_regex_matches(spark, model):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1_500)]
    texts += [
        "a@b.c_d@e.f",
        "0000000000255.1.1.1",
        "99999999999.1.1.1",
        "1.2.3.4.5.6.7.8",
        None,
    ]
    expected = list(map(certain_spans, texts))
    assert {kind for spans in expected for kind, *_ in spans} == set(REFERENCE_PATTERNS)
    assert expected == [
        [
            (span.kind, span.place.start, span.place.end)
            for span in spans
            if span.certain
        ]
        for spans in evaluate_column(spark, model.spans(), texts)
    ]


def test_redacts_ambiguous_spans_by_context_and_preserves_clean_text(spark, model):
    cases = REDACTION_CASES | {text: text for _, text in EDGE_CASE_ROWS}
    assert dict(zip(cases, evaluate_column(spark, model.redacted(), cases))) == cases


def test_error_rates_are_low_on_held_out_sentences(spark, model):
    held_out_df = generate_synthetic_annotations(spark, per_family=30, seed=1)
    confusion_matrix = collect_rows(
        held_out_df.select(F.size("spans") > 0, F.size(model.spans()) > 0).toDF(
            "a", "b"
        )
    )
    assert confusion_matrix[True, False] <= 0.03 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.03 * confusion_matrix[False, False]


def test_redacts_pathological_inputs_in_near_linear_time(spark, model):
    clean_texts = [
        "a" * 500_000 + " @",
        "1" * 200_000,
        "7-" * 100_000,
        "+1" + " " * 200_000,
    ]
    texts = [*clean_texts, "é a@b.example " * 20_000, "a@b" + ".c" * 100_000]
    assert evaluate_column(spark, model.redacted(), texts) == [
        *clean_texts,
        "é [EMAIL] " * 20_000,
        "[EMAIL]",
    ]


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, model):
    plan = explain_plan(
        spark.range(9).selectExpr("string(id) AS text").select(model.redacted())
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_redacts_only_certain_spans_without_annotations(spark):
    redacted_col = train_pii_model(
        generate_synthetic_annotations(spark, per_family=0)
    ).redacted()
    assert evaluate_column(spark, redacted_col, ["a@b.example 000-12-3456"]) == [
        "[EMAIL] 000-12-3456"
    ]
    assert evaluate_column(spark, redacted_col, []) == []


def test_trees_learn_feature_interactions(spark):
    feature_bits = np.arange(16)
    is_positive = (feature_bits & 3 == 3) | (feature_bits & 13 == 4)
    trees = fit_trees(
        feature_bits, 50 * is_positive, 50 * ~is_positive, n_trees=20, depth=3
    )
    scores = [
        row[0]
        for row in spark.range(16).select(trees.probability(F.col("id"))).collect()
    ]
    assert scores == pytest.approx(is_positive.astype(float).tolist(), abs=0.05)
