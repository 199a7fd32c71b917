"""Language identification from the mean embedding of a text's hashed subwords.

The model is trained with stochastic gradient descent on passages from a bounded sample. A holdout
set is used to calibrate its confidence scores and choose the rejection threshold. The model is then
serialized with the tasks, which score full texts within each partition, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlore.kernels.lists import factorize, positions_within_group, whole
from cartlore.llm.columns import make_chunked_udf, sanitize_text
from cartlore.llm.kernels.subwords import BUCKET_BITS, PassageSampler, SubwordClassifier
from cartlore.llm.training import calibrate_threshold, sample_labelled_documents

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Every Nth sampled text is held out for calibration.
HOLDOUT_MODULUS = 5
CALIBRATION_PASSAGES = 4000


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier with its language labels and rejection threshold."""

    classifier: SubwordClassifier
    languages: pa.Array
    min_score: float

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely ``lang``, its probability ``score``, and ``rejected``.

        Null texts and texts without letters are ``UNDETERMINED`` with a score of 0, as is every
        text if the model has no languages. Ties go to the language that sorts first by name.
        """
        classifier = self.classifier
        languages = self.languages
        min_score = self.min_score
        if not len(languages):
            return F.expr(
                f"struct('{UNDETERMINED}' AS lang, 0D AS score, true AS rejected)"
            )

        def identify(texts: pa.Array) -> pa.Array:
            probabilities = classifier.predict(texts)
            has_letter = pc.match_substring_regex(texts, LETTER)
            lang = pc.if_else(
                has_letter, languages.take(probabilities.argmax(1)), UNDETERMINED
            )
            score = pc.if_else(has_letter, probabilities.max(axis=1), 0.0)
            columns = [lang, score, pc.less(score, min_score)]
            return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])

        return make_chunked_udf(
            identify, "lang string, score double, rejected boolean"
        )(sanitize_text(text))


def train_language_model(
    docs: DataFrame,
    max_texts: int = 8_000,
    max_bytes: int = 16 << 20,
    n_dimensions: int = 16,
    n_steps: int = 1_000,
    precision: float = 0.9,
) -> LanguageModel:
    """Train a model on ``[doc_id, text, lang]``, skipping rows with nulls or without letters.

    Training uses a sample balanced across languages and capped at ``max_texts`` texts and
    ``max_bytes``. Predictions are rejected below the confidence threshold that achieves
    ``precision`` on holdout passages.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = sample_labelled_documents(
        docs, labels, max_texts, max_bytes, balanced=True
    )
    sample = sample.filter(F.col("text").rlike(LETTER)).withColumn(
        "lot", F.xxhash64("text")
    )
    sample = sample.toArrow().sort_by([("label", "ascending"), ("lot", "ascending")])
    texts, (languages, label_ids) = whole(sample["text"]), factorize(
        whole(sample["label"])
    )
    classifier = SubwordClassifier(
        embeddings=np.zeros((n_dimensions, 1 << BUCKET_BITS), np.float32),
        output=np.random.default_rng(0).normal(0, 0.25, (n_dimensions, len(languages))),
    )
    if not len(languages):
        return LanguageModel(classifier, languages, 1.0)
    is_train = positions_within_group(label_ids) % HOLDOUT_MODULUS < HOLDOUT_MODULUS - 1
    is_holdout = is_train if is_train.all() else ~is_train
    classifier.fit(
        PassageSampler(texts.filter(is_train), label_ids[is_train]), n_steps, rate=1.0
    )
    holdout_sampler = PassageSampler(texts.filter(is_holdout), label_ids[is_holdout])
    scores, is_correct = classifier.calibrate(holdout_sampler, CALIBRATION_PASSAGES)
    min_score = calibrate_threshold(
        scores, is_correct, ~is_correct, precision, floor=1 / len(languages)
    )
    return LanguageModel(classifier.folded(), languages, min_score)
