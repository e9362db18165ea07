"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-versus-one voting among linear SVMs over hashed character n-grams. An SVM trained on only two
related languages can devote all its weights to the features that distinguish them.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from sunfleet.llm.batches import pack_matrix, apply_text_udf, unpack_matrix
from sunfleet.llm.learning import bounded_sample
from sunfleet.llm.text import HASH_MULTIPLIER, Characters, lower_case_table, mix_hash32

UNDETERMINED = "und"
# ISO 639-1 codes by language family. Unlisted languages are grouped into an "other" family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_HASH_BITS = 12
_N_BUCKETS = 2**_HASH_BITS
_MAX_EPOCHS = 30
_TOLERANCE = 0.05


def hash_char_ngrams(texts: pa.Array) -> np.ndarray:
    """Hash within-word 1- to 3-grams into a texts × buckets matrix of square-rooted relative frequencies.

    Texts with no letters produce all-zero rows.
    """
    characters = Characters.of(texts)
    letters = lower_case_table(digits=False).take(characters.points)
    unigrams = mix_hash32(letters)
    bigrams = mix_hash32(unigrams + np.roll(letters, -1))
    trigrams = (bigrams + np.roll(letters, 1)) * HASH_MULTIPLIER
    # N-grams that are not centered on a letter go to an extra bucket, which is discarded.
    discard_bucket = (letters == 0) * np.uint32(_N_BUCKETS)
    buckets = (
        np.maximum(ngrams >> (32 - _HASH_BITS), discard_bucket)
        for ngrams in (unigrams, bigrams, trigrams)
    )
    counts = characters.count_by_text(_N_BUCKETS + 1, *buckets)[:, :_N_BUCKETS].astype(
        np.float32
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(
    features: np.ndarray,
    positive_idx: np.ndarray,
    negative_idx: np.ndarray,
    cost: float,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008).

    The classes are given as row indices and have equal total weight. There is no intercept, so a text with little
    evidence has a small margin.
    """
    row_idx = np.concatenate([positive_idx, negative_idx])
    class_sizes = [len(positive_idx), len(negative_idx)]
    labels = np.repeat(np.float32([1, -1]), class_sizes)
    diag_penalty = np.repeat(class_sizes, class_sizes) / (cost * len(row_idx))
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(row_idx))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(row_idx)):
            signed_features = labels[i] * features[row_idx[i]]
            # Feature vectors have unit norm, so the second derivative is 1 plus the diagonal penalty.
            step = float(
                max(
                    (1 - signed_features @ weights - diag_penalty[i] * duals[i])
                    / (1 + diag_penalty[i]),
                    -duals[i],
                )
            )
            if step:
                duals[i] += step
                weights += step * signed_features
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


class OneVersusOne(NamedTuple):
    """Multiclass classifier with one SVM per pair of classes. The first class of each pair is the positive class."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, rows: Mapping[str, np.ndarray], cost: float
    ) -> "OneVersusOne":
        classes = sorted(rows)
        svm_weights = [
            fit_svm(features, rows[first], rows[second], cost)
            for first, second in combinations(classes, 2)
        ]
        return cls(classes, np.array(svm_weights, np.float64).reshape(-1, _N_BUCKETS))

    def vote(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and its estimated probability against the closest competing class.

        The class with the most votes wins. Ties are broken by highest minimum margin, then by class name.
        """
        n_classes = len(self.classes)
        row_idx = np.arange(len(features))
        first, second = np.triu_indices(n_classes, 1)
        margins = np.full((len(features), n_classes, n_classes), np.inf)
        margins[:, first, second] = features @ self.weights.T
        margins[:, second, first] = -margins[:, first, second]
        # Under squared hinge loss, the margin estimates 2p - 1, where p is the class probability.
        probabilities = np.clip((1 + margins.min(axis=2)) / 2, 0, 1)
        predicted_idx = (2 * (margins > 0).sum(axis=2) + probabilities).argmax(axis=1)
        return (
            np.array(self.classes, object)[predicted_idx],
            probabilities[row_idx, predicted_idx],
        )


class LanguageModel(NamedTuple):
    """Hierarchical model with a family classifier and one language classifier per family."""

    families: OneVersusOne
    languages: dict[str, OneVersusOne]

    def _predict(self, texts: pa.Array) -> dict:
        features = hash_char_ngrams(texts)
        has_letter = features.any(axis=1)
        family, language = np.full((2, len(texts)), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.languages:
            family[has_letter], score[has_letter] = self.families.vote(
                features[has_letter]
            )
        for family_name, classifier in self.languages.items():
            in_family = has_letter & (family == family_name)
            language[in_family], language_score = classifier.vote(features[in_family])
            score[in_family] *= language_score
        return {
            "lang_pred": language,
            "score": score.round(6),
            "family": family,
            "has_letter": has_letter,
        }

    def _prediction(self, documents: DataFrame) -> Column:
        schema = "lang_pred string, score double, family string, has_letter boolean"
        return apply_text_udf(documents, self._predict, schema)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Classify each row's full `text`, returning `doc_id`, `lang_pred`, `score` (0 to 1) and `family`.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model had no training
        data. Duplicate rows and null ids are preserved. Other columns are ignored, and empty input produces empty
        output.
        """
        predictions = documents.select(
            "doc_id", self._prediction(documents).alias("prediction")
        )
        return predictions.select(
            "doc_id", "prediction.lang_pred", "prediction.score", "prediction.family"
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.3
    ) -> DataFrame:
        """Filter to rows that contain a letter and score at least `min_score`, preserving all columns.

        A probability of 0.5 at both stages scores 0.25. A model with no training data drops only texts with no letters.
        """
        prediction = self._prediction(documents)
        return documents.where(
            prediction["has_letter"]
            & (prediction["score"] >= min_score * bool(self.languages))
        )


def _pack_ngram_features(texts: pa.Array) -> dict:
    return {"slots": pack_matrix(hash_char_ngrams(texts).astype(np.float16))}


def fit_language_model(
    labeled: DataFrame,
    max_rows_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    cost: float = 10.0,
) -> LanguageModel:
    """Train a language identifier on the full `text` of at most `max_rows_per_language` rows per `lang`.

    Rows are sampled by a hash of `doc_id` and text, so ids may be null or duplicated. Rows with no language label or
    no letters are ignored. Each sampled row uses 8 KB of driver memory.
    """
    sample = bounded_sample(
        labeled.select("doc_id", "text", "lang"),
        max_rows_per_language,
        "doc_id, text",
        "lang",
    )
    features_col = apply_text_udf(sample, _pack_ngram_features, "slots binary")[
        "slots"
    ].alias("slots")
    examples = sample.select("lang", "doc_id", features_col).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("slots", "ascending")])
    features = unpack_matrix(examples["slots"], np.float16, _N_BUCKETS)
    languages = examples["lang"].to_numpy()
    has_letter = features.any(axis=1)

    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    rows_by_family = defaultdict(dict)
    for language in sorted(set(languages[has_letter])):
        rows_by_family[family_by_language.get(language, "other")][language] = (
            np.flatnonzero(has_letter & (languages == language))
        )
    pooled_rows = {
        family: np.concatenate(list(members.values()))
        for family, members in rows_by_family.items()
    }
    language_classifiers = {
        family: OneVersusOne.fit(features, members, cost)
        for family, members in rows_by_family.items()
    }
    return LanguageModel(
        OneVersusOne.fit(features, pooled_rows, cost), language_classifiers
    )
