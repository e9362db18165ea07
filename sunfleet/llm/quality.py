"""Train a document quality classifier with positive-unlabeled (PU) learning, which needs no negative examples.

Trusted documents are the positives, and unlabeled text is a mixture of positives and negatives. Given the positive
class prior, the negative risk is the risk on the mixture minus the positives' contribution. Clamping this difference
at zero keeps the classifier from overfitting to the trusted documents (Kiryo et al., "Positive-unlabeled learning with
non-negative risk estimator", 2017).
"""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunfleet.llm.batches import (
    TEXT_EXPR,
    list_array_to_matrix,
    map_text_batches,
    matrix_to_list_array,
    apply_text_udf,
    aggregate_array,
)
from sunfleet.llm.learning import bounded_sample, descend, sigmoid
from sunfleet.llm.text import Characters, Words, all_characters, count_pairs, mix_hash32
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize
from sunfleet.workspace import materialize

_CHARACTER_KINDS = (
    "symbol",
    "letter",
    "capital",
    "digit",
    "space",
    "line_feed",
    "stop",
    "exclamation",
    "punctuation",
)
_WORD_FEATURES = (
    "short_words",
    "long_words",
    "top_word",
    "stutter",
    "repeated_words",
    "repeated_phrases",
)
_OOV_FEATURES = ("unknown_words", "unknown_bigrams")
FEATURES = (
    *_CHARACTER_KINDS,
    *_WORD_FEATURES,
    "word_length",
    "log_words",
    *_OOV_FEATURES,
)

_HASH_BITS = 23
# Smooth out-of-vocabulary (OOV) rates with this many extra known words, so short texts do not become outliers.
_OOV_SMOOTHING = 10
# Assume good text has an OOV rate not far above that of trusted text, even if the unlabeled data has no examples to
# learn this from. Beyond _USUAL_NOVELTY scale units above the center, the log odds decrease with the OOV rate at a
# slope of at least _NOVELTY_SLOPE.
_USUAL_NOVELTY, _NOVELTY_SLOPE = 1.3, 80
_WEIGHT_LOWER_BOUNDS = np.array(
    [-np.inf] * (2 * len(FEATURES) + 1) + [1] * len(_OOV_FEATURES)
)
_N_PASSES = 5
_N_STEPS = 400
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4
_BINS_PER_LOGIT = 16


@cache
def _build_character_kind_table() -> np.ndarray:
    characters = all_characters()
    selectors_by_kind = {
        "letter": np.strings.isalpha(characters),
        "capital": np.strings.isupper(characters),
        "digit": np.strings.isdigit(characters),
        "space": np.strings.isspace(characters),
        "line_feed": [ord("\n")],
        "stop": [ord(char) for char in ".。"],
        "exclamation": [ord(char) for char in "!?¡¿！？"],
        "punctuation": [ord(char) for char in ",;:'\"-()«»‘’“”–—、，"],
    }
    kinds = np.zeros(len(characters), np.uint8)
    for kind, selector in selectors_by_kind.items():
        kinds[selector] = _CHARACTER_KINDS.index(kind)
    return kinds


def _hash_ngrams(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (text index, hash slot) arrays for the unigrams and for the bigrams."""
    same_text = words.text[1:] == words.text[:-1]
    bigrams = mix_hash32(mix_hash32(words.term[:-1]) + words.term[1:])[same_text]
    return [
        (words.text, words.term >> (32 - _HASH_BITS)),
        (words.text[1:][same_text], bigrams >> (32 - _HASH_BITS)),
    ]


def _count_document_frequencies(batch: pa.RecordBatch) -> dict:
    text_idx, slots = map(
        np.concatenate,
        zip(*_hash_ngrams(Words.of(Characters.of(batch["text"]))), strict=True),
    )
    unique_slots, n_texts = np.unique(
        count_pairs(slots, text_idx)[0], return_counts=True
    )
    return {"slot": unique_slots.astype(np.int32), "n_texts": n_texts}


class Lexicon(NamedTuple):
    """Hashed unigram and bigram vocabulary built from a sample of trusted texts.

    `holders` stores each hash slot's document frequency, capped at 2. `members` stores the hashes of the sampled texts.
    """

    holders: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, trusted: DataFrame, max_texts: int = 4000) -> "Lexicon":
        """Build a lexicon from the full `text` of at most `max_texts` trusted rows, sampled by `doc_id`."""
        sample = bounded_sample(
            trusted.selectExpr("doc_id", f"{TEXT_EXPR} AS text"), max_texts, "doc_id"
        )
        texts = materialize(sample.select("text").distinct())
        counts = map_text_batches(
            texts, _count_document_frequencies, "slot int, n_texts bigint"
        )
        counts = summarize(
            counts, ["slot"], "tinyint(least(sum(n_texts), 2)) AS n_texts"
        ).toArrow()
        doc_frequencies = np.zeros(2**_HASH_BITS, np.int8)
        doc_frequencies[counts["slot"].to_numpy()] = counts["n_texts"].to_numpy()
        return cls(
            doc_frequencies,
            texts.selectExpr("xxhash64(text)").toArrow().column(0).to_numpy(),
        )

    def novelties(self, words: Words, text_hashes: np.ndarray) -> list[np.ndarray]:
        """Return each text's unigram and bigram OOV rates, excluding its own contribution to the lexicon."""
        is_member = np.isin(text_hashes, self.members)
        n_texts = len(text_hashes)
        return [
            np.bincount(text_idx, self.holders[slots] <= is_member[text_idx], n_texts)
            / (np.bincount(text_idx, minlength=n_texts) + _OOV_SMOOTHING)
            for text_idx, slots in _hash_ngrams(words)
        ]


def text_statistics(
    texts: pa.Array, text_hashes: pa.Array, lexicon: Lexicon
) -> np.ndarray:
    """Compute a feature matrix with one row per text and one column per entry in `FEATURES`.

    The features are language-agnostic and cover character classes, word lengths, repetition and OOV rates.
    """
    characters = Characters.of(texts)
    n_texts = len(texts)
    kind_counts = characters.count_by_text(
        len(_CHARACTER_KINDS), _build_character_kind_table().take(characters.points)
    )
    words = Words.of(characters)
    word_lengths = words.end - words.start
    n_words = np.bincount(words.text, minlength=n_texts)

    def average_per_word(text_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, n_texts) / np.maximum(n_words, 1)

    term_text_idx, _, term_counts = count_pairs(words.text, words.term)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, term_text_idx, term_counts - 1)
    trigrams = (
        mix_hash32(mix_hash32(words.term[:-2]) + words.term[1:-1]) + words.term[2:]
    )
    same_text = words.text[:-2] == words.text[2:]
    trigram_text_idx, _, trigram_counts = count_pairs(
        words.text[2:][same_text], trigrams[same_text]
    )
    return np.column_stack(
        [
            kind_counts / kind_counts.sum(axis=1, keepdims=True),
            average_per_word(words.text, word_lengths <= 3),
            average_per_word(words.text, word_lengths >= 20),
            max_repeats / np.maximum(n_words, 1),
            average_per_word(
                words.text[1:], (np.diff(words.term) == 0) & (np.diff(words.text) == 0)
            ),
            average_per_word(term_text_idx, term_counts - 1),
            average_per_word(trigram_text_idx, trigram_counts - 1),
            np.log1p(average_per_word(words.text, word_lengths)),
            np.log1p(n_words),
            *lexicon.novelties(words, text_hashes.to_numpy()),
        ]
    ).astype(np.float32)


def extract_quality_features(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's `doc_id` and the `features` computed from its full `text`."""
    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(lexicon)

    def compute_features(texts: pa.Array, text_hashes: pa.Array) -> dict:
        return {
            "all": matrix_to_list_array(
                text_statistics(texts, text_hashes, broadcast_lexicon.value)
            )
        }

    feature_struct = apply_text_udf(
        documents, compute_features, "all array<float>", f"xxhash64({TEXT_EXPR})"
    )
    return documents.select("doc_id", feature_struct["all"].alias("features"))


class QualityModel(NamedTuple):
    """Linear model over each feature's deviation above and below trusted text. `prior` is the positive class prior."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    @property
    def _usual_limits(self) -> np.ndarray:
        return self.center + _USUAL_NOVELTY * self.scale

    def design(self, features: np.ndarray) -> np.ndarray:
        deviations = np.arcsinh((features - self.center) / self.scale)
        oov_penalties = (
            _NOVELTY_SLOPE
            * np.minimum(self._usual_limits - features, 0)[:, -len(_OOV_FEATURES) :]
        )
        return np.column_stack(
            [deviations, np.abs(deviations), np.ones(len(features)), oov_penalties]
        )

    @property
    def logit(self) -> str:
        """SQL expression for the log odds that a row is high quality, given its `features`."""
        deviations = [
            f"asinh((features[{index}] - {center!r}D) / {scale!r}D)"
            for index, (center, scale) in enumerate(
                zip(self.center.tolist(), self.scale.tolist(), strict=True)
            )
        ]
        limits = list(enumerate(self._usual_limits.tolist()))[-len(_OOV_FEATURES) :]
        oov_penalties = (
            f"{_NOVELTY_SLOPE} * least({limit!r}D - features[{index}], 0)"
            for index, limit in limits
        )
        terms = [
            *deviations,
            *(f"abs({deviation})" for deviation in deviations),
            "1",
            *oov_penalties,
        ]
        return " + ".join(
            f"{weight!r}D * {term}"
            for weight, term in zip(self.weights.tolist(), terms, strict=True)
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return `doc_id` and `score` for the output of `extract_quality_features`. Texts with no words score 0."""
        has_words = f"features[{FEATURES.index('log_words')}] > 0"
        return features_df.selectExpr(
            "doc_id", f"if({has_words}, 1 / (1 + exp(-({self.logit}))), 0) AS score"
        )


def _fit_trusted_classifier(trusted: np.ndarray, unlabeled: np.ndarray) -> np.ndarray:
    """Fit a trusted-vs-unlabeled logistic regression, which ranks text by quality without needing the class prior."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        trusted_term = sigmoid(-trusted @ weights) @ trusted
        unlabeled_term = sigmoid(unlabeled @ weights) @ unlabeled
        return (
            unlabeled_term / len(unlabeled)
            - trusted_term / len(trusted)
            + 10 * weights / len(trusted)
        )

    return descend(
        compute_gradient, np.zeros(trusted.shape[1]), _N_STEPS, _LEARNING_RATE
    )


def estimate_prior(trusted_counts: np.ndarray, unlabeled_counts: np.ndarray) -> float:
    """Estimate the positive class prior from trusted and unlabeled score histograms, ordered by descending score.

    Above a cutoff that only positives reach, the fraction of unlabeled rows equals the prior times the fraction of
    trusted rows. The cutoff with the lowest upper confidence bound on that ratio is used (Garg et al., "Mixture
    proportion estimation and PU learning", 2021).
    """
    n_trusted = trusted_counts.sum()
    n_unlabeled = unlabeled_counts.sum()
    trusted_tail = np.cumsum(trusted_counts) / n_trusted
    unlabeled_tail = np.cumsum(unlabeled_counts) / n_unlabeled
    error_margin = n_trusted**-0.5 + n_unlabeled**-0.5
    best_bin = np.argmax(trusted_tail / (unlabeled_tail + error_margin))
    return float(min(unlabeled_tail[best_bin] / trusted_tail[best_bin], 1))


def _loss_terms(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the total logistic loss and its derivatives, treating every row as a negative example.

    Row 0 of the result repeats the loss, row 1 is the gradient, and the remaining rows are the Hessian.
    """
    logits = design @ weights
    hessian = design.T * sigmoid(logits) * sigmoid(-logits) @ design
    return np.vstack(
        [
            np.full(len(weights), np.logaddexp(0, logits).sum()),
            sigmoid(logits) @ design,
            hessian,
        ]
    )


class NonNegativeRisk(NamedTuple):
    """Non-negative PU risk with logistic loss and weight decay.

    ``prior * R_pos(trusted) + max(0, R_neg(unlabeled) - prior * R_neg(trusted))``
    """

    trusted: np.ndarray
    prior: float

    def value(self, weights: np.ndarray, unlabeled_loss: float) -> float:
        logits = self.trusted @ weights
        negative_risk = max(
            unlabeled_loss - self.prior * np.logaddexp(0, logits).mean(), 0
        )
        return (
            self.prior * np.logaddexp(0, -logits).mean()
            + negative_risk
            + _WEIGHT_DECAY * weights @ weights / 2
        )

    def slope(
        self, weights: np.ndarray, unlabeled_loss: float, unlabeled_gradient: np.ndarray
    ) -> np.ndarray:
        logits = self.trusted @ weights
        sample_weight = self.prior / len(self.trusted)
        gradient = (
            _WEIGHT_DECAY * weights - sample_weight * sigmoid(-logits) @ self.trusted
        )
        if unlabeled_loss > sample_weight * np.logaddexp(0, logits).sum():
            gradient += (
                unlabeled_gradient - sample_weight * sigmoid(logits) @ self.trusted
            )
        return gradient

    def _step(
        self,
        sample: np.ndarray,
        initial_weights: np.ndarray,
        full_terms: np.ndarray,
        learning_rate: float,
    ) -> np.ndarray:
        """Minimize the risk using a surrogate unlabeled loss: the loss on `sample`, corrected to fit `full_terms`."""
        (loss_diff, *_), gradient_diff, *hessian_diff = full_terms - _loss_terms(
            sample, initial_weights
        ) / len(sample)
        eigenvalues, eigenvectors = np.linalg.eigh(hessian_diff)
        hessian_correction = eigenvectors * np.abs(eigenvalues) @ eigenvectors.T

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            logits = sample @ weights
            delta = weights - initial_weights
            loss = (
                np.logaddexp(0, logits).mean()
                + loss_diff
                + (gradient_diff + hessian_correction @ delta / 2) @ delta
            )
            return self.slope(
                weights,
                loss,
                sigmoid(logits) @ sample / len(sample)
                + gradient_diff
                + hessian_correction @ delta,
            )

        return descend(
            compute_gradient,
            initial_weights,
            _N_STEPS,
            learning_rate,
            _WEIGHT_LOWER_BOUNDS,
        )

    def minimize(
        self,
        compute_full_terms: Callable,
        sample: np.ndarray,
        initial_weights: np.ndarray,
    ) -> np.ndarray:
        """Return the weights that minimize the risk. `compute_full_terms` averages `_loss_terms` over all rows.

        The sample is used only to propose candidate weights (Shamir, Srebro and Zhang, 2014). Each candidate is
        evaluated on the full dataset, so the search can converge only at a minimum of the full risk.
        """
        weights = self._step(
            sample,
            initial_weights,
            _loss_terms(sample, initial_weights) / len(sample),
            _LEARNING_RATE,
        )
        full_terms = compute_full_terms(weights)
        learning_rate = _LEARNING_RATE / 4
        for _ in range(_N_PASSES - 1):
            candidate_terms = compute_full_terms(
                candidate := self._step(sample, weights, full_terms, learning_rate)
            )
            if self.value(candidate, candidate_terms[0, 0]) < self.value(
                weights, full_terms[0, 0]
            ):
                weights, full_terms = candidate, candidate_terms
            else:
                learning_rate /= 8
        return weights


def fit_quality_model(
    features_df: DataFrame, max_training_rows: int = 20_000
) -> QualityModel:
    """Fit a model on rows with `features` and an `is_trusted` flag. The unlabeled set includes the trusted rows.

    At most `max_training_rows` trusted rows are used for training. Every unlabeled row contributes to the prior and
    the risk. If there are no trusted rows, the model scores every text with at least one word as 0.5.
    """

    def sample_features(df: DataFrame) -> np.ndarray:
        sample = (
            bounded_sample(df, max_training_rows, "doc_id, features")
            .select("features")
            .toArrow()
        )
        features = list_array_to_matrix(sample["features"], len(FEATURES)).astype(
            np.float64
        )
        return features[np.lexsort(features.T)]

    trusted = sample_features(features_df.where("is_trusted"))
    if not len(trusted):
        return QualityModel(
            np.zeros(len(FEATURES)),
            np.ones(len(FEATURES)),
            np.zeros(len(_WEIGHT_LOWER_BOUNDS)),
            0.5,
        )
    model = QualityModel(
        np.median(trusted, axis=0), 3 * trusted.std(axis=0) + 0.03, np.empty(0), 0.5
    )
    trusted = model.design(trusted)
    unlabeled = model.design(sample_features(features_df))

    ranking_model = model._replace(weights=_fit_trusted_classifier(trusted, unlabeled))
    bin_expr = f"floor({_BINS_PER_LOGIT} * ({ranking_model.logit})) AS grade"
    counts = summarize(
        features_df,
        [bin_expr],
        "count_if(is_trusted) AS n_trusted",
        "count(*) AS n_rows",
    ).collect()
    prior = estimate_prior(*np.array(sorted(counts, reverse=True)).T[1:])

    def compute_full_terms(weights: np.ndarray) -> np.ndarray:
        def accumulate(batch: pa.RecordBatch, total: np.ndarray) -> None:
            total += _loss_terms(
                model.design(list_array_to_matrix(batch["features"], len(FEATURES))),
                weights,
            )

        total = aggregate_array(
            features_df.select("features"), accumulate, len(weights) + 2, len(weights)
        )
        # Round off floating-point differences from summation order, which gradient descent would otherwise amplify.
        return (total / sum(row.n_rows for row in counts)).round(9)

    # Shrink the prior: an overestimate admits a matching share of bad text, while an underestimate only lowers confidence.
    risk = NonNegativeRisk(trusted, prior / (1 + len(trusted) ** -0.5))
    return model._replace(
        weights=risk.minimize(compute_full_terms, unlabeled, ranking_model.weights),
        prior=prior,
    )


def score_document_quality(
    documents: DataFrame, trusted: DataFrame, max_training_rows: int = 20_000
) -> DataFrame:
    """Score documents (`doc_id`, `text`) from 0 to 1, using the `doc_id` values in `trusted` as positive examples.

    Texts are never truncated, and a row's score depends only on its text. Texts that are null or have no words score 0.
    Duplicate rows and null IDs are scored like any other row, but a null ID is never trusted. Other columns are
    ignored. Empty input produces empty output.
    """
    trusted_ids = Lookup.of(
        trusted.select("doc_id").distinct().selectExpr("doc_id", "true AS known")
    )
    lexicon = Lexicon.of(
        trusted_ids.attach(documents.select("doc_id", "text"), ["doc_id"], "left_semi")
    )
    flagged = extract_quality_features(documents, lexicon).join(
        trusted_ids.hinted, "doc_id", "left"
    )
    features_df = materialize(
        flagged.selectExpr("doc_id", "features", "known IS NOT NULL AS is_trusted")
    )
    return fit_quality_model(features_df, max_training_rows).score(features_df)
