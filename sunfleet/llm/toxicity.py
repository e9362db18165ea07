"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its terms, and noisy-OR aggregates the scores into a document score
(Maron and Lozano-Pérez, 1998). Training needs only document-level labels, while the sentence scores locate the
toxic spans. A sentence with no vocabulary terms scores exactly 0, so length alone does not raise a document's score.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sunfleet.llm.batches import (
    TEXT_EXPR,
    to_list_array,
    map_text_batches,
    lengths_to_offsets,
    apply_text_udf,
)
from sunfleet.llm.learning import bounded_sample, descend, sigmoid
from sunfleet.llm.text import Characters, Words, count_pairs
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize
from sunfleet.workspace import materialize

_SENTENCE_ENDS = [ord(mark) for mark in "\n.!?。！？"]
# Word prefixes are also features, so that the inflected forms of a toxic word are learned together.
_STEM_LENGTHS = (5, 7)
# Minimum z-score of a term's frequency in toxic documents for it to enter the vocabulary.
_MIN_EVIDENCE = 3.0
# Purity measures how specific a term is to toxic documents, smoothed toward the base rate with this pseudocount.
# In a large sample even common words reach a high z-score, but their purity stays low.
_SHRINKAGE = 8
_MIN_PURITY = 0.15
# A term's prior weight is 0 at `_NEUTRAL_PURITY` and `_CONVICTING_WEIGHT` at a purity of 1.
_NEUTRAL_PURITY, _CONVICTING_WEIGHT = 0.3, 9.0
_PRIOR_STRENGTH = 0.1
_BIAS = -8.0
_N_STEPS = 300
_LEARNING_RATE = 0.3


def _hash_terms(characters: Characters, words: Words) -> tuple[np.ndarray, ...]:
    """Return the word index and term hash of every word and stem."""
    stems = (words.stems(characters, length) for length in _STEM_LENGTHS)
    return tuple(
        map(
            np.concatenate,
            zip((np.arange(len(words.term)), words.term), *stems, strict=True),
        )
    )


class Sentences(NamedTuple):
    """The text index, code point range and vocabulary matches of each sentence that contains a word."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hit_sentence: np.ndarray
    hit_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> "Sentences":
        """Split texts into sentences, each spanning its first to last word. Matches are deduplicated per sentence."""
        characters = Characters.of(texts)
        words = Words.of(characters)
        delimiters = np.flatnonzero(
            np.isin(characters.points, _SENTENCE_ENDS, kind="sort")
        )
        bounds = np.unique(np.searchsorted(words.start, np.append(0, delimiters)))
        first, last = bounds[:-1], bounds[1:] - 1
        word_idx, term = _hash_terms(characters, words)
        vocab_idx = (
            pc.index_in(term, pa.array(vocabulary, pa.uint32()))
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(vocab_idx >= 0)
        hit_sentence, hit_word, _ = count_pairs(
            np.searchsorted(last, word_idx[hits]), vocab_idx[hits]
        )
        offset = characters.offsets[words.text[first]]
        return cls(
            words.text[first],
            words.start[first] - offset,
            words.end[last] - offset,
            hit_sentence,
            hit_word,
        )


class ToxicityModel(NamedTuple):
    """A vocabulary of term hashes and each term's contribution to a sentence's log odds of being toxic."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def _predict(self, texts: pa.Array, min_sentence_score: float) -> dict:
        sentences = Sentences.of(texts, self.vocabulary)
        weight = np.bincount(
            sentences.hit_sentence,
            self.weights[sentences.hit_word],
            len(sentences.text),
        )
        logits = np.where(weight > 0, _BIAS + weight, -np.inf)
        scores = sigmoid(logits)
        flagged = np.flatnonzero(scores >= min_sentence_score)
        spans = pa.StructArray.from_arrays(
            [sentences.start[flagged], sentences.end[flagged], scores[flagged]],
            ["start", "end", "score"],
        )
        return {
            "score": 0.0
            - np.expm1(
                -np.bincount(sentences.text, np.logaddexp(0, logits), len(texts))
            ),
            "offending": to_list_array(
                spans, np.bincount(sentences.text[flagged], minlength=len(texts))
            ),
        }

    def score(self, documents: DataFrame, min_sentence_score: float = 0.5) -> DataFrame:
        """Return each row's `doc_id`, the toxicity `score` of its `text` from 0 to 1, and its `offending` sentences.

        Offending sentences have a `score` of at least `min_sentence_score`, and a `start` and exclusive `end` in code
        points. Text that is null or contains no words scores 0. Duplicate rows and null ids are scored like any other
        row. Other columns are ignored, and empty input produces empty output.
        """
        schema = "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
        prediction = apply_text_udf(
            documents,
            partial(self._predict, min_sentence_score=min_sentence_score),
            schema,
        )
        return documents.select("doc_id", prediction.alias("prediction")).select(
            "doc_id", "prediction.*"
        )


def _count_term_documents(batch: pa.RecordBatch) -> dict:
    characters = Characters.of(batch["text"])
    words = Words.of(characters)
    word_idx, term = _hash_terms(characters, words)
    term, text_idx, _ = count_pairs(term, words.text[word_idx])
    term, toxic, n_documents = count_pairs(term, batch["toxic"].to_numpy()[text_idx])
    return {"term": term, "n_toxic": n_documents * toxic, "n_documents": n_documents}


def _find_toxic_terms(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms that are significantly more frequent in toxic documents, and the purity of each."""
    rate = sample.selectExpr("coalesce(avg(toxic), 0)").first()[0]
    counts = map_text_batches(
        sample, _count_term_documents, "term bigint, n_toxic bigint, n_documents bigint"
    )
    excess = f"sum(n_toxic) - sum(n_documents) * {rate}D"
    variance = f"sum(n_documents) * {rate * (1 - rate)}D"
    terms = summarize(
        counts,
        ["term"],
        f"try_divide({excess}, sqrt({variance})) AS evidence",
        f"try_divide({excess}, {1 - rate}D * (sum(n_documents) + {_SHRINKAGE})) AS purity",
    ).where(f"evidence >= {_MIN_EVIDENCE} AND purity >= {_MIN_PURITY}")
    ranked_terms = terms.orderBy(terms["evidence"].desc(), "term").toArrow()
    return ranked_terms["term"].to_numpy(), ranked_terms["purity"].to_numpy()


def _build_bags(batch: pa.RecordBatch, vocabulary: np.ndarray) -> dict:
    sentences = Sentences.of(batch["text"], vocabulary)
    n_sentences = np.bincount(sentences.text, minlength=len(batch))
    hit_text = sentences.text[sentences.hit_sentence]
    n_hits = np.bincount(hit_text, minlength=len(batch))
    return {
        "text_hash": batch["text_hash"],
        "toxic": batch["toxic"],
        "hit_sentence": to_list_array(
            sentences.hit_sentence - lengths_to_offsets(n_sentences)[hit_text], n_hits
        ),
        "hit_word": to_list_array(sentences.hit_word, n_hits),
    }


def fit_noisy_or(bags: pa.Table, purity: np.ndarray, clean_weight: float) -> np.ndarray:
    """Fit term weights by regularized maximum likelihood, weighting each clean document by `clean_weight`.

    Weights are non-negative, so one term cannot offset another. Each is regularized toward a prior based on the term's
    purity; otherwise a toxic term that always co-occurs with others would never be learned. A leak parameter, shared
    by all documents, accounts for toxic labels that no term explains.
    """
    toxic = bags["toxic"].to_numpy()
    hit_word = pc.list_flatten(bags["hit_word"]).to_numpy()
    hit_bag = pc.list_parent_indices(bags["hit_word"]).to_numpy()
    keys = (hit_bag << 32) + pc.list_flatten(bags["hit_sentence"]).to_numpy()
    keys, hit_sentence = np.unique(keys, return_inverse=True)
    bag_idx = keys >> 32
    prior_mean = _CONVICTING_WEIGHT * (purity - _NEUTRAL_PURITY) / (1 - _NEUTRAL_PURITY)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[:-1]
        leak = np.exp(parameters[-1])
        logits = _BIAS + np.bincount(hit_sentence, weights[hit_word], len(bag_idx))
        # A document is clean with probability exp(-hazard).
        hazard = leak + np.bincount(bag_idx, np.logaddexp(0, logits), len(bags))
        hazard_grad = np.where(toxic, np.exp(-hazard) / np.expm1(-hazard), clean_weight)
        weight_grad = np.bincount(
            hit_word,
            (hazard_grad[bag_idx] * sigmoid(logits))[hit_sentence],
            len(weights),
        )
        return np.append(
            weight_grad + _PRIOR_STRENGTH * (weights - prior_mean),
            leak * hazard_grad.sum(),
        )

    initial_params = np.append(purity, _BIAS)
    lower_bounds = np.append(np.zeros(len(purity)), _BIAS)
    return descend(
        compute_gradient, initial_params, _N_STEPS, _LEARNING_RATE, lower_bounds
    )[:-1]


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_rows_per_class: int = 5000
) -> ToxicityModel:
    """Fit a model on documents (`doc_id`, `text`) and their labels (`doc_id`, `toxic` as 0 or 1).

    Samples at most `max_rows_per_class` documents per class, without truncating texts or capping the vocabulary.
    Null labels and ids are ignored, an id with conflicting labels is treated as toxic, and texts are deduplicated
    within each class. The vocabulary is empty unless both classes have examples.
    """
    doc_labels = summarize(
        labels.where("doc_id IS NOT NULL"), ["doc_id"], "max(int(toxic)) AS toxic"
    )
    sampled_labels = Lookup.of(
        bounded_sample(doc_labels, max_rows_per_class, "doc_id", "toxic")
    )
    examples = sampled_labels.attach(
        documents.selectExpr("doc_id", f"{TEXT_EXPR} AS text"), ["doc_id"]
    )
    sample = materialize(
        examples.selectExpr(
            "xxhash64(text, toxic) AS text_hash", "text", "toxic"
        ).distinct()
    )

    vocabulary, purity = _find_toxic_terms(sample)
    schema = "text_hash bigint, toxic int, hit_sentence array<bigint>, hit_word array<bigint>"
    bags = (
        map_text_batches(sample, partial(_build_bags, vocabulary=vocabulary), schema)
        .toArrow()
        .sort_by("text_hash")
    )
    # The majority class is downsampled more heavily, so reweight the classes to compensate.
    downsampling_exprs = [
        f"greatest(count_if(toxic = {label}) / {max_rows_per_class}, 1)"
        for label in (0, 1)
    ]
    weights = fit_noisy_or(
        bags, purity, doc_labels.selectExpr(" / ".join(downsampling_exprs)).first()[0]
    )
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0])
