"""Small synthetic test corpora and brute-force reference implementations."""

import math
import random
import re

from tests.builders import make_df_from_tuples

# Synthetic languages: each has some unique syllables, and related languages share the rest.
SYLLABLES = {
    "en": "th er an in st ing ly wh ea ou",
    "de": "sch er an in st ung keit ü ä ie",
    "fr": "que le de on ra eau é è oi eux",
    "es": "que le de on ra ción ñ ll os ado",
}
LONG_TEXT = " ".join(f"wörd{index % 9973}." for index in range(150_000))

# Covers null and duplicate IDs, a duplicate row, and null, empty, blank, special-character and very long texts.
EDGE_CASE_DOCUMENTS = [
    (1, "The same words."),
    (1, "The same words."),
    (1, "Other words under the same id."),
    (None, "Words without any id."),
    (2, None),
    (3, ""),
    (4, " \t\r\n"),
    (5, "﻿😀 \x00 İ ﬁ ▁  　 漢字 <|endoftext|>"),
    (6, LONG_TEXT),
]
CONFLICTING_COLUMNS = (
    "row_key kept score document spans shard fingerprint prediction features winner chunk start seed page main_text"
    " point cell n_links component toxic a.b words keys is_trusted cuts form output term count number item"
).split()


def with_conflicting_columns(df):
    """Add null columns whose names collide with the operators' internal columns."""
    return df.selectExpr(
        "*", *(f"string(NULL) AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_documents_df(spark, rows: list[tuple], extra_columns_ddl: str = ""):
    return with_conflicting_columns(
        make_df_from_tuples(
            spark, f"doc_id bigint, text string{extra_columns_ddl}", rows
        )
    )


def prose(rng: random.Random, n_words: int, language: str = "en") -> str:
    syllables = SYLLABLES[language].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def reference_sanitize(texts: list[str]) -> list[str]:
    """Apply the default sanitization policy by brute force. Assumes the only entities are example.org emails."""
    email_pattern = r"\w+@example\.org"
    entities = [set(re.findall(email_pattern, text)) for text in texts]
    words = [
        set(re.findall(r"\w+", re.sub(email_pattern, " ", text).lower()))
        for text in texts
    ]
    terms = [doc_words | {f"{word[:3]}*" for word in doc_words} for doc_words in words]

    def reveals_entity(term: str, entity: str) -> bool:
        prior = sum(entity in doc_entities for doc_entities in entities) / len(texts)
        cooccurrences = [
            entity in doc_entities
            for doc_entities, doc_terms in zip(entities, terms, strict=True)
            if term.lower() in doc_terms
        ]
        return math.log(
            (sum(cooccurrences) + prior / 2) / (len(cooccurrences) + 1 / 2) / prior
        ) >= -0.9 * math.log(prior)

    def sanitize_text(text: str, doc_entities: set[str]) -> str:
        def get_replacement(match: re.Match) -> str:
            word, stem = match[0], f"{match[0][:3]}*"
            if word in doc_entities:
                return "[EMAIL]"
            if not any(reveals_entity(word, entity) for entity in doc_entities):
                return word
            return (
                "[REDACTED]"
                if len(word) <= 3
                or any(reveals_entity(stem, entity) for entity in doc_entities)
                else stem
            )

        return re.sub(rf"{email_pattern}|\w+", get_replacement, text)

    return list(map(sanitize_text, texts, entities))


def reference_connected_components(
    node_ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node_id: node_id for node_id in node_ids}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
