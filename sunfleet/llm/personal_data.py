"""Redact PII and the terms that could disclose it, using only built-in Spark functions.

Regular expressions detect protected entities, such as an email address. Other words in the same document, such as a
rare surname, can still identify an entity. Disclosure risk is estimated from the corpus as the pointwise mutual
information (PMI) of the word and the entity, divided by the entity's information content (Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization", 2016). A word that reaches the disclosure
threshold is generalized to its prefix, or fully redacted if the prefix also reaches the threshold.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from sunfleet.llm.batches import TEXT_EXPR
from sunfleet.llm.duplicates import ROW_KEY
from sunfleet.llm.spans import let, regexp_spans, replace_spans
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize
from sunfleet.workspace import materialize

TERM_KIND = "term"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, replacement: string>>"


class Detector(NamedTuple):
    """Detection rule for one kind of PII entity.

    Every match of `pattern` must contain a character from the character class `cue`, which is used to prefilter rows.
    `is_valid` validates a match, and `identity` normalizes it to its canonical form.
    """

    kind: str
    pattern: str
    cue: str
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, "[.]"),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        """Apply the Luhn transform: double every second digit from the right and sum the digits of the result."""
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def has_valid_length_and_checksum(digits: Column) -> Column:
        luhn_values = transform(
            regexp_extract_all(reverse(digits), lit("."), 0), to_luhn_value
        )
        return F.length(digits).between(16, 19) & (
            aggregate(luhn_values, lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return let(_extract_digits(value), has_valid_length_and_checksum)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# Quantifiers are possessive and matches are anchored to the start of a run. This does not change the matches, but it
# keeps matching linear and avoids stack overflows on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "0-9", _is_ipv4_address
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", "0-9", _is_card_number, _extract_digits),
    Detector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "0-9", _is_phone_number, _extract_digits
    ),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings that control which entities are redacted and how strictly.

    A word co-occurs with an entity if a document contains both. It is sanitized throughout those documents if it
    discloses at least the fraction `max_disclosure` of the entity's information content. Every entity is scored, even
    if it occurs only once. Low counts are smoothed by adding `smoothing` pseudo-documents that contain the word and
    contain the entity only at its base rate.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.9
    stem_chars: int = 3
    smoothing: float = 0.5


def _detect_entities(text: Column, detector: Detector) -> Column:
    def to_entity(match: Column) -> Column:
        return struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            lit(detector.kind).alias("kind"),
            xxhash64(lit(detector.kind), detector.identity(match["value"])).alias(
                "entity"
            ),
        )

    return transform(
        F.filter(
            regexp_spans(text, detector.pattern),
            lambda m: detector.is_valid(m["value"]),
        ),
        to_entity,
    )


def _mask_documents_with_entities(
    documents: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the rows with detected `entities`, masking each entity in `text` with spaces."""
    text, entities = col("text"), col("entities")
    cue_chars = "".join(sorted({detector.cue for detector in policy.detectors}))
    detected = sort_array(
        concat(*(_detect_entities(text, detector) for detector in policy.detectors))
    )
    df = documents.where(text.rlike(f"[{cue_chars}]")).selectExpr(
        f"{ROW_KEY} AS row_key",
        "monotonically_increasing_id() AS row_no",
        f"{TEXT_EXPR} AS text",
    )
    df = df.withColumn("entities", explode(array(detected))).where(size(entities) > 0)
    return df.withColumn(
        "text",
        replace_spans(text, entities, lambda _, length: repeat(lit(" "), length)),
    )


def _fold_case(value: str) -> str:
    """Return SQL that lowercases `value` regardless of context, by normalizing the Greek final sigma."""
    return f"replace(lower({value}), 'ς', 'σ')"


def _stem(term: str, policy: RedactionPolicy) -> str:
    return f"left({term}, {policy.stem_chars}) || '*'"


def _extract_word_forms(
    df: DataFrame, policy: RedactionPolicy, *keep_cols: str
) -> DataFrame:
    """Explode each full `text` into one row per distinct `form` (a word or its stem)."""
    terms = array_distinct(
        regexp_extract_all(expr(_fold_case(TEXT_EXPR)), lit(_TERM_PATTERN), 0)
    )
    stems_expr = f"array_distinct(transform(terms, term -> {_stem('term', policy)}))"
    terms_df = df.select(*keep_cols, explode(array(terms)).alias("terms"))
    return terms_df.selectExpr(*keep_cols, f"explode(terms || {stems_expr}) AS form")


def _document_frequencies(
    documents: DataFrame,
    pii_docs: DataFrame,
    pii_doc_forms: DataFrame,
    policy: RedactionPolicy,
) -> Lookup:
    """Count the documents containing each `form` outside an entity. Covers at least the forms in `pii_docs`."""
    pii_counts = Lookup.of(summarize(pii_doc_forms, ["form"], "count(*) AS n_rows"))
    df = documents.selectExpr(f"{ROW_KEY} AS row_key", "text")
    other_forms = _extract_word_forms(
        df.join(
            Lookup.of(pii_docs.select("row_key").distinct()).hinted,
            "row_key",
            "left_anti",
        ),
        policy,
    )
    if pii_counts.is_small:
        other_forms = pii_counts.select("form").attach(
            other_forms, ["form"], "left_semi"
        )
    counts = pii_counts.table.unionByName(
        other_forms.selectExpr("form", "1L AS n_rows")
    )
    return Lookup.of(summarize(counts, ["form"], "sum(n_rows) AS n_with_form"))


def _build_entity_cohorts(pii_docs: DataFrame) -> Lookup:
    """Return each row's entity cohorts with their document frequency, `n_with_entity`.

    Entities that occur in exactly the same rows form one `cohort`. A word has the same disclosure score for all of
    them, so a directory with thousands of addresses is joined to its words only once.
    """
    row_entities = pii_docs.selectExpr(
        "row_no", "explode(array_distinct(entities.entity)) AS entity"
    )
    counts = summarize(
        row_entities,
        ["entity"],
        "count(*) AS n_with_entity",
        "bit_xor(xxhash64(row_no)) AS cohort",
    )
    return Lookup.of(
        Lookup.of(counts).attach(row_entities, ["entity"]).drop("entity").distinct()
    )


def _exceeds_disclosure_threshold(
    n_with_both: str, n_documents: int, policy: RedactionPolicy
) -> str:
    """Return a SQL predicate for whether a form reaches the disclosure threshold for an entity.

    The predicate is monotonic: increasing `n_with_both` never turns it false.
    """
    information = f"ln({n_documents} / n_with_entity)"
    pseudocount = f"{policy.smoothing}D * n_with_entity / {max(n_documents, 1)}"
    mutual_information = f"{information} + ln(({n_with_both} + {pseudocount}) / (n_with_form + {policy.smoothing}D))"
    return f"try_divide({mutual_information}, {information}) >= {policy.max_disclosure}"


def _find_disclosing_forms(
    documents: DataFrame, pii_docs: DataFrame, policy: RedactionPolicy
) -> Lookup:
    """Return the (`row_no`, `form`) pairs where the form reaches the disclosure threshold for an entity in the row."""
    pii_doc_forms = materialize(_extract_word_forms(pii_docs, policy, "row_no"))
    n_documents = documents.count()
    forms_with_counts = _document_frequencies(
        documents, pii_docs, pii_doc_forms, policy
    ).attach(pii_doc_forms, ["form"])
    # Prune only the pairs that stay below the threshold even at their maximum possible co-occurrence count.
    could_disclose = _exceeds_disclosure_threshold(
        "least(n_with_entity, n_with_form)", n_documents, policy
    )
    pairs = materialize(
        _build_entity_cohorts(pii_docs)
        .attach(forms_with_counts, ["row_no"])
        .where(could_disclose)
    )
    counts = summarize(
        pairs,
        ["cohort", "form", "n_with_entity", "n_with_form"],
        "count(*) AS n_with_both",
    )
    disclosing = Lookup.of(
        counts.where(
            _exceeds_disclosure_threshold("n_with_both", n_documents, policy)
        ).select("cohort", "form")
    )
    return Lookup.of(
        disclosing.attach(pairs, ["cohort", "form"], "left_semi")
        .select("row_no", "form")
        .distinct()
    )


def _find_term_spans(
    documents: DataFrame, pii_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    disclosing = _find_disclosing_forms(documents, pii_docs, policy)
    affected_docs = pii_docs.join(
        disclosing.select("row_no").hinted, "row_no", "left_semi"
    )
    words = affected_docs.select(
        "row_key", "row_no", inline(regexp_spans(col("text"), _TERM_PATTERN))
    )
    words = words.selectExpr(
        "*",
        f"{_fold_case('value')} AS term",
        f"{_stem(_fold_case('value'), policy)} AS stem",
    )

    terms = disclosing.select("row_no", "form AS term").attach(
        words, ["row_no", "term"], "left_semi"
    )
    terms = disclosing.select("row_no", "form AS stem", "true AS stem_reveals").attach(
        terms, ["row_no", "stem"], "left"
    )
    is_fully_redacted = (
        f"count(stem_reveals) > 0 OR length(value) <= {policy.stem_chars}"
    )
    return summarize(
        terms,
        ["row_key", "start", "end", "value"],
        f"'{TERM_KIND}' AS kind",
        f"if({is_fully_redacted}, '[REDACTED]', {_stem('value', policy)}) AS replacement",
    ).drop("value")


def _with_spans(documents: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each input row as a `document` struct alongside its redaction `spans`."""
    pii_docs = materialize(_mask_documents_with_entities(documents, policy))
    mentions = pii_docs.select("row_key", inline("entities"))
    entity_spans = mentions.selectExpr(
        "row_key", "start", "end", "kind", "'[' || upper(kind) || ']' AS replacement"
    )
    spans = entity_spans.unionByName(_find_term_spans(documents, pii_docs, policy))
    spans_by_row = summarize(
        spans,
        ["row_key"],
        "sort_array(collect_set(struct(start, end, kind, replacement))) AS spans",
    )
    keyed_docs = documents.selectExpr(f"{ROW_KEY} AS row_key", "struct(*) AS document")
    joined = keyed_docs.join(Lookup.of(spans_by_row).hinted, "row_key", "left")
    return joined.selectExpr(
        "document", f"coalesce(spans, CAST(array() AS {_SPANS_TYPE})) AS spans"
    )


def find_pii_spans(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each row's `doc_id` and the `spans` to redact from its full `text`, sorted by position.

    A span has a `start` and an exclusive `end` in code points, a `kind` and a `replacement`. The kind is the
    detector's kind, or ``term`` for a disclosing word. Spans from different detectors may overlap. Texts that are null,
    empty or contain no entity have no spans. Duplicate rows and null IDs are processed like any other row. Empty
    input produces empty output.
    """
    return _with_spans(documents.select("doc_id", "text"), policy).select(
        "document.doc_id", "spans"
    )


def sanitize(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Replace the spans from `find_pii_spans` in each `text`, preserving all rows and columns.

    Texts without spans, including nulls, are unchanged.
    """
    original = col("document.text")
    spans = col("spans")
    redacted = replace_spans(
        make_valid_utf8(original), spans, lambda span, _: span["replacement"]
    )
    document = col("document").withField(
        "text", when(size(spans) > 0, redacted).otherwise(original)
    )
    return (
        _with_spans(documents, policy)
        .select(document.alias("document"))
        .select("document.*")
    )
