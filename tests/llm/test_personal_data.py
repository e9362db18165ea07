"""Tests for PII detection and redaction. All names, addresses, card numbers and phone numbers are synthetic."""

import hashlib
import random
import re

from sunfleet.llm import queries
from sunfleet.llm.personal_data import (
    DETECTORS,
    Detector,
    RedactionPolicy,
    find_pii_spans,
    sanitize,
)
from tests.builders import write_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    reference_sanitize,
    prose,
)
from tests.support import assert_same_rows, collect_sorted


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit << (position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_report(text: str) -> tuple:
    spans_by_kind = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    serialized_spans = ",".join(span for spans in spans_by_kind for span in spans)
    return (
        *map(len, spans_by_kind),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_detectors_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@.-+ _😀é\n7",
        "a@b.c",
        "x.y",
        "10.0.0.255",
        "256",
        "0000000000001.2.3.4",
        "+1 (555) 010-0199",
    ]
    fragments += ["4111 1111-1111 1111", "4111111111111112", "9" * 30]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_table(tmp_path / "documents.parquet", "doc_id bigint, text string", rows)
    report = collect_sorted(queries.personal_data_report(spark, str(tmp_path)))
    assert [(*row[1:-1], row[-1].split(",term:")[0]) for row in report] == list(
        map(plain_report, texts)
    )


def test_quasi_identifiers_are_generalized_or_redacted(spark):
    rng = random.Random(1)
    # The two rare words occur only in this person's documents. One shares its prefix with a word in many others.
    pii_texts = [
        f"{prose(rng, 2)} Quixby é of Marzipanton, reach jo@example.org or call."
        for _ in range(4)
    ]
    other_texts = [
        f"The market of {prose(rng, 30)} Reach é or call." for _ in range(300)
    ]
    other_texts += [
        "Zyxwv wrote once, from solo@example.org",
        f"Quixby {'x ' * 150} jo@example.org",
    ]
    sanitized = dict(
        collect_sorted(
            sanitize(
                make_documents_df(spark, list(enumerate(pii_texts + other_texts)))
            ),
            "doc_id",
            "text",
        )
    )
    assert sanitized == dict(enumerate(reference_sanitize(pii_texts + other_texts)))
    assert all(
        sanitized[doc_id].endswith(". [REDACTED] é of Mar*, reach [EMAIL] or call.")
        for doc_id in range(4)
    )
    assert [sanitized[doc_id] for doc_id in range(4, 304)] == other_texts[:300]
    # These words occur only in documents that contain the email address.
    assert sanitized[304] == "[REDACTED] [REDACTED] [REDACTED], [REDACTED] [EMAIL]"
    assert sanitized[305] == f"{'[REDACTED] ' * 151} [EMAIL]"


def test_scores_entities_seen_once_twice_or_only_in_duplicates(spark):
    pii_texts = [
        "Zyxwv wrote from zyxwv@example.org",
        "Quixby wrote from jo@example.org",
        "jo@example.org from Quixby",
    ]
    pii_texts += ["Vorlak wrote from al@example.org"] * 5
    other_texts = ["Someone wrote from home"] * 300
    sanitized = collect_sorted(
        sanitize(make_documents_df(spark, list(enumerate(pii_texts + other_texts)))),
        "doc_id",
        "text",
    )
    expected = [
        re.sub(r"\S+@\S+", "[EMAIL]", re.sub("Zyxwv|Quixby|Vorlak", "[REDACTED]", text))
        for text in pii_texts
    ]
    assert sanitized == list(enumerate(expected + other_texts))


def test_name_is_redacted_regardless_of_distance_from_email(spark):
    pii_texts = [
        f"Quixby {'and so on ' * n}QUIXBY {'and so on ' * n}jo@example.org"
        for n in (50, 60, 70, 80)
    ]
    other_texts = ["and so on"] * 300 + ["Quixby and so on"]
    sanitized = collect_sorted(
        sanitize(make_documents_df(spark, list(enumerate(pii_texts + other_texts)))),
        "doc_id",
        "text",
    )
    expected = [
        re.sub("(?i)quixby", "[REDACTED]", text).replace("jo@example.org", "[EMAIL]")
        for text in pii_texts
    ]
    assert sanitized == list(enumerate(expected + other_texts))


def test_overlapping_spans_long_runs_and_custom_detector(spark):
    cases = {
        "﻿😀 +1 10.20.30.40 5﻿end": "﻿😀 [PHONE]﻿end",
        "1.2.3.4111 a@b.c_d@e.f": "1.2.3.4111 [EMAIL][EMAIL]",
        "badge #12345.": "badge [BADGE].",
        f"{'a' * 300_000} {'1' * 300_000} {'1.' * 50_000}x a@b.c": f"{'a' * 300_000} {'1' * 300_000} "
        f"{'[IP].' * 12_500}x [EMAIL]",
        f"{LONG_TEXT} 4111111111111111": f"{LONG_TEXT} [CARD]",
    }
    policy = RedactionPolicy([*DETECTORS, Detector("badge", "#[0-9]{5}", "#")])
    sanitized = collect_sorted(
        sanitize(make_documents_df(spark, list(enumerate(cases))), policy),
        "doc_id",
        "text",
    )
    assert sanitized == list(enumerate(cases.values()))


def test_sanitize_preserves_edge_case_documents_and_uses_no_python_udfs(
    spark, monkeypatch
):
    plans = []
    original_write = type(spark.range(0).write).parquet

    def write_spy(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(type(spark.range(0).write), "parquet", write_spy)
    pii_rows, redacted_rows = (
        [(None, text), (7, text), (7, text)] for text in ("to a@b.c", "to [EMAIL]")
    )
    sanitized_df = sanitize(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS + pii_rows),
        RedactionPolicy(max_disclosure=2),
    )
    assert_same_rows(
        sanitized_df, make_documents_df(spark, EDGE_CASE_DOCUMENTS + redacted_rows)
    )
    assert len(plans) > 3
    assert not re.search("Python|Pandas|Arrow", "".join(plans))


def test_empty_input(spark):
    assert find_pii_spans(make_documents_df(spark, [])).count() == 0
