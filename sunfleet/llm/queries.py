"""Corpus operators run with their default settings over a directory of ``<table>.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession

from sunfleet.functions import sql_literal_list
from sunfleet.llm.divergence import source_divergence
from sunfleet.llm.embedding_dedup import find_embedding_duplicates
from sunfleet.llm.exact_dedup import find_exact_duplicates
from sunfleet.llm.infilling import fill_in_middle, restore_text_expr
from sunfleet.llm.language import LanguageModel, fit_language_model
from sunfleet.llm.main_text import extract_main_text
from sunfleet.llm.packing import pack_documents
from sunfleet.llm.personal_data import DETECTORS, TERM_KIND, find_pii_spans
from sunfleet.llm.quality import score_document_quality
from sunfleet.llm.quality_rules import RULE_COUNTS, apply_quality_rules
from sunfleet.llm.segmentation import sample_segmentations
from sunfleet.llm.simhash import find_simhash_duplicates
from sunfleet.llm.tokenizer import vocabulary_path
from sunfleet.llm.toxicity import fit_toxicity_model
from sunfleet.sources.tables import table_path

BPE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Holdout splits. These documents' labels are excluded from training so they can be used to evaluate a classifier.
_FIFTH_HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 <=> 0"
_THIRD_HOLDOUT_FILTER = "crc32(string(doc_id)) % 3 <=> 1"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings linked by cosine similarity >= 0.98 and flag the one to keep per cluster."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all spans to redact."""
    kinds = [detector.kind for detector in DETECTORS]

    def format_spans_expr(span_kinds: list[str]) -> str:
        by_kind = f"flatten(transform(array({sql_literal_list(span_kinds)}), kind -> filter(spans, span -> span.kind = kind)))"
        return f"array_join(transform({by_kind}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return find_pii_spans(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_expr(kinds)}, 256) AS base_sha256",
        f"{format_spans_expr([*kinds, TERM_KIND])} AS spans",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on the positive labels, holding out a fifth of them."""
    positive_labels = read_corpus_table(spark, data_dir, "labels").where(
        f"quality = 1 AND NOT ({_FIFTH_HOLDOUT_FILTER})"
    )
    scores = score_document_quality(
        read_corpus_table(spark, data_dir, "documents"), positive_labels
    )
    return scores.selectExpr(
        "doc_id",
        f"{_FIFTH_HOLDOUT_FILTER} AS held_out",
        "score",
        "int(score >= 0.3) AS predicted",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary_path(BPE_VOCABULARY)
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def fit_default_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a language identification model on the `lang` column, holding out a third of the documents."""
    return fit_language_model(documents.where(f"NOT ({_THIRD_HOLDOUT_FILTER})"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language family."""
    documents = read_corpus_table(spark, data_dir, "documents")
    languages = fit_default_language_model(documents).identify(documents)
    return languages.selectExpr(
        "doc_id", f"{_THIRD_HOLDOUT_FILTER} AS held_out", "lang_pred", "score", "family"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. A third of the labels are held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").where(
        f"NOT ({_THIRD_HOLDOUT_FILTER})"
    )
    return (
        fit_toxicity_model(documents, labels)
        .score(documents)
        .selectExpr(
            "doc_id",
            f"{_THIRD_HOLDOUT_FILTER} AS held_out",
            "score",
            "int(score >= 0.7) AS predicted",
            "offending",
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the SimHash of their 4-word shingles, linking those within Hamming distance 4."""
    groups = find_simhash_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    hex_expr = "lower(lpad(hex(fingerprint), 16, '0'))"
    return groups.selectExpr(
        "doc_id", f"{hex_expr} AS fingerprint", "component_id", "kept"
    )


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep per group."""
    groups = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, with their probabilities and inclusion scores."""
    return sample_segmentations(
        read_corpus_table(spark, data_dir, "documents"),
        vocabulary_path(PIECE_VOCABULARY),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, symbols and repeats per document, and flag documents similar enough to the positive examples."""
    positive_labels = read_corpus_table(spark, data_dir, "labels").where("quality = 1")
    results = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"), positive_labels
    )
    return results.select(
        "doc_id", *RULE_COUNTS, "base_failed", "kept", "score", "threshold"
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and format, with digests of the output and restored text."""
    return fill_in_middle(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_units AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha2(output, 256) AS output_sha256",
        f"sha2({restore_text_expr()}, 256) AS restored_sha256",
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term divergence between sources of the same language, and each source's top 200 overused terms."""
    return source_divergence(read_corpus_table(spark, data_dir, "documents"))
