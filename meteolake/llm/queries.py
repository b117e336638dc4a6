"""Queries that apply the text operators to the tables in a data directory, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.corpus import is_held_out, read_corpus
from meteolake.llm.decontamination import flag_contamination
from meteolake.llm.html import extract_main_text
from meteolake.llm.language import identify_language, train_language_model
from meteolake.llm.mixing import count_copies
from meteolake.llm.personal_data import find_personal_data
from meteolake.llm.quality import score_quality
from meteolake.llm.recipe import (
    MIN_QUALITY,
    MIX_BUDGET,
    export_tokens,
    mix_plan,
    build_quality_model,
)
from meteolake.llm.secret_scan import find_secrets
from meteolake.llm.simhash import group_near_duplicates
from meteolake.llm.spans import format_spans
from meteolake.llm.syncmers import fingerprint_texts


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the pattern-matched kinds, plus all spans."""
    findings = find_secrets(read_corpus(spark, data_dir))
    return findings.select(
        "doc_id",
        *_build_span_report_columns(F.col("secrets"), ["assign", "access", "hex"]),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data per document: counts and a digest for the four `certain` kinds, plus all spans."""
    findings = find_personal_data(read_corpus(spark, data_dir))
    return findings.select(
        "doc_id",
        *_build_span_report_columns(
            F.col("personal_data"), ["email", "ip", "card", "phone"]
        ),
    )


def _build_span_report_columns(spans: Column, base_kinds: list[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        F.array_join(
            F.transform(spans, lambda span: F.round(span["score"], 3).cast("string")),
            ",",
        ).alias("scores"),
    ]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    documents = read_corpus(spark, data_dir)
    predictions = identify_language(
        documents, train_language_model(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's syncmer fingerprint, which can be stored and compared in place of its text."""
    return fingerprint_texts(read_corpus(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    copy_counts = count_copies(*mix_plan(read_corpus(spark, data_dir)), MIX_BUDGET)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, with the evidence for any match."""
    flagged = flag_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "item_id", "cosine", "common_share", "answer_found"
    )


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents as encoded token ids, and return each one's location, length and checksum as read back."""
    return export_tokens(read_corpus(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labelled documents that are not held out."""
    documents = read_corpus(spark, data_dir)
    scored = score_quality(
        documents,
        build_quality_model(documents, read_corpus(spark, data_dir, "labels")),
    )
    predicted_label = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted_label
    )
