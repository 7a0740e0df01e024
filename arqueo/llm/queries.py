"""Queries that run the corpus operators with production settings on a directory of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from arqueo.llm.decontamination import find_contamination
from arqueo.llm.domain_classifier import DomainModel, fit_domain_model
from arqueo.llm.frames import null_to_empty
from arqueo.llm.html_extraction import extract_text
from arqueo.llm.language_id import LanguageModel, fit_language_model, identify_languages
from arqueo.llm.license_scan import scan_licenses
from arqueo.llm.line_dedup import dedup_lines
from arqueo.llm.mixing import MixtureTargets, plan_mixture
from arqueo.llm.simhash import find_simhash_groups
from arqueo.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from arqueo.llm.token_counts import count_tokens

CONTEXT_TOKENS = 4096
TOKENIZER_FILE = "piece_bpe_32k.model"
TRAINING_MIX = MixtureTargets(
    domains={"clean": 0.92, "low_quality": 0.05, "toxic": 0.03}, largest_source=0.25
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_text(PAGES.read(spark, data_dir)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and a hash of the remaining text."""
    deduped = dedup_lines(DOCUMENTS.read(spark, data_dir))
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag documents held out from training."""
    documents = DOCUMENTS.read(spark, data_dir)
    predictions = identify_languages(documents, train_language_model(documents))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(DOCUMENTS.read(spark, data_dir), model_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_simhash_groups(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and count the matching benchmark items."""
    contamination = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def training_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain probabilities, and its sampling rate and copy count in the training mix."""
    documents = DOCUMENTS.read(spark, data_dir)
    plan = plan_mixture(
        documents,
        train_content_model(documents, LABELS.read(spark, data_dir)),
        TRAINING_MIX,
    )
    posteriors = (
        F.round(coalesce(col("posteriors")[domain], lit(0.0)), 6).alias(f"p_{domain}")
        for domain in TRAINING_MIX.domains
    )
    return plan.select("doc_id", "source", "n_tokens", *posteriors, "rate", "n_copies")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of license mentions in each document and the licenses it names or quotes."""
    return scan_licenses(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("places").cast("bigint").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train the language identifier on about 75% of the documents, holding out the rest for evaluation."""
    return fit_language_model(documents.filter(~_is_held_out()))


def train_content_model(documents: DataFrame, labels: DataFrame) -> DomainModel:
    """Train a ``toxic``/``low_quality``/``clean`` classifier on documents with ``toxic`` and ``quality`` labels."""
    domain_expr = """CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'low_quality'
        WHEN quality = 1 AND toxic = 0 THEN 'clean' END AS domain"""
    return fit_domain_model(documents, labels.selectExpr("doc_id", domain_expr))


def _is_held_out() -> Column:
    return expr("crc32(CAST(doc_id AS string)) % 4 <=> 2")
